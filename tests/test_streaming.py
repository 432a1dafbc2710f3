"""Streaming jobs: batches in any split, stops and restarts, late pages, repeats."""

import os

import pyarrow.parquet as pq

from table_checks import rows_of
from sitescope.plans import replay as r
from sitescope.sources.tables import read_table
from sitescope.streaming import archive_stream as st


def _land_in_parts(src_dir: str, landing: str, n_parts: int):
    """Split the archive into ``n_parts`` files, later rows first, as separate landing batches."""
    table = pq.read_table(os.path.join(src_dir, "response_pages.parquet"))
    n = table.num_rows
    bounds = [round(i * n / n_parts) for i in range(n_parts + 1)]
    parts = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(n_parts)]
    parts.reverse()
    # Repeat the first part at the end: exact repeats must not count twice.
    parts.append(parts[0])
    for i, part in enumerate(parts):
        yield lambda i=i, part=part: pq.write_table(part, os.path.join(landing, f"part-{i:03d}.parquet"))


def test_incremental_collect_survives_restarts(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, "out")
    searches = read_table(spark, odd, "searches")
    for land in _land_in_parts(odd, landing, 3):
        land()
        st.run_incremental_collect(spark, landing, searches, root, os.path.join(scratch, "ckpt"),
                                   max_files_per_trigger=1)
    got = st.read_competitors_table(spark, root)
    want = r.collect(read_table(spark, odd, "response_pages"), searches, "competitors")
    cols = want.columns
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)
    keys = got.groupBy("area_id", "place_id").count().where("count > 1").count()
    assert keys == 0


def test_page_audit_stream_counts_each_row_once(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = os.path.join(scratch, "audit")
    for land in _land_in_parts(odd, landing, 3):
        land()
        st.run_page_audit(spark, landing, table, os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    got = spark.read.parquet(table)
    want = st.hourly_audit(read_table(spark, odd, "response_pages"))
    cols = ["hour_start", "dataset", "status", "pages", "hits"]
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)
    total = read_table(spark, odd, "response_pages").distinct().count()
    assert got.agg({"pages": "sum"}).first()[0] == total


def test_replayed_batch_changes_nothing(spark, odd, scratch):
    pages = read_table(spark, odd, "response_pages")
    searches = read_table(spark, odd, "searches")
    late, early = pages.randomSplit([0.5, 0.5], seed=7)
    root = os.path.join(scratch, "out")
    st.merge_competitor_batch(spark, late, 0, searches, root)
    st.merge_competitor_batch(spark, late, 0, searches, root)     # replay after a failure before commit
    st.merge_competitor_batch(spark, early, 1, searches, root)
    st.merge_competitor_batch(spark, early.limit(5), 2, searches, root)  # exact repeats
    got = st.read_competitors_table(spark, root)
    want = r.collect(pages, searches, "competitors")
    cols = want.columns
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)


def test_streamed_audit_matches_duckdb_statement(spark, odd, scratch):
    from table_checks import assert_same_rows, duck
    assert_same_rows(st.stream_page_audit(spark, odd, os.path.join(scratch, "audit")), duck(odd, st.HOURLY_AUDIT_SQL))
