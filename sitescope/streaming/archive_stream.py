"""Structured Streaming over an arriving response archive.

Two jobs read archived pages as they land:

* ``run_page_audit`` keeps hourly page and hit counts per dataset and status.
  Exact repeats are dropped by a streaming deduplication on the row's key and
  body hash (no watermark: a late page still counts in its own hour), and the
  small hourly table is rewritten whole by each micro-batch, which is
  idempotent when a batch is replayed after a restart.

* ``run_incremental_collect`` keeps the competitors table current. The pages
  seen so far are kept compacted (the latest fetch per page key), split into
  area shards. Each micro-batch merges its rows into the compacted pages of
  the shards it touches, writing them as a new version named by the batch id
  next to the older ones, and records the shard versions in a small
  manifest. It then recomputes the competitors of those shards from their
  compacted pages and replaces those shards of the table. Because the merge
  keeps the latest fetch per key whatever the arrival order, a late page can
  change a winner, a chain or a first hit, and the table is corrected rather
  than appended. A batch replayed after a failure reads the versions written
  before it and rewrites its own, so it produces the same result.

Progress is kept in the checkpoint folder, so a stopped stream restarts where
it left off with nothing lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sitescope.plans import replay as R
from sitescope.session import fresh_output_dir
from sitescope.sources.tables import RESPONSE_PAGES, read_table

AREA_SHARDS = 64
COMPETITOR_COLUMNS = ["area_id", "keyword_used", *R.PLACE_FIELDS]
ROW_KEY = ["area_id", "dataset", "search_ord", "request_token", "fetched_at", "_body_hash"]


def read_archive_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived pages as a stream of Parquet files landing in ``source``."""
    reader = spark.readStream.schema(RESPONSE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def utc_hour_start(ts: str) -> F.Column:
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hourly_audit(pages: DataFrame) -> DataFrame:
    """Pages and hits per hour, dataset and status of distinct archive rows (stream or batch)."""
    parsed = R.parse_bodies(pages.withColumn("_body_hash", F.sha2(F.col("body"), 256)), with_corrupt=False)
    hits = F.coalesce(F.size(F.filter("results", lambda e: e.isNotNull() & ~F.is_variant_null(e))), F.lit(0))
    rows = parsed.select(
        *ROW_KEY, R.status_label().alias("status"), hits.alias("hits"),
        utc_hour_start("fetched_at").alias("hour_start"),
    ).dropDuplicates(ROW_KEY)
    return rows.groupBy("hour_start", "dataset", "status").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("hits").cast("bigint").alias("hits"))


def run_page_audit(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``source`` into the hourly audit table, then stop."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (hourly_audit(read_archive_stream(spark, source, max_files_per_trigger))
             .writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _shard(area_id) -> F.Column:
    return F.pmod(F.xxhash64(area_id), F.lit(AREA_SHARDS)).cast("int")


def _manifest_before(spark: SparkSession, root: str, batch_id: int) -> dict[int, int]:
    """Shard -> pages version in effect before ``batch_id`` (empty before the first batch).

    The manifest holds one row per shard, so it is bounded by ``AREA_SHARDS``.
    """
    try:
        versions = spark.read.parquet(f"{root}/manifest").where(F.col("v") < batch_id)
    except AnalysisException:
        return {}
    latest = versions.agg(F.max("v")).first()[0]
    if latest is None:
        return {}
    return {r["shard"]: r["version"] for r in versions.where(F.col("v") == latest).collect()}


def merge_competitor_batch(spark: SparkSession, batch: DataFrame, batch_id: int, searches: DataFrame,
                           root: str) -> None:
    """Merge one batch of archive rows into the compacted pages and refresh the affected shards."""
    rows = (batch.where(F.col("dataset") == "competitors").select(*RESPONSE_PAGES.fieldNames())
            .withColumn("shard", _shard("area_id")).persist())
    shards = sorted(r["shard"] for r in rows.select("shard").distinct().collect())
    if not shards:
        rows.unpersist()
        return
    manifest = _manifest_before(spark, root, batch_id)
    pages = rows.drop("shard")
    old_paths = [f"{root}/pages/v={manifest[s]}/shard={s}" for s in shards if s in manifest]
    if old_paths:
        pages = spark.read.schema(RESPONSE_PAGES).parquet(*old_paths).unionByName(pages)
    version_dir = f"{root}/pages/v={batch_id}"
    (R.compact_pages(pages).select(*RESPONSE_PAGES.fieldNames()).withColumn("shard", _shard("area_id"))
     .write.mode("overwrite").partitionBy("shard").parquet(version_dir))
    rows.unpersist()
    manifest.update({s: batch_id for s in shards})
    (spark.createDataFrame(sorted(manifest.items()), "shard int, version bigint")
     .write.mode("overwrite").parquet(f"{root}/manifest/v={batch_id}"))

    compacted = spark.read.parquet(version_dir).select(*RESPONSE_PAGES.fieldNames())
    current = (R.collect(compacted, searches, "competitors")
               .withColumn("shard", _shard("area_id")).withColumn("_sentinel", F.lit(False)))
    # One marker row per affected shard, so a shard whose rows all vanished is still replaced.
    markers = spark.createDataFrame([(s,) for s in shards], "shard int").select(
        *[F.lit(None).cast(current.schema[c].dataType).alias(c) for c in COMPETITOR_COLUMNS],
        "shard", F.lit(True).alias("_sentinel"))
    (current.unionByName(markers).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard").parquet(f"{root}/competitors"))


def run_incremental_collect(spark: SparkSession, source: str, searches: DataFrame, root: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep ``root/competitors`` equal to collecting competitors over every page seen so far."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_competitor_batch(spark, batch, batch_id, searches, root)

    query = (read_archive_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_competitors_table(spark: SparkSession, root: str) -> DataFrame:
    """The maintained competitors table (empty before the first batch)."""
    try:
        table = spark.read.parquet(f"{root}/competitors")
        return table.where(~F.col("_sentinel")).select(*COMPETITOR_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], "area_id bigint, keyword_used string, place_id string, name string, "
                                         "address string, rating double, user_ratings_total bigint, "
                                         "business_status string, latitude double, longitude double")


def stream_page_audit(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hourly page audit of the archive read as a stream; the table once all rows are in."""
    root = root or fresh_output_dir(spark, "stream_page_audit")
    run_page_audit(spark, f"{base_dir.rstrip('/')}/response_pages*.parquet", f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def incremental_collect_restart(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The competitors table kept current by streaming the archive; the table once all rows are in."""
    root = root or fresh_output_dir(spark, "incremental_collect")
    run_incremental_collect(spark, f"{base_dir.rstrip('/')}/response_pages*.parquet",
                            read_table(spark, base_dir, "searches"), root, f"{root}/checkpoint")
    return read_competitors_table(spark, root)


# The hourly audit once every row has arrived: distinct rows by UTC hour, dataset and status.
HOURLY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM response_pages),
t AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM d)
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, dataset,
       CASE WHEN j IS NULL THEN 'CORRUPT' WHEN json_type(j, '$.status') = 'VARCHAR'
            THEN json_extract_string(j, '$.status') ELSE 'MISSING' END AS status,
       count(*) AS pages,
       CAST(sum(CASE WHEN json_type(j, '$.results') = 'ARRAY'
                     THEN len(list_filter(json_extract(j, '$.results[*]'), lambda e: json_type(e) <> 'NULL'))
                     ELSE 0 END) AS BIGINT) AS hits
FROM t GROUP BY ALL
"""
