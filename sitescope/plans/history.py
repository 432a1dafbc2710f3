"""Directory snapshots over time: the current-places table and a change log.

The current table is derived from a deduplicated snapshot history, which makes
the merge exact and idempotent: merging a batch is a distinct union with the
history, so re-merging rows already merged changes nothing, and the latest row
of each place is re-derived by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from sitescope.plans.directory import current_places
from sitescope.session import fresh_output_dir
from sitescope.sources.tables import PLACES, Inputs

CURRENT_COLUMNS = [
    "place_id", "name", "address", "rating", "user_ratings_total", "business_status",
    "latitude", "longitude", "types", "collected_at", "first_seen", "snapshots",
]


def merge_snapshots(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """History ∪ batch with one row per (place_id, collected_at).

    Rows equal in (place_id, collected_at) are copies of one snapshot, so the
    key alone deduplicates.
    """
    rows = batch.select(*PLACES.fieldNames())
    if history is not None:
        rows = history.select(*PLACES.fieldNames()).unionByName(rows)
    return rows.dropDuplicates(["place_id", "collected_at"])


def current_from_history(history: DataFrame) -> DataFrame:
    """The latest snapshot of each place plus first_seen and the number of snapshots."""
    return current_places(history, with_history=True).select(*CURRENT_COLUMNS)


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The last finished version of the table under ``table_dir``; None before the first one.

    Raises if there is history but no record of a finished version, rather than
    taking the table for empty.
    """
    def read(name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{table_dir}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    finished = read("finished")
    if finished is not None:
        return finished.agg(F.max("version")).first()[0]
    if read("history") is not None:
        raise ValueError(f"{table_dir} holds history, but no finished version is recorded in {table_dir}/finished")
    return None


def upsert_current_places(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``batch`` into the snapshot history kept under ``table_dir`` and derive the current table.

    Each merge writes version N+1 of the history and of the current table
    next to version N (never overwriting what it reads or what a reader may
    still be scanning), then adds N+1 to the finished versions. No record is ever overwritten.
    """
    version, history = 0, None
    before = latest_version(spark, table_dir)
    if before is not None:
        history = spark.read.schema(PLACES).parquet(f"{table_dir}/history/v={before}")
        version = before + 1
    history_path, current_path = f"{table_dir}/history/v={version}", f"{table_dir}/current/v={version}"
    merge_snapshots(history, batch).write.mode("overwrite").parquet(history_path)
    current_from_history(spark.read.schema(PLACES).parquet(history_path)).write.mode("overwrite").parquet(current_path)
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{table_dir}/finished")
    return read_current_places(spark, table_dir)


def read_current_places(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of the current-places table kept under ``table_dir``."""
    version = latest_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/current/v={version}")


def places_current_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current-places table after merging every directory snapshot (a rerun is a no-op)."""
    target = table_dir or fresh_output_dir(spark, "places_current")
    places = Inputs(spark, base_dir).places
    upsert_current_places(spark, places, target)
    return upsert_current_places(spark, places, target)


# Width of the time buckets a place's snapshot history is split into (seconds).
CHANGE_BUCKET_SECONDS = 3600
CHANGE_FIELDS = ["rating", "user_ratings_total", "business_status"]


def change_log(places: DataFrame, bucket_seconds: int = CHANGE_BUCKET_SECONDS) -> DataFrame:
    """Changes of rating, review count or status between consecutive snapshots of each place.

    A place's snapshots are split into time buckets so that a place with a
    very long history is spread over many tasks: the previous snapshot is
    found by ``lag`` inside each (place, bucket), and for the first snapshot
    of a bucket it is the last snapshot of the place's previous non-empty
    bucket, carried by a window over one summary row per (place, bucket).
    """
    snap = F.struct("collected_at", *CHANGE_FIELDS)
    bucket = F.floor(F.unix_micros("collected_at") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    snaps = (merge_snapshots(None, places).select("place_id", "collected_at", *CHANGE_FIELDS)
             .withColumn("_b", bucket))
    in_bucket = snaps.withColumn(
        "_prev", F.lag(snap).over(Window.partitionBy("place_id", "_b").orderBy("collected_at")))
    carried = (snaps.groupBy("place_id", "_b").agg(F.max(snap).alias("_last"))
               .select("place_id", "_b", F.lag("_last").over(Window.partitionBy("place_id").orderBy("_b"))
                       .alias("_carry")))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    rows = in_bucket.join(carried, ["place_id", "_b"]).select(
        "place_id", "collected_at",
        prev["collected_at"].alias("prev_collected_at"),
        prev["rating"].alias("rating_before"), F.col("rating").alias("rating_after"),
        prev["user_ratings_total"].alias("reviews_before"), F.col("user_ratings_total").alias("reviews_after"),
        prev["business_status"].alias("status_before"), F.col("business_status").alias("status_after"),
    )
    changed = (
        ~F.col("rating_before").eqNullSafe(F.col("rating_after"))
        | ~F.col("reviews_before").eqNullSafe(F.col("reviews_after"))
        | ~F.col("status_before").eqNullSafe(F.col("status_after"))
    )
    return rows.where(F.col("prev_collected_at").isNotNull() & changed)


def places_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of rating, review count or status between consecutive snapshots of a place."""
    return change_log(Inputs(spark, base_dir).places)


# DuckDB statement of the change log: one window over each place's whole history.
PLACES_CHANGE_LOG_SQL = """
WITH s AS (SELECT DISTINCT ON (place_id, collected_at) place_id, collected_at, rating, user_ratings_total,
                  business_status FROM places),
l AS (SELECT place_id, collected_at, lag(collected_at) OVER w AS prev_collected_at,
             lag(rating) OVER w AS rating_before, rating AS rating_after,
             lag(user_ratings_total) OVER w AS reviews_before, user_ratings_total AS reviews_after,
             lag(business_status) OVER w AS status_before, business_status AS status_after
      FROM s WINDOW w AS (PARTITION BY place_id ORDER BY collected_at))
SELECT * FROM l
WHERE prev_collected_at IS NOT NULL AND (rating_before IS DISTINCT FROM rating_after
      OR reviews_before IS DISTINCT FROM reviews_after OR status_before IS DISTINCT FROM status_after)
"""

# The current-places table: latest snapshot per place with first sighting and snapshot count.
PLACES_CURRENT_SQL = """
WITH s AS (SELECT DISTINCT ON (place_id, collected_at) * FROM places)
SELECT place_id, name, address, rating, user_ratings_total, business_status, latitude, longitude, types,
       collected_at, first_seen, snapshots
FROM (SELECT *, min(collected_at) OVER w AS first_seen, count(*) OVER w AS snapshots,
             row_number() OVER (PARTITION BY place_id ORDER BY collected_at DESC) AS k
      FROM s WINDOW w AS (PARTITION BY place_id))
WHERE k = 1
"""
