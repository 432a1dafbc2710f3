"""The raw CSV layer: collected tables written once, read back without collecting again.

Writing keeps text intact (outer spaces, accents, line breaks inside quoted
fields) and doubles embedded quotes. Reading declares every column as text and
converts it with ``try_cast``, so loose number formats written by other tools
(a review count as ``12.0``) become 12 and a non-numeric field becomes NULL
instead of failing the read or nulling the whole row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_COLUMNS = ["area_id", "tag", "place_id", "name", "address", "rating", "user_ratings_total",
               "business_status", "latitude", "longitude"]

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output (a header-only file when empty)."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def whole_number(text) -> F.Column:
    """A whole-valued number written as text ('12' or '12.0') as bigint; NULL otherwise."""
    d = F.trim(text).try_cast("decimal(38,9)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def read_raw_folder(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """One raw-layer folder back as typed rows, labelled with its dataset."""
    raw = spark.read.schema(_TEXT_SCHEMA).options(**READ_OPTIONS).csv(path)
    def num(c: str) -> F.Column:
        return F.trim(F.col(c)).try_cast("double")

    return raw.select(
        F.lit(dataset).alias("dataset"),
        F.trim(F.col("area_id")).try_cast("bigint").alias("area_id"),
        "tag", "place_id", "name", "address",
        num("rating").alias("rating"),
        whole_number(F.col("user_ratings_total")).alias("user_ratings_total"),
        "business_status",
        num("latitude").alias("latitude"),
        num("longitude").alias("longitude"),
    )


def read_raw_csv(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Rebuild the collected tables from their raw-layer folders ({dataset: path})."""
    parts = [read_raw_folder(spark, path, ds) for ds, path in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
