"""Publishing: the raw CSV layer of collected tables and the flat market tables.

Every write goes to a caller-given folder and replaces what was there; each job
reads its output back with declared types, so a returned row is a row a
downstream reader will actually see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.plans import market as M
from sitescope.plans import replay as R
from sitescope.plans import score as S
from sitescope.session import cut_lineage, fresh_output_dir
from sitescope.sources.raw_csv import RAW_COLUMNS, read_raw_csv, write_csv
from sitescope.sources.tables import Inputs

DATASETS = ("competitors", "workshops")


def write_raw_layer(pages: DataFrame, searches: DataFrame, root: str) -> dict[str, str]:
    """Replay both datasets and write each to ``root/<dataset>``; returns the folders."""
    firsts = cut_lineage(R.replay(pages, searches))
    folders = {}
    for ds in DATASETS:
        rows = firsts.where(F.col("dataset") == ds).select(
            "area_id", F.col("tag").alias(R.TAG_NAMES[ds]), *RAW_COLUMNS[2:])
        folders[ds] = f"{root}/{ds}"
        write_csv(rows, folders[ds])
    return folders


def write_raw_csv(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the replayed competitors and workshops as the raw CSV layer and read it back."""
    t = Inputs(spark, base_dir)
    folders = write_raw_layer(t.response_pages, t.searches, root or fresh_output_dir(spark, "raw"))
    return read_raw_csv(spark, folders)


def read_raw_csv_job(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The collected tables rebuilt from raw-layer folders, without collecting again."""
    return read_raw_csv(spark, folders)


def export_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as Parquet and as CSV under ``root``; report rows read back per file."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        df = cut_lineage(df)
        pq, csv = f"{root}/parquet/{name}", f"{root}/csv/{name}"
        df.write.mode("overwrite").parquet(pq)
        write_csv(df, csv)
        counts.append((name, "parquet", spark.read.schema(df.schema).parquet(pq)))
        counts.append((name, "csv", spark.read.schema(df.schema).options(header="true", escape='"', multiLine="true",
                                                                           ignoreLeadingWhiteSpace="false",
                                                                           ignoreTrailingWhiteSpace="false").csv(csv)))
    parts = [d.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), F.lit(fmt).alias("file_format"), "row_count") for n, fmt, d in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_market_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish clean businesses, area profiles and opportunity scores as Parquet and CSV."""
    t = Inputs(spark, base_dir)
    businesses = cut_lineage(M.businesses(t.response_pages, t.searches))
    profile = cut_lineage(S.area_profile_of(t, businesses))
    tables = {
        "businesses": businesses.select(*M.BUSINESS_COLUMNS),
        "area_profiles": profile,
        "area_scores": S.opportunity_ranking_of(profile),
    }
    return export_tables(tables, root or fresh_output_dir(spark, "market_tables"))


# The raw CSV layer read back: both collected tables, empty text read as NULL.
RAW_CSV_LAYER_SQL = f"""
SELECT 'competitors' AS dataset, area_id, nullif(keyword_used, '') AS tag, nullif(place_id, '') AS place_id,
       nullif(name, '') AS name, nullif(address, '') AS address, rating, user_ratings_total,
       nullif(business_status, '') AS business_status, latitude, longitude
FROM ({R.COLLECT_COMPETITORS_SQL}) c
UNION ALL
SELECT 'workshops', area_id, nullif(business_type, ''), nullif(place_id, ''), nullif(name, ''), nullif(address, ''),
       rating, user_ratings_total, nullif(business_status, ''), latitude, longitude
FROM ({R.COLLECT_WORKSHOPS_SQL}) w
"""
