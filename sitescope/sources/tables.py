"""Declared schemas of the raw inputs and a reader that never infers types.

Each input is one Parquet dataset ``<base_dir>/<name>.parquet``. Reading with a
declared schema keeps the plan stable; ``check_schema`` compares a file's own
schema with the declaration so that a renamed or retyped column fails the run
instead of silently reading as NULL.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STUDY_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

SEARCHES = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("search_ord", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("place_type", T.StringType()),
])

PLACES = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("user_ratings_total", T.LongType()),
    T.StructField("business_status", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("collected_at", T.TimestampType()),
])

RESPONSE_PAGES = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("search_ord", T.IntegerType()),
    T.StructField("request_token", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SECTORS = T.StructType([
    T.StructField("sector_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("area_m2", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("households", T.LongType()),
    T.StructField("income_total", T.DecimalType(18, 2)),
])

SECTOR_AGES = T.StructType([
    T.StructField("sector_id", T.LongType()),
    T.StructField("age_from", T.IntegerType()),
    T.StructField("persons", T.LongType()),
])

FLEET = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("vehicles", T.LongType()),
])

AREA_METROS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("metro_id", T.LongType()),
])

BUSINESS_REGISTER = T.StructType([
    T.StructField("register_id", T.LongType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "study_areas": STUDY_AREAS,
    "searches": SEARCHES,
    "places": PLACES,
    "response_pages": RESPONSE_PAGES,
    "sectors": SECTORS,
    "sector_ages": SECTOR_AGES,
    "fleet": FLEET,
    "area_metros": AREA_METROS,
    "business_register": BUSINESS_REGISTER,
}


class SchemaMismatch(ValueError):
    """A raw input lacks a declared column or holds it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, base_dir: str, name: str) -> None:
    """Fail when the stored file lacks a declared column or types it differently."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(base_dir, name)).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw input with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Inputs:
    """Lazily read raw inputs of one folder; each property is a DataFrame."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def study_areas(self) -> DataFrame:
        return self.table("study_areas")

    @cached_property
    def searches(self) -> DataFrame:
        return self.table("searches")

    @cached_property
    def places(self) -> DataFrame:
        return self.table("places")

    @cached_property
    def response_pages(self) -> DataFrame:
        return self.table("response_pages")

    @cached_property
    def sectors(self) -> DataFrame:
        return self.table("sectors")

    @cached_property
    def sector_ages(self) -> DataFrame:
        return self.table("sector_ages")

    @cached_property
    def fleet(self) -> DataFrame:
        return self.table("fleet")

    @cached_property
    def area_metros(self) -> DataFrame:
        return self.table("area_metros")

    @cached_property
    def business_register(self) -> DataFrame:
        return self.table("business_register")
