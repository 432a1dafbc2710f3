"""Input checks: schema-checked ingestion and quarantine of unusable rows.

Each validator returns one row per (entity, problem) and can write the flagged
rows to a quarantine folder, so downstream radius and replay jobs can skip them
without anyone re-deriving the rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions import pages as P
from sitescope.functions.geo import valid_point
from sitescope.session import cut_lineage, fresh_output_dir
from sitescope.sources.tables import SCHEMAS, Inputs, check_schema, read_table

PAGE_COLUMNS = ["area_id", "dataset", "search_ord", "request_token", "body", "fetched_at"]


def _problems(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, problem name) for every check that holds."""
    arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return df.withColumn("problem", F.explode(arr))


def write_quarantine(flagged: DataFrame, path: str) -> None:
    """Write flagged rows as Parquet, replacing earlier output at ``path``."""
    flagged.write.mode("overwrite").parquet(path)


def response_page_report(pages: DataFrame) -> DataFrame:
    """One row per distinct archive row with its problem (or NULL), bad result count and copies."""
    distinct = pages.groupBy(*PAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    v = F.col("_v")
    parsed = P.with_object(distinct, "_v")
    status = P.string_at(v, "$.status")
    results = F.try_variant_get(v, "$.results", "array<variant>")
    problem = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(v.isNull(), F.lit("not_json"))
        .when(status.isNotNull() & ~status.isin("OK", "ZERO_RESULTS"), F.lit("error_status"))
        .when((status == "OK") & results.isNull(), F.lit("no_results"))
    )
    bad = F.coalesce(F.size(F.filter(results, P.element_unusable)), F.lit(0)).cast("bigint")
    return parsed.select(
        *PAGE_COLUMNS, status.alias("status"), problem.alias("problem"), bad.alias("bad_results"), "copies")


def validate_response_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct archive row checked.

    Rows with a problem go, with their body, to ``out_dir/quarantine``; the
    other rows are passed on unchanged (repeats included) to ``out_dir/passed``
    for the replay jobs.
    """
    report = cut_lineage(response_page_report(Inputs(spark, base_dir).response_pages))
    target = out_dir or fresh_output_dir(spark, "response_pages_checked")
    write_quarantine(report.where(F.col("problem").isNotNull()), f"{target}/quarantine")
    usable_response_pages(report).write.mode("overwrite").parquet(f"{target}/passed")
    return report.select("area_id", "dataset", "search_ord", "request_token", "fetched_at",
                         "status", "problem", "bad_results", "copies")


def usable_response_pages(report: DataFrame) -> DataFrame:
    """Archive rows without a problem, as they were read: each distinct row repeated ``copies`` times."""
    ok = report.where(F.col("problem").isNull())
    return ok.select(*PAGE_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        *PAGE_COLUMNS)


def study_area_problems(areas: DataFrame) -> DataFrame:
    return _problems(areas, [
        ("bad_radius", F.col("radius").isNull() | (F.col("radius") <= 0)),
        ("bad_centre", ~valid_point("latitude", "longitude")),
    ]).select("area_id", "problem", "label", "latitude", "longitude", "radius")


def validate_study_areas(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Sites whose centre or radius cannot define a search circle."""
    flagged = study_area_problems(Inputs(spark, base_dir).study_areas)
    write_quarantine(flagged, quarantine_dir or fresh_output_dir(spark, "study_areas_quarantine"))
    return flagged


def place_problems(places: DataFrame) -> DataFrame:
    rows = places.dropDuplicates(["place_id", "collected_at"])
    lat, lng = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng)
    off = ~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0) | ((lat == 0) & (lng == 0))
    return _problems(rows, [
        ("no_coordinates", missing),
        ("bad_coordinates", ~missing & off),
        ("bad_rating", F.col("rating").isNotNull() & ~F.col("rating").between(1.0, 5.0)),
        ("bad_reviews", F.col("user_ratings_total") < 0),
    ])


def validate_places(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Directory rows with unusable coordinates, ratings or review counts."""
    flagged = place_problems(Inputs(spark, base_dir).places)
    write_quarantine(flagged, quarantine_dir or fresh_output_dir(spark, "places_quarantine"))
    return flagged.select("place_id", "collected_at", "problem")


def sector_problems(sectors: DataFrame) -> DataFrame:
    per_id = sectors.groupBy("sector_id").agg(F.count(F.lit(1)).alias("_rows"))
    rows = sectors.dropDuplicates().join(per_id, "sector_id")
    return _problems(rows, [
        ("repeated", F.col("_rows") > 1),
        ("zero_area", F.col("area_m2") <= 0),
        ("households_exceed_population", F.col("households").isNotNull() & (F.col("households") > F.col("population"))),
        ("no_income", F.col("income_total").isNull() & (F.col("population") > 0)),
        ("bad_centroid", ~F.coalesce(valid_point("latitude", "longitude"), F.lit(False))),
    ]).drop("_rows")


def validate_sectors(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Census sectors whose figures cannot be used as reported."""
    flagged = sector_problems(Inputs(spark, base_dir).sectors)
    write_quarantine(flagged, quarantine_dir or fresh_output_dir(spark, "sectors_quarantine"))
    return flagged.select("sector_id", "problem").distinct()


def ingest_raw_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw input read with its declared schema: rows, exact repeats, NULL first columns.

    A missing or retyped column fails the run before any row is read.
    """
    for name in SCHEMAS:
        check_schema(spark, base_dir, name)
    parts = []
    for name, schema in SCHEMAS.items():
        df = read_table(spark, base_dir, name)
        first = schema.fields[0].name
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        stats = distinct_rows.agg(
            F.sum("_c").alias("rows_read"),
            F.count(F.lit(1)).alias("_distinct"),
            F.sum(F.when(F.col(first).isNull(), F.col("_c")).otherwise(0)).alias("null_keys"),
        )
        parts.append(stats.select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
            (F.coalesce("rows_read", F.lit(0)) - F.col("_distinct")).cast("bigint").alias("repeats"),
            F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements of the validators' reports, one SELECT per problem rule.
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_NUMBER_OR_NULL = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
_ELEMENT_UNUSABLE_SQL = (
    "json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.place_id') <> 'VARCHAR', true)"
    + "".join(f" OR coalesce(json_type(e, '$.{f}') NOT IN {_NUMBER_OR_NULL}, false)"
              for f in ("rating", "geometry.location.lat", "geometry.location.lng"))
    + " OR coalesce(json_type(e, '$.user_ratings_total') <> 'NULL' AND ("
      f"json_type(e, '$.user_ratings_total') NOT IN {_NUMBER_TYPES} "
      "OR CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE) "
      "<> floor(CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE))), false)"
)

VALIDATE_RESPONSE_PAGES_SQL = f"""
WITH d AS (SELECT area_id, dataset, search_ord, request_token, body, fetched_at, count(*) AS copies
           FROM response_pages GROUP BY ALL),
t AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM d),
u AS (SELECT *, CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
             CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN json_extract(j, '$.results[*]') END AS els
      FROM t)
SELECT area_id, dataset, search_ord, request_token, fetched_at, status,
       CASE WHEN body IS NULL THEN 'null_body' WHEN j IS NULL THEN 'not_json'
            WHEN status IS NOT NULL AND status NOT IN ('OK', 'ZERO_RESULTS') THEN 'error_status'
            WHEN status = 'OK' AND els IS NULL THEN 'no_results' END AS problem,
       CAST(coalesce(len(list_filter(els, lambda e: {_ELEMENT_UNUSABLE_SQL})), 0) AS BIGINT) AS bad_results,
       copies
FROM u
"""

VALIDATE_STUDY_AREAS_SQL = """
SELECT area_id, 'bad_radius' AS problem, label, latitude, longitude, radius FROM study_areas
WHERE radius IS NULL OR radius <= 0
UNION ALL
SELECT area_id, 'bad_centre', label, latitude, longitude, radius FROM study_areas
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
   OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
"""

VALIDATE_PLACES_SQL = """
WITH p AS (SELECT DISTINCT ON (place_id, collected_at) * FROM places),
q AS (SELECT *, latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) AS missing FROM p)
SELECT place_id, collected_at, 'no_coordinates' AS problem FROM q WHERE missing
UNION ALL
SELECT place_id, collected_at, 'bad_coordinates' FROM q
WHERE NOT missing AND (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
                       OR (latitude = 0 AND longitude = 0))
UNION ALL
SELECT place_id, collected_at, 'bad_rating' FROM q WHERE rating IS NOT NULL AND (isnan(rating) OR rating NOT BETWEEN 1 AND 5)
UNION ALL
SELECT place_id, collected_at, 'bad_reviews' FROM q WHERE user_ratings_total < 0
"""

VALIDATE_SECTORS_SQL = """
WITH n AS (SELECT sector_id, count(*) AS k FROM sectors GROUP BY ALL),
s AS (SELECT DISTINCT * FROM sectors)
SELECT DISTINCT sector_id, problem FROM (
  SELECT sector_id, 'repeated' AS problem FROM n WHERE k > 1
  UNION ALL SELECT sector_id, 'zero_area' FROM s WHERE area_m2 <= 0
  UNION ALL SELECT sector_id, 'households_exceed_population' FROM s
            WHERE households IS NOT NULL AND households > population
  UNION ALL SELECT sector_id, 'no_income' FROM s WHERE income_total IS NULL AND population > 0
  UNION ALL SELECT sector_id, 'bad_centroid' FROM s
            WHERE isnan(latitude) OR isnan(longitude) OR latitude NOT BETWEEN -90 AND 90
               OR longitude NOT BETWEEN -180 AND 180)
"""

# Rows, exact repeats and NULL first columns of every input table.
INGEST_RAW_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeats, "
    f"(SELECT count(*) FROM {name} WHERE {schema.fields[0].name} IS NULL) AS null_keys"
    for name, schema in SCHEMAS.items())
