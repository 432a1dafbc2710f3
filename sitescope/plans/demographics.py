"""Census indicators of each candidate site from the sectors whose centroid lies inside it.

Sector membership comes from the grid radius join; every indicator is
aggregated per site and then left-joined to the study areas so that sites with
no sector (or an invalid circle) keep a row with zeros or NULL ratios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.plans.directory import distinct_sectors, sector_pairs
from sitescope.sources.tables import Inputs


def _pairs(sectors: DataFrame, areas: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Sector-site pairs, computed unless the caller already holds them."""
    return pairs if pairs is not None else sector_pairs(sectors, areas)


def pair_stats(pairs: DataFrame) -> DataFrame:
    """One row per site with every sum the population, density and income indicators use.

    The indicators (and the area profile, which needs all three) read this one
    aggregation, so the sector pairs are shuffled by site once.
    """
    reports = F.col("income_total").isNotNull()
    return pairs.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("sectors"),
        F.sum("population").alias("population"),
        F.sum("households").alias("households"),
        F.sum("area_m2").alias("_m2"),
        F.count_if(reports).alias("reporting_sectors"),
        F.sum("income_total").alias("income_total"),
        F.sum(F.when(reports, F.col("population"))).alias("_income_pop"),
        F.sum(F.when(reports & F.col("households").isNotNull(), F.col("income_total"))).alias("_hh_income"),
        F.sum(F.when(reports, F.col("households"))).alias("_income_hh"),
    )


def population_columns() -> list[Column]:
    """A site's sectors, residents and households, from its ``pair_stats``."""
    return [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sectors", "population", "households")]


def density_columns() -> list[Column]:
    """A site's land and residents per km² of it, from its ``pair_stats``."""
    land = F.coalesce(F.col("_m2"), F.lit(0)).cast("double") / 1e6
    return [land.alias("land_km2"), F.try_divide(F.col("population").cast("double"), F.when(land > 0, land)).alias("density")]


def income_columns() -> list[Column]:
    """A site's income in total, per person and per household, from its ``pair_stats``."""
    return [
        F.coalesce("reporting_sectors", F.lit(0)).cast("bigint").alias("reporting_sectors"),
        F.coalesce("income_total", F.lit(0)).cast("decimal(28,2)").alias("income_total"),
        F.try_divide(F.col("income_total").cast("double"),
                     F.when(F.col("_income_pop") != 0, F.col("_income_pop").cast("double"))).alias("per_person"),
        F.try_divide(F.col("_hh_income").cast("double"),
                     F.when(F.col("_income_hh") != 0, F.col("_income_hh").cast("double"))).alias("per_household"),
    ]


def census_of(sectors: DataFrame, areas: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of every study area, those without sectors included."""
    return areas.select("area_id").join(pair_stats(sector_pairs(sectors, areas)), "area_id", "left").select("area_id", *columns)


def population_total_of(sectors: DataFrame, areas: DataFrame) -> DataFrame:
    """Per study area: sectors, residents and households inside its circle."""
    return census_of(sectors, areas, population_columns())


def age_distribution_of(sector_ages: DataFrame, sectors: DataFrame, areas: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    pairs = _pairs(sectors, areas, pairs).select("area_id", "sector_id")
    ages = sector_ages.dropDuplicates().where(F.col("persons").isNotNull())
    per_band = pairs.join(ages, "sector_id").groupBy("area_id", "age_from").agg(
        F.sum("persons").alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("area_id"))
    return per_band.select(
        "area_id", "age_from", F.col("persons").cast("bigint").alias("persons"),
        F.try_divide(F.col("persons").cast("double"), F.when(total != 0, total.cast("double"))).alias("share"),
    )


def zone_weights_of(sectors: DataFrame, areas: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """(area_id, zone_id) with the zone's population inside the circle and its share of the zone."""
    inside = _pairs(sectors, areas, pairs).groupBy("area_id", "zone_id").agg(
        F.sum("population").alias("inside_population"))
    zones = distinct_sectors(sectors).groupBy("zone_id").agg(F.sum("population").alias("zone_population"))
    return inside.join(zones, "zone_id").select(
        "area_id", "zone_id",
        F.col("inside_population").cast("bigint").alias("inside_population"),
        F.col("zone_population").cast("bigint").alias("zone_population"),
        F.try_divide(F.col("inside_population").cast("double"),
                     F.when(F.col("zone_population") != 0, F.col("zone_population").cast("double"))).alias("weight"),
    )


def population_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resident population, sectors and households inside each site's circle."""
    t = Inputs(spark, base_dir)
    return population_total_of(t.sectors, t.study_areas)


def population_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residents per km² of land of the sectors inside each site."""
    t = Inputs(spark, base_dir)
    return census_of(t.sectors, t.study_areas, density_columns())


def income_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total income, per person and per household, of reporting sectors inside each site."""
    t = Inputs(spark, base_dir)
    return census_of(t.sectors, t.study_areas, income_columns())


def age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's residents by ten-year age band, as persons and share."""
    t = Inputs(spark, base_dir)
    return age_distribution_of(t.sector_ages, t.sectors, t.study_areas)


def zone_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each registration zone's population living inside each site."""
    t = Inputs(spark, base_dir)
    return zone_weights_of(t.sectors, t.study_areas)


def sector_age_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sector's age-band total against its reported population."""
    t = Inputs(spark, base_dir)
    sec = distinct_sectors(t.sectors).groupBy("sector_id").agg(F.max("population").alias("population"))
    ages = t.sector_ages.dropDuplicates().groupBy("sector_id").agg(
        F.countDistinct("age_from").alias("bands"), F.sum("persons").alias("band_persons"))
    out = sec.join(ages, "sector_id", "left")
    bands = F.coalesce("bands", F.lit(0)).cast("bigint")
    persons = F.coalesce("band_persons", F.lit(0)).cast("bigint")
    diff = (F.col("population") - persons).cast("bigint")
    return out.select(
        "sector_id", bands.alias("bands"), persons.alias("band_persons"), "population",
        diff.alias("difference"), ((bands == 10) & (diff == 0)).alias("complete"),
    )


# DuckDB statements of the census indicators (brute-force distance to every
# valid site, so they do not depend on the grid join).
SECTOR_PAIRS_SQL = """
sites AS (SELECT area_id, latitude AS clat, longitude AS clng, radius FROM study_areas
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND radius > 0),
sec AS (SELECT DISTINCT * FROM sectors),
pairs AS (SELECT sites.area_id, sec.* FROM sec CROSS JOIN sites
          WHERE NOT isnan(sec.latitude) AND NOT isnan(sec.longitude)
            AND sec.latitude BETWEEN -90 AND 90 AND sec.longitude BETWEEN -180 AND 180
            AND 2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(sites.clat - sec.latitude) / 2), 2)
                + cos(radians(sec.latitude)) * cos(radians(sites.clat))
                * pow(sin(radians(sites.clng - sec.longitude) / 2), 2)))) <= sites.radius)"""

POPULATION_TOTAL_SQL = f"""
WITH {SECTOR_PAIRS_SQL}
SELECT a.area_id, CAST(count(p.sector_id) AS BIGINT) AS sectors,
       CAST(coalesce(sum(p.population), 0) AS BIGINT) AS population,
       CAST(coalesce(sum(p.households), 0) AS BIGINT) AS households
FROM study_areas a LEFT JOIN pairs p USING (area_id) GROUP BY a.area_id
"""

POPULATION_DENSITY_SQL = f"""
WITH {SECTOR_PAIRS_SQL}
SELECT a.area_id, coalesce(sum(p.area_m2), 0) / 1e6 AS land_km2,
       CASE WHEN coalesce(sum(p.area_m2), 0) > 0 THEN sum(p.population) / (sum(p.area_m2) / 1e6) END AS density
FROM study_areas a LEFT JOIN pairs p USING (area_id) GROUP BY a.area_id
"""

INCOME_INDICATORS_SQL = f"""
WITH {SECTOR_PAIRS_SQL}, r AS (SELECT * FROM pairs WHERE income_total IS NOT NULL)
SELECT a.area_id, CAST(count(r.sector_id) AS BIGINT) AS reporting_sectors,
       CAST(coalesce(sum(r.income_total), 0) AS DECIMAL(28,2)) AS income_total,
       CASE WHEN sum(r.population) <> 0 THEN CAST(sum(r.income_total) AS DOUBLE) / sum(r.population) END AS per_person,
       CASE WHEN sum(r.households) <> 0
            THEN CAST(sum(CASE WHEN r.households IS NOT NULL THEN r.income_total END) AS DOUBLE) / sum(r.households) END
            AS per_household
FROM study_areas a LEFT JOIN r USING (area_id) GROUP BY a.area_id
"""

AGE_DISTRIBUTION_SQL = f"""
WITH {SECTOR_PAIRS_SQL},
ages AS (SELECT DISTINCT * FROM sector_ages WHERE persons IS NOT NULL),
b AS (SELECT p.area_id, g.age_from, sum(g.persons) AS persons FROM pairs p JOIN ages g USING (sector_id)
      GROUP BY 1, 2)
SELECT area_id, age_from, CAST(persons AS BIGINT) AS persons,
       CASE WHEN sum(persons) OVER (PARTITION BY area_id) <> 0
            THEN persons / sum(persons) OVER (PARTITION BY area_id) END AS share
FROM b
"""

ZONE_WEIGHTS_SQL = f"""
WITH {SECTOR_PAIRS_SQL},
z AS (SELECT zone_id, sum(population) AS zone_population FROM sec GROUP BY 1),
i AS (SELECT area_id, zone_id, sum(population) AS inside_population FROM pairs GROUP BY 1, 2)
SELECT i.area_id, i.zone_id, CAST(inside_population AS BIGINT) AS inside_population,
       CAST(zone_population AS BIGINT) AS zone_population,
       CASE WHEN zone_population <> 0 THEN inside_population / zone_population END AS weight
FROM i JOIN z USING (zone_id)
"""

SECTOR_AGE_CONSISTENCY_SQL = """
WITH sec AS (SELECT sector_id, max(population) AS population FROM (SELECT DISTINCT * FROM sectors) GROUP BY 1),
ages AS (SELECT sector_id, count(DISTINCT age_from) AS bands, sum(persons) AS band_persons
         FROM (SELECT DISTINCT * FROM sector_ages) GROUP BY 1)
SELECT s.sector_id, CAST(coalesce(bands, 0) AS BIGINT) AS bands,
       CAST(coalesce(band_persons, 0) AS BIGINT) AS band_persons, s.population,
       CAST(s.population - coalesce(band_persons, 0) AS BIGINT) AS difference,
       coalesce(bands, 0) = 10 AND s.population - coalesce(band_persons, 0) = 0 AS complete
FROM sec s LEFT JOIN ages USING (sector_id)
"""
