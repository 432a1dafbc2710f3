"""Registered vehicle fleet: cleaning, per-zone profiles and apportioning to candidate sites.

Vehicles are registered by zone, not by sector, so a site's fleet is
estimated by giving each zone a weight: the share of the zone's population
living inside the site's circle. Fleets are aggregated to one row per zone (or
zone and type) before they meet the weights, so the join is zones × sites, not
fleet rows × sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.functions.geo import per_km2, valid_site
from sitescope.plans.demographics import POPULATION_TOTAL_SQL, population_total_of, zone_weights_of
from sitescope.sources.tables import Inputs

AS_OF_YEAR = 2026
OLD_FROM = 10


def vehicle_type(c: str | Column = "vehicle_type") -> Column:
    """Trimmed, lower-cased vehicle type; NULL or empty as 'unknown'."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def known_year(as_of_year: int, c: str = "model_year") -> Column:
    """The model year when it lies in 1900..as_of_year, else NULL (unknown)."""
    return F.when(F.col(c).between(1900, as_of_year), F.col(c))


def clean_fleet_of(fleet: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return fleet.groupBy(
        "zone_id", vehicle_type().alias("vehicle_type"), known_year(as_of_year).alias("model_year")
    ).agg(F.sum("vehicles").cast("bigint").alias("vehicles"))


def weights(sectors: DataFrame, areas: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """(area_id, zone_id, w) for zones with population above 0."""
    return zone_weights_of(sectors, areas, pairs).where(F.col("weight").isNotNull()).select("area_id", "zone_id", F.col("weight").alias("w"))


def weighted_fleet(fleet: DataFrame, sectors: DataFrame, areas: DataFrame, pairs: DataFrame | None = None,
                   as_of_year: int = AS_OF_YEAR, old_from: int = OLD_FROM) -> DataFrame:
    """Per site, zone fleets apportioned by population weight: all vehicles, and over
    known model years the vehicles, vehicle-years of age and old vehicles.

    Fleets are aggregated to one row per zone first, so the join is zones × sites;
    fleet size and vehicle age both read this one aggregation.
    """
    year = known_year(as_of_year)
    known = year.isNotNull()
    age = F.greatest(F.lit(as_of_year) - year, F.lit(0))
    per_zone = fleet.groupBy("zone_id").agg(
        F.sum("vehicles").alias("_all"),
        F.sum(F.when(known, F.col("vehicles"))).alias("_v"),
        F.sum(F.when(known, F.col("vehicles") * age)).alias("_va"),
        F.sum(F.when(known & (age >= old_from), F.col("vehicles")).otherwise(F.when(known, 0))).alias("_vo"),
    )
    return weights(sectors, areas, pairs).join(per_zone, "zone_id").groupBy("area_id").agg(
        F.sum(F.col("_all").cast("double") * F.col("w")).alias("vehicles"),
        F.sum(F.col("_v") * F.col("w")).alias("_wv"),
        F.sum(F.col("_va") * F.col("w")).alias("_wva"),
        F.sum(F.col("_vo") * F.col("w")).alias("_wvo"),
    )


def fleet_size_columns() -> list[Column]:
    """A site's estimated vehicles, from its circle and its ``weighted_fleet``."""
    v = F.coalesce("vehicles", F.lit(0.0))
    return [v.alias("vehicles"), F.when(valid_site(), per_km2(v)).alias("vehicles_per_km2")]


def vehicle_age_columns() -> list[Column]:
    """The mean age and share of old ones among a site's vehicles, from its ``weighted_fleet``."""
    den = F.when(F.col("_wv") != 0, F.col("_wv"))
    return [F.try_divide(F.col("_wva"), den).alias("mean_age"), F.try_divide(F.col("_wvo"), den).alias("old_share")]


def fleet_of(fleet: DataFrame, sectors: DataFrame, areas: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of every study area, those without vehicles included."""
    circles = areas.select("area_id", "latitude", "longitude", "radius")
    return circles.join(weighted_fleet(fleet, sectors, areas), "area_id", "left").select("area_id", *columns)


def fleet_composition_of(fleet: DataFrame, sectors: DataFrame, areas: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    per_zone = fleet.groupBy("zone_id", vehicle_type().alias("vehicle_type")).agg(F.sum("vehicles").alias("_v"))
    per_type = weights(sectors, areas, pairs).join(per_zone, "zone_id").groupBy("area_id", "vehicle_type").agg(
        F.sum(F.col("_v").cast("double") * F.col("w")).alias("vehicles"))
    total = F.sum("vehicles").over(Window.partitionBy("area_id"))
    return per_type.select(
        "area_id", "vehicle_type", "vehicles",
        F.try_divide(F.col("vehicles"), F.when(total != 0, total)).alias("share"),
    )


def clean_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vehicle count per zone, normalised type and known model year."""
    return clean_fleet_of(Inputs(spark, base_dir).fleet)


def fleet_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated registered vehicles of each site, zones apportioned by population."""
    t = Inputs(spark, base_dir)
    return fleet_of(t.fleet, t.sectors, t.study_areas, fleet_size_columns())


def vehicle_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated mean vehicle age and share of old vehicles around each site."""
    t = Inputs(spark, base_dir)
    return fleet_of(t.fleet, t.sectors, t.study_areas, vehicle_age_columns())


def fleet_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's estimated fleet by vehicle type."""
    t = Inputs(spark, base_dir)
    return fleet_composition_of(t.fleet, t.sectors, t.study_areas)


def fleet_model_year_profile(spark: SparkSession, base_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Each zone's known-year fleet by model year, with share and cumulative share of newer years."""
    fleet = Inputs(spark, base_dir).fleet
    year = known_year(as_of_year)
    per_year = fleet.where(year.isNotNull()).groupBy("zone_id", year.alias("model_year")).agg(
        F.sum("vehicles").cast("bigint").alias("vehicles"))
    zone = Window.partitionBy("zone_id")
    newer = zone.orderBy(F.desc("model_year")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("vehicles").over(zone)
    den = F.when(total != 0, total.cast("double"))
    return per_year.select(
        "zone_id", "model_year", "vehicles",
        F.try_divide(F.col("vehicles").cast("double"), den).alias("share"),
        F.try_divide(F.sum("vehicles").over(newer).cast("double"), den).alias("cumulative_share"),
    )


def vehicles_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's estimated fleet against its resident population."""
    t = Inputs(spark, base_dir)
    v = fleet_of(t.fleet, t.sectors, t.study_areas, fleet_size_columns()).select("area_id", "vehicles")
    p = population_total_of(t.sectors, t.study_areas).select("area_id", "population")
    return v.join(p, "area_id").select(
        "area_id", "vehicles", "population",
        F.try_divide(F.col("vehicles"), F.when(F.col("population") != 0, F.col("population").cast("double"))).alias("per_capita"),
    )


# DuckDB statements of the fleet estimates over tables registered under their names.
_WEIGHTS_SQL = """
sites AS (SELECT area_id, latitude AS clat, longitude AS clng, radius FROM study_areas
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND radius > 0),
sec AS (SELECT DISTINCT * FROM sectors),
pairs AS (SELECT sites.area_id, sec.* FROM sec CROSS JOIN sites
          WHERE NOT isnan(sec.latitude) AND NOT isnan(sec.longitude)
            AND 2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(sites.clat - sec.latitude) / 2), 2)
                + cos(radians(sec.latitude)) * cos(radians(sites.clat))
                * pow(sin(radians(sites.clng - sec.longitude) / 2), 2)))) <= sites.radius),
z AS (SELECT zone_id, sum(population) AS zpop FROM sec GROUP BY 1),
w AS (SELECT p.area_id, p.zone_id, sum(p.population) / any_value(z.zpop) AS w
      FROM pairs p JOIN z USING (zone_id) WHERE z.zpop <> 0 GROUP BY 1, 2)"""

_TYPE_SQL = ("CASE WHEN regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g') = '' OR vehicle_type IS NULL "
             "THEN 'unknown' ELSE lower(regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g')) END")

CLEAN_FLEET_SQL = f"""
SELECT zone_id, {_TYPE_SQL} AS vehicle_type,
       CASE WHEN model_year BETWEEN 1900 AND 2026 THEN model_year END AS model_year,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM fleet GROUP BY 1, 2, 3
"""

FLEET_SIZE_SQL = f"""
WITH {_WEIGHTS_SQL},
zv AS (SELECT zone_id, sum(vehicles) AS v FROM fleet GROUP BY 1),
e AS (SELECT w.area_id, sum(zv.v * w.w) AS vehicles FROM w JOIN zv USING (zone_id) GROUP BY 1)
SELECT a.area_id, coalesce(e.vehicles, 0) AS vehicles,
       CASE WHEN a.latitude BETWEEN -90 AND 90 AND a.longitude BETWEEN -180 AND 180 AND a.radius > 0
            THEN coalesce(e.vehicles, 0) / (pi() * a.radius * a.radius / 1e6) END AS vehicles_per_km2
FROM study_areas a LEFT JOIN e USING (area_id)
"""

VEHICLE_AGE_SQL = f"""
WITH {_WEIGHTS_SQL},
k AS (SELECT zone_id, vehicles, greatest(2026 - model_year, 0) AS age FROM fleet
      WHERE model_year BETWEEN 1900 AND 2026),
e AS (SELECT w.area_id, sum(k.vehicles * w.w) AS wv, sum(k.vehicles * k.age * w.w) AS wva,
             sum(CASE WHEN k.age >= 10 THEN k.vehicles * w.w ELSE 0 END) AS wvo
      FROM w JOIN k USING (zone_id) GROUP BY 1)
SELECT a.area_id, CASE WHEN wv <> 0 THEN wva / wv END AS mean_age, CASE WHEN wv <> 0 THEN wvo / wv END AS old_share
FROM study_areas a LEFT JOIN e USING (area_id)
"""

FLEET_COMPOSITION_SQL = f"""
WITH {_WEIGHTS_SQL},
t AS (SELECT zone_id, {_TYPE_SQL} AS vehicle_type, sum(vehicles) AS v FROM fleet GROUP BY 1, 2),
e AS (SELECT w.area_id, t.vehicle_type, sum(t.v * w.w) AS vehicles FROM w JOIN t USING (zone_id) GROUP BY 1, 2)
SELECT area_id, vehicle_type, vehicles,
       CASE WHEN sum(vehicles) OVER (PARTITION BY area_id) <> 0
            THEN vehicles / sum(vehicles) OVER (PARTITION BY area_id) END AS share
FROM e
"""

FLEET_MODEL_YEAR_PROFILE_SQL = """
WITH y AS (SELECT zone_id, model_year, CAST(sum(vehicles) AS BIGINT) AS vehicles FROM fleet
           WHERE model_year BETWEEN 1900 AND 2026 GROUP BY 1, 2)
SELECT zone_id, model_year, vehicles,
       CASE WHEN sum(vehicles) OVER (PARTITION BY zone_id) <> 0
            THEN vehicles / sum(vehicles) OVER (PARTITION BY zone_id) END AS share,
       CASE WHEN sum(vehicles) OVER (PARTITION BY zone_id) <> 0
            THEN sum(vehicles) OVER (PARTITION BY zone_id ORDER BY model_year DESC)
                 / sum(vehicles) OVER (PARTITION BY zone_id) END AS cumulative_share
FROM y
"""

VEHICLES_PER_CAPITA_SQL = f"""
WITH v AS ({FLEET_SIZE_SQL}), p AS ({POPULATION_TOTAL_SQL})
SELECT area_id, v.vehicles, p.population, CASE WHEN p.population <> 0 THEN v.vehicles / p.population END AS per_capita
FROM v JOIN p USING (area_id)
"""
