"""Metros as markets: what lies within reach of any of a metro's candidate sites, each thing counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions.text import is_open
from sitescope.operators.radius_join import within_radius
from sitescope.plans.directory import (_FOLD, WITHIN_RADIUS_PLACES_SQL, WITHIN_RADIUS_SECTORS_SQL, current_places, distinct_sectors,
                                       search_matches, valid_sites)
from sitescope.sources.tables import Inputs


def within_metros(points: DataFrame, key: str, sites: DataFrame) -> DataFrame:
    """``points`` once for each metro (metro_id of ``sites``) with a site around them."""
    return within_radius(points, sites).drop("area_id", "centre_lat", "centre_lng", "radius", "distance_m").dropDuplicates(["metro_id", key])


def metro_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each metro's valid sites, and the residents, open competitors and open workshops inside any of them."""
    t = Inputs(spark, base_dir)
    metros = t.area_metros.where("metro_id is not null").dropDuplicates(["area_id"])
    sites = valid_sites(t.study_areas).join(metros, "area_id")
    sectors = within_metros(distinct_sectors(t.sectors).select("sector_id", "latitude", "longitude", "population"), "sector_id", sites)
    places = current_places(t.places).where(is_open())
    counts = [sites.groupBy("metro_id").agg(F.count(F.lit(1)).alias("sites")),
              sectors.groupBy("metro_id").agg(F.sum("population").alias("population"))]
    for dataset, name in (("competitors", "open_competitors"), ("workshops", "open_workshops")):
        matched = search_matches(places, t.searches, dataset, "place_type").select("place_id", "latitude", "longitude")
        counts.append(within_metros(matched, "place_id", sites).groupBy("metro_id").agg(F.count(F.lit(1)).alias(name)))
    out = metros.select("metro_id").distinct()
    for c in counts:
        out = out.join(c, "metro_id", "left")
    numbers = out.select("metro_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("sites", "population", "open_competitors", "open_workshops")])
    return numbers.withColumn("residents_per_competitor", F.try_divide(F.col("population").cast("double"), F.col("open_competitors").cast("double")))


def _open_places_sql(dataset: str) -> str:
    return f"""SELECT a.metro_id, count(DISTINCT p.place_id) AS n FROM ({WITHIN_RADIUS_PLACES_SQL}) p JOIN area_metros a USING (area_id)
        JOIN cur c USING (place_id) JOIN searches s ON s.dataset = '{dataset}' AND list_contains(c.types, s.place_type)
             AND ((s.keyword IS NULL AND c.name IS NOT NULL) OR contains({_FOLD.format(x='c.name')}, {_FOLD.format(x='s.keyword')}))
        GROUP BY a.metro_id"""


METRO_MARKET_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY collected_at DESC) = 1)
             WHERE business_status IS NULL OR NOT starts_with(business_status, 'CLOSED')),
v AS (SELECT a.metro_id, count(*) AS n FROM study_areas s JOIN area_metros a USING (area_id)
      WHERE s.radius > 0 AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180 GROUP BY a.metro_id),
p AS (SELECT metro_id, sum(population) AS n FROM (SELECT DISTINCT a.metro_id, x.sector_id, x.population FROM sectors x
      JOIN ({WITHIN_RADIUS_SECTORS_SQL}) i USING (sector_id) JOIN area_metros a USING (area_id)) GROUP BY metro_id),
c AS ({_open_places_sql('competitors')}), w AS ({_open_places_sql('workshops')})
SELECT m.metro_id, coalesce(v.n, 0) AS sites, CAST(coalesce(p.n, 0) AS BIGINT) AS population, coalesce(c.n, 0) AS open_competitors,
       coalesce(w.n, 0) AS open_workshops, coalesce(p.n, 0) / nullif(c.n, 0) AS residents_per_competitor
FROM (SELECT DISTINCT metro_id FROM area_metros WHERE metro_id IS NOT NULL) m LEFT JOIN v USING (metro_id)
LEFT JOIN p USING (metro_id) LEFT JOIN c USING (metro_id) LEFT JOIN w USING (metro_id)
"""
