"""Coverage of people and places by candidate sites: greedy selection, gaps and duplicates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions.geo import EARTH_RADIUS_M, haversine_m, valid_point
from sitescope.functions.text import fold
from sitescope.operators.circle_sums import sums_within
from sitescope.operators.components import connected_components
from sitescope.operators.radius_join import circle_cells, point_cells, within_radius
from sitescope.plans.directory import current_places, distinct_sectors, sector_pairs, valid_sites
from sitescope.session import cut_lineage
from sitescope.sources.tables import Inputs

# Search distances (metres) of the widening nearest-site search; the last ring spans the whole globe.
SEARCH_RINGS = [10_000, 40_000, 160_000, 640_000, 2_560_000, math.pi * EARTH_RADIUS_M + 1.0]
SAME_PLACE_M = 50.0
# Grid cell (degrees, dividing 360) less than SAME_PLACE_M across at any latitude:
# 0.0003 degrees is at most 33.4 m north-south and east-west, 47.2 m diagonally.
LINK_CELL_DEG = 0.0003
# Listings this close to a pole (degrees of latitude) are linked by name, not
# through the fine grid: outside it a SAME_PLACE_M circle spans at most about
# 200 longitude cells of LINK_CELL_DEG.
POLAR_MARGIN_DEG = 1.0


def greedy_site_selection(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Pick up to ``k`` sites, each covering the most population not yet covered.

    Sites keep their gain, the uncovered population inside. When a site is chosen, the others
    lose what its new sectors gave them, so every sector is added and taken away once at most.
    """
    t = Inputs(spark, base_dir)
    sites = valid_sites(t.study_areas)

    def inside(sectors: DataFrame) -> DataFrame:
        return sums_within(sectors, sites, "area_id", F.array("radius"), ["population"]).select("area_id", "population")

    left = cut_lineage(distinct_sectors(t.sectors).select("sector_id", "latitude", "longitude", "population"))
    gains = cut_lineage(inside(left))
    chosen, steps = [], []
    total = 0
    for step in range(1, k + 1):
        best = gains.orderBy(F.desc("population"), "area_id").first()
        if best is None or best["population"] <= 0:
            break
        area, gain = best
        total += gain
        chosen.append(area)
        steps.append((step, area, gain, total))
        if step == k:
            break
        new = cut_lineage(sector_pairs(left, t.study_areas.where(F.col("area_id") == area)).select("sector_id").distinct())
        lost = inside(left.join(new, "sector_id", "left_semi")).withColumn("population", -F.col("population"))
        gains = cut_lineage(gains.unionByName(lost).where(~F.col("area_id").isin(chosen))
                            .groupBy("area_id").agg(F.sum("population").alias("population")))
        left = cut_lineage(left.join(new, "sector_id", "left_anti"))
    return spark.createDataFrame(steps, "step int, area_id bigint, gain bigint, covered_population bigint")


def uncovered_sectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Populated sectors inside no valid site, with the site whose edge is closest.

    The nearest site by gap (centre distance minus radius) is found by a widening
    ring search: at each ring every site within the ring distance is examined
    through the grid join, and a sector is settled once its best gap cannot be
    beaten by any site beyond the ring (gap ≤ ring − largest radius).
    """
    t = Inputs(spark, base_dir)
    sites = valid_sites(t.study_areas)
    sectors = distinct_sectors(t.sectors)
    inside = sector_pairs(t.sectors, t.study_areas).select("sector_id").distinct()
    todo = cut_lineage(
        sectors.where((F.col("population") > 0) & valid_point("latitude", "longitude"))
        .join(inside, "sector_id", "left_anti")
        .select("sector_id", "zone_id", "population", "latitude", "longitude"))
    max_radius = sites.select(F.max("radius").cast("double")).scalar()
    done = []
    for ring_m in SEARCH_RINGS:
        near = within_radius(todo, sites, radius=F.lit(ring_m))
        best = near.groupBy("sector_id").agg(
            F.min(F.struct((F.col("distance_m") - F.col("radius")).alias("gap"), "area_id")).alias("_b"))
        settled = cut_lineage(
            best.where(F.col("_b.gap") <= F.lit(ring_m) - max_radius)
            .select("sector_id", F.col("_b.area_id").alias("nearest_area_id"), F.col("_b.gap").alias("gap_m")))
        done.append(todo.join(settled, "sector_id"))
        todo = cut_lineage(todo.join(settled, "sector_id", "left_anti"))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("sector_id", "zone_id", "population", "nearest_area_id", "gap_m")


def place_entity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that are probably one business: same folded name within 50 m, linked transitively.

    Listings with the same folded name at the same coordinates are merged
    first. The rest is linked on a grid whose cells are less than 50 m across
    (``LINK_CELL_DEG``), so every listing of one name in one cell is within
    50 m of every other: they are linked to the cell's smallest id without
    comparing distances. Distances are only computed between listings of one
    name in different, neighbouring cells (a listing's own cell is left out of
    its candidate cells), and connected components join the links.
    """
    cur = current_places(Inputs(spark, base_dir).places, columns=["name", "latitude", "longitude"]).where(
        F.col("name").isNotNull() & valid_point("latitude", "longitude"))
    keyed = cur.select("place_id", fold(F.col("name")).alias("name_key"), "latitude", "longitude")
    spots = cut_lineage(
        point_cells(keyed.groupBy("name_key", "latitude", "longitude").agg(F.min("place_id").alias("rep")),
                    "latitude", "longitude", LINK_CELL_DEG))
    cell_reps = spots.groupBy("name_key", "_cell_y", "_cell_x").agg(F.min("rep").alias("cell_rep"))
    same_cell = (spots.join(cell_reps, ["name_key", "_cell_y", "_cell_x"])
                 .where(F.col("rep") != F.col("cell_rep"))
                 .select(F.col("rep").alias("src"), F.col("cell_rep").alias("dst")))
    a = spots.select(F.col("rep").alias("rep_a"), "name_key", F.col("latitude").alias("lat_a"),
                     F.col("longitude").alias("lng_a"), "_cell_y", "_cell_x")
    b = spots.select(F.col("rep").alias("rep_b"), "name_key", F.col("latitude").alias("centre_lat"),
                     F.col("longitude").alias("centre_lng"), F.col("_cell_y").alias("_own_y"),
                     F.col("_cell_x").alias("_own_x"), F.lit(SAME_PLACE_M).alias("radius"))
    # Near a pole a circle spans very many longitude cells of the fine grid (all
    # of them once it reaches the pole). Listings that close to a pole can only
    # link to listings within twice the margin of it, so those few are matched
    # by name alone and checked by distance.
    polar_b = F.abs(F.col("centre_lat")) >= 90.0 - POLAR_MARGIN_DEG
    near_cells = (circle_cells(b.where(~polar_b), "centre_lat", "centre_lng", "radius", LINK_CELL_DEG)
                  .where((F.col("_cell_y") != F.col("_own_y")) | (F.col("_cell_x") != F.col("_own_x"))))
    dist = haversine_m("lat_a", "lng_a", "centre_lat", "centre_lng")
    link = (F.col("rep_a") < F.col("rep_b")) & (dist <= SAME_PLACE_M)
    cross_cell = (a.join(near_cells, ["name_key", "_cell_y", "_cell_x"]).where(link)
                  .select(F.col("rep_a").alias("src"), F.col("rep_b").alias("dst")))
    polar_a = a.where(F.abs(F.col("lat_a")) >= 90.0 - 2 * POLAR_MARGIN_DEG).drop("_cell_y", "_cell_x")
    polar = (polar_a.join(b.where(polar_b).drop("_own_y", "_own_x"), "name_key").where(link)
             .select(F.col("rep_a").alias("src"), F.col("rep_b").alias("dst")))
    comp = connected_components(same_cell.unionByName(cross_cell).unionByName(polar))
    reps = spots.select("rep", "name_key", "latitude", "longitude")
    rep_label = reps.join(comp.withColumnRenamed("node", "rep"), "rep", "left").select(
        "name_key", "latitude", "longitude", F.coalesce("component", "rep").alias("cluster_id"))
    members = keyed.join(rep_label, ["name_key", "latitude", "longitude"])
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes.where(F.col("cluster_size") >= 2), "cluster_id").select(
        "place_id", "cluster_id", "cluster_size")


# DuckDB statements by brute force: every sector against every valid site,
# and name clusters as reachability over same-name links.
_VALID_SITES_SQL = """sites AS (SELECT area_id, latitude AS clat, longitude AS clng, radius FROM study_areas
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND radius > 0)"""

UNCOVERED_SECTORS_SQL = f"""
WITH {_VALID_SITES_SQL},
sec AS (SELECT DISTINCT * FROM sectors WHERE population > 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
g AS (SELECT sec.sector_id, sec.zone_id, sec.population, sites.area_id,
             2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(sites.clat - sec.latitude) / 2), 2)
                 + cos(radians(sec.latitude)) * cos(radians(sites.clat))
                 * pow(sin(radians(sites.clng - sec.longitude) / 2), 2)))) - sites.radius AS gap
      FROM sec CROSS JOIN sites)
SELECT sector_id, any_value(zone_id) AS zone_id, any_value(population) AS population,
       first(area_id ORDER BY gap, area_id) AS nearest_area_id, min(gap) AS gap_m
FROM g GROUP BY sector_id HAVING min(gap) > 0
"""

PLACE_ENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
cur AS (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY collected_at DESC) = 1),
p AS (SELECT place_id, latitude, longitude,
             trim(regexp_replace(strip_accents(lower(name)), '[\\s\\p{Z}\\x0B\\x85]+', ' ', 'g')) AS k
      FROM cur WHERE name IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
e AS (SELECT a.place_id AS x, b.place_id AS y FROM p a JOIN p b ON a.k = b.k AND a.place_id <> b.place_id
      WHERE 2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 50),
reach(x, y) AS (SELECT x, x FROM e UNION SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x),
c AS (SELECT x AS place_id, min(y) AS cluster_id FROM reach GROUP BY x)
SELECT place_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""
