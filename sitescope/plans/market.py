"""The businesses around each site: cleaning, competition and workshop summaries.

All inputs come from replaying the archive (``plans.replay``). Summaries are
aggregated to one row per site before they meet the study areas, and every
study area keeps a row: counts default to 0, means and ratios are NULL when
their denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.functions.geo import haversine_m, per_km2, valid_point
from sitescope.functions.text import is_open, squash_space
from sitescope.operators.dedup import order_number, order_parts
from sitescope.plans import replay as R
from sitescope.plans.directory import NEARBY_COMPETITORS_SQL, current_places, nearby_search, search_matches, valid_sites
from sitescope.session import cut_lineage
from sitescope.sources.tables import Inputs

COMPETITORS = ("competitors",)
BUSINESS_COLUMNS = [
    "area_id", "place_id", "name", "address", "rating", "user_ratings_total", "business_status",
    "latitude", "longitude", "keyword_used", "is_competitor", "is_workshop", "is_open",
]


def businesses(pages: DataFrame, searches: DataFrame, datasets: Sequence[str] | None = None) -> DataFrame:
    """One clean row per (area_id, place_id), replayed from the archive.

    The kept row is the competitor table's row when the place is a competitor
    (its first competitor hit), else the workshop table's row. Pages of other
    ``datasets`` (default: none) are not even parsed.
    """
    if datasets is not None:
        pages = pages.where(F.col("dataset").isin(list(datasets)))
    parsed = R.parsed_pages(pages)
    numbers = R.page_numbers(parsed)
    order, competing = order_number(*R.HIT_ORDER), F.col("dataset") == "competitors"
    firsts = R.located_ids(parsed, numbers).where("place_id is not null").groupBy("area_id", "place_id").agg(
        F.min(F.when(competing, order)).alias("_c"), F.min(F.when(~competing, order)).alias("_w"))
    wanted = firsts.select(
        "area_id", F.when(F.col("_c").isNotNull(), "competitors").otherwise("workshops").alias("dataset"),
        *order_parts(F.coalesce("_c", "_w"), *R.HIT_ORDER),
        F.col("_c").isNotNull().alias("is_competitor"), F.col("_w").isNotNull().alias("is_workshop"))
    hits = R.tag_hits(R.fetch_hits(parsed, numbers, wanted, ["is_competitor", "is_workshop"]), searches)
    lat, lng = F.col("latitude"), F.col("longitude")
    return hits.select(
        "area_id", "place_id",
        squash_space("name").alias("name"),
        squash_space("address").alias("address"),
        "rating", "user_ratings_total", "business_status",
        F.when(~F.isnan(lat) & lat.between(-90.0, 90.0), lat).alias("latitude"),
        F.when(~F.isnan(lng) & lng.between(-180.0, 180.0), lng).alias("longitude"),
        F.when(F.col("is_competitor"), F.col("tag")).alias("keyword_used"),
        "is_competitor", "is_workshop",
        is_open("business_status").alias("is_open"),
    )


def clean_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean row per site and place with competitor, workshop and open flags."""
    t = Inputs(spark, base_dir)
    return businesses(t.response_pages, t.searches).select(*BUSINESS_COLUMNS)


def site_centres(areas: DataFrame) -> DataFrame:
    """Every study area with its centre renamed for distance expressions.

    The areas are a plain scan whose size the planner knows from the files, so
    Spark decides the broadcast itself (autoBroadcastJoinThreshold, re-checked
    at run time by adaptive execution) and no counting job is needed.
    """
    return areas.select("area_id", F.col("latitude").alias("centre_lat"),
                        F.col("longitude").alias("centre_lng"), "radius")


def business_stats(biz: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per site with every aggregate the competition and workshop summaries use.

    Both summaries (and the area profile, which needs both) read this one
    aggregation, so the businesses are shuffled by site once.
    """
    comp, open_, work = F.col("is_competitor"), F.col("is_open"), F.col("is_workshop")
    open_comp = comp & open_
    both = open_comp & F.col("rating").isNotNull() & F.col("user_ratings_total").isNotNull()
    dist = F.when(
        open_comp & valid_point("latitude", "longitude") & valid_point("centre_lat", "centre_lng"),
        haversine_m("latitude", "longitude", "centre_lat", "centre_lng"),
    )
    located = biz.join(sites.select("area_id", "centre_lat", "centre_lng"), "area_id", "inner")
    return located.groupBy("area_id").agg(
        F.count_if(comp).alias("competitors"),
        F.count_if(open_comp).alias("open_competitors"),
        F.avg(F.when(open_comp, F.col("rating"))).alias("mean_rating"),
        F.sum(F.when(both, F.col("rating") * F.col("user_ratings_total"))).alias("_rw"),
        F.sum(F.when(both, F.col("user_ratings_total"))).alias("_w"),
        F.sum(F.when(open_comp, F.col("user_ratings_total"))).alias("_reviews"),
        F.min(dist).alias("nearest_m"),
        F.count_if(open_ & work).alias("open_workshops"),
        F.count_if(open_ & work & comp).alias("also_competitor"),
    )


def competition_columns() -> list[Column]:
    """A site's competition, from its circle and its ``business_stats``."""
    n = F.coalesce("competitors", F.lit(0)).cast("bigint")
    n_open = F.coalesce("open_competitors", F.lit(0)).cast("bigint")
    return [
        n.alias("competitors"),
        n_open.alias("open_competitors"),
        (n - n_open).alias("closed_competitors"),
        per_km2(n_open).alias("open_per_km2"),
        F.col("mean_rating"),
        F.try_divide(F.col("_rw"), F.when(F.col("_w") != 0, F.col("_w").cast("double"))).alias("weighted_rating"),
        F.coalesce("_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
        F.col("nearest_m"),
    ]


def workshop_columns() -> list[Column]:
    """A site's open workshops, from its circle and its ``business_stats``."""
    n = F.coalesce("open_workshops", F.lit(0)).cast("bigint")
    comp = F.coalesce("open_competitors", F.lit(0))
    return [
        n.alias("open_workshops"),
        per_km2(n).alias("workshops_per_km2"),
        F.try_divide(n.cast("double"), F.when(comp > 0, comp.cast("double"))).alias("per_open_competitor"),
        F.coalesce("also_competitor", F.lit(0)).cast("bigint").alias("also_competitor"),
    ]


def competition_summary_of(biz: DataFrame, areas: DataFrame) -> DataFrame:
    """Per study area: competitor counts, open density, ratings, reviews, nearest open one."""
    sites = site_centres(areas)
    return sites.join(business_stats(biz, sites), "area_id", "left").select("area_id", *competition_columns())


def workshop_summary_of(biz: DataFrame, areas: DataFrame) -> DataFrame:
    """Per study area: open workshops, their density, per open competitor, and overlaps."""
    sites = site_centres(areas)
    return sites.join(business_stats(biz, sites), "area_id", "left").select("area_id", *workshop_columns())


def competition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's competition: counts, density, ratings, reviews, nearest open competitor."""
    t = Inputs(spark, base_dir)
    return competition_summary_of(businesses(t.response_pages, t.searches, COMPETITORS), t.study_areas)


def workshop_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's car-repair workshops as a signal of local automotive activity."""
    t = Inputs(spark, base_dir)
    return workshop_summary_of(businesses(t.response_pages, t.searches), t.study_areas)


def competitor_workshop_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places that are both a parts competitor and a workshop in the same site."""
    t = Inputs(spark, base_dir)
    biz = businesses(t.response_pages, t.searches)
    return biz.where(F.col("is_competitor") & F.col("is_workshop")).select(
        "area_id", "place_id", "keyword_used", "name", "is_open")


def top_rated_competitors(spark: SparkSession, base_dir: str, k: int = 3, min_reviews: int = 10) -> DataFrame:
    """The ``k`` best-rated open competitors of each site with enough reviews."""
    t = Inputs(spark, base_dir)
    biz = businesses(t.response_pages, t.searches, COMPETITORS)
    eligible = biz.where(F.col("is_competitor") & F.col("is_open") & F.col("rating").isNotNull()
                         & (F.col("user_ratings_total") >= min_reviews))
    w = Window.partitionBy("area_id").orderBy(F.desc("rating"), F.desc("user_ratings_total"), "place_id")
    return (eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("area_id", "rank", "place_id", "name", "rating", "user_ratings_total"))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's competitors by whole-star rating band; unrated ones in band NULL."""
    t = Inputs(spark, base_dir)
    biz = businesses(t.response_pages, t.searches, COMPETITORS)
    return biz.groupBy("area_id", F.floor("rating").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("places"), F.count_if(F.col("is_open")).alias("open_places"))


def replay_vs_directory_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competitors found only by replaying the archive, or only in the directory, per site.

    Each replayed pair of a site and a place is looked up in the directory by its place, so the
    directory's pairs are never gathered to be compared.
    """
    t = Inputs(spark, base_dir)
    replayed = (businesses(t.response_pages, t.searches, COMPETITORS)
                .select("area_id", "place_id").join(t.study_areas.select("area_id"), "area_id", "left_semi"))
    listed = search_matches(current_places(t.places), t.searches, "competitors", "keyword").where(
        valid_point("latitude", "longitude")).select("place_id", "latitude", "longitude")
    distance = haversine_m("latitude", "longitude", "centre_lat", "centre_lng")
    found = cut_lineage(replayed.join(listed, "place_id", "left").join(valid_sites(t.study_areas), "area_id", "left").select(
        "area_id", "place_id", F.coalesce(distance <= F.col("radius"), F.lit(False)).alias("in_directory")))
    rest = nearby_search(t.places, t.study_areas, t.searches, "competitors", "keyword", "keyword_used", known=found.where("in_directory"))
    return found.where("not in_directory").select("area_id", "place_id", F.lit("replay_only").alias("side")).unionByName(
        rest.select("area_id", "place_id", F.lit("directory_only").alias("side")))


# DuckDB statements of the clean businesses table and the per-site summaries,
# built on the replay prefix. The white-space class spells out what Java's
# Unicode-aware \s matches.
_SPACE = r"[\s\p{Z}\x0B\x85]+"
_BUSINESSES_CTE = R.REPLAY_CTE_SQL + f""",
f AS (SELECT h.*, g.tag FROM hits h LEFT JOIN tags g USING (dataset, search_ord) WHERE h.place_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY area_id, dataset, place_id ORDER BY search_ord, page_number, pos) = 1),
m AS (SELECT *, bool_or(dataset = 'competitors') OVER w AS is_competitor,
             bool_or(dataset = 'workshops') OVER w AS is_workshop
      FROM f WINDOW w AS (PARTITION BY area_id, place_id)
      QUALIFY row_number() OVER (PARTITION BY area_id, place_id ORDER BY dataset) = 1),
biz AS (SELECT area_id, place_id,
               nullif(trim(regexp_replace(name, '{_SPACE}', ' ', 'g')), '') AS name,
               nullif(trim(regexp_replace(address, '{_SPACE}', ' ', 'g')), '') AS address,
               rating, user_ratings_total, business_status,
               CASE WHEN latitude BETWEEN -90 AND 90 THEN latitude END AS latitude,
               CASE WHEN longitude BETWEEN -180 AND 180 THEN longitude END AS longitude,
               CASE WHEN is_competitor THEN tag END AS keyword_used, is_competitor, is_workshop,
               business_status IS NULL OR NOT starts_with(business_status, 'CLOSED') AS is_open
        FROM m)"""

CLEAN_BUSINESSES_SQL = _BUSINESSES_CTE + """
SELECT * FROM biz
"""

COMPETITION_SUMMARY_SQL = _BUSINESSES_CTE + """,
c AS (SELECT b.*, 2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
             + cos(radians(b.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))
             AS d
      FROM biz b JOIN study_areas a USING (area_id)
      WHERE b.is_competitor AND a.latitude BETWEEN -90 AND 90 AND a.longitude BETWEEN -180 AND 180)
SELECT a.area_id, count(b.place_id) AS competitors,
       count(b.place_id) FILTER (WHERE b.is_open) AS open_competitors,
       count(b.place_id) FILTER (WHERE NOT b.is_open) AS closed_competitors,
       CASE WHEN a.radius > 0 THEN count(b.place_id) FILTER (WHERE b.is_open) / (pi() * a.radius * a.radius / 1e6) END
         AS open_per_km2,
       avg(b.rating) FILTER (WHERE b.is_open) AS mean_rating,
       sum(b.rating * b.user_ratings_total) FILTER (WHERE b.is_open AND b.rating IS NOT NULL
                                                    AND b.user_ratings_total IS NOT NULL)
         / nullif(sum(b.user_ratings_total) FILTER (WHERE b.is_open AND b.rating IS NOT NULL
                                                    AND b.user_ratings_total IS NOT NULL), 0) AS weighted_rating,
       CAST(coalesce(sum(b.user_ratings_total) FILTER (WHERE b.is_open), 0) AS BIGINT) AS total_reviews,
       (SELECT min(c.d) FROM c WHERE c.area_id = a.area_id AND c.is_open AND c.latitude IS NOT NULL
                                 AND c.longitude IS NOT NULL) AS nearest_m
FROM study_areas a LEFT JOIN biz b ON b.area_id = a.area_id AND b.is_competitor
GROUP BY a.area_id, a.radius
"""

WORKSHOP_SUMMARY_SQL = _BUSINESSES_CTE + """
SELECT a.area_id, count(b.place_id) FILTER (WHERE b.is_open AND b.is_workshop) AS open_workshops,
       CASE WHEN a.radius > 0 THEN count(b.place_id) FILTER (WHERE b.is_open AND b.is_workshop)
                                   / (pi() * a.radius * a.radius / 1e6) END AS workshops_per_km2,
       count(b.place_id) FILTER (WHERE b.is_open AND b.is_workshop)
         / nullif(count(b.place_id) FILTER (WHERE b.is_open AND b.is_competitor), 0) AS per_open_competitor,
       count(b.place_id) FILTER (WHERE b.is_open AND b.is_workshop AND b.is_competitor) AS also_competitor
FROM study_areas a LEFT JOIN biz b ON b.area_id = a.area_id
GROUP BY a.area_id, a.radius
"""

COMPETITOR_WORKSHOP_OVERLAP_SQL = _BUSINESSES_CTE + """
SELECT area_id, place_id, keyword_used, name, is_open FROM biz WHERE is_competitor AND is_workshop
"""

TOP_RATED_COMPETITORS_SQL = _BUSINESSES_CTE + """,
r AS (SELECT area_id, row_number() OVER (PARTITION BY area_id
                                         ORDER BY rating DESC, user_ratings_total DESC, place_id) AS rank,
             place_id, name, rating, user_ratings_total
      FROM biz WHERE is_competitor AND is_open AND rating IS NOT NULL AND user_ratings_total >= 10)
SELECT * FROM r WHERE rank <= 3
"""

RATING_HISTOGRAM_SQL = _BUSINESSES_CTE + """
SELECT area_id, CAST(floor(rating) AS INTEGER) AS band, count(*) AS places, count(*) FILTER (WHERE is_open) AS open_places
FROM biz WHERE is_competitor GROUP BY ALL
"""

REPLAY_VS_DIRECTORY_DIFF_SQL = f"""
WITH r AS (SELECT area_id, place_id FROM ({CLEAN_BUSINESSES_SQL}) b
           WHERE is_competitor AND area_id IN (SELECT area_id FROM study_areas)),
d AS (SELECT area_id, place_id FROM ({NEARBY_COMPETITORS_SQL}) n WHERE area_id IN (SELECT area_id FROM study_areas))
SELECT coalesce(r.area_id, d.area_id) AS area_id, coalesce(r.place_id, d.place_id) AS place_id,
       CASE WHEN d.place_id IS NULL THEN 'replay_only' ELSE 'directory_only' END AS side
FROM r FULL OUTER JOIN d ON r.area_id = d.area_id AND r.place_id = d.place_id
WHERE r.place_id IS NULL OR d.place_id IS NULL
"""
