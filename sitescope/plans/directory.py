"""Searching the places directory: what the nearby-search service computes, as Spark jobs.

The collectors ask a remote service for businesses of a type, optionally
matching a keyword, within a radius of a centre. Given a directory of places,
the same answer is a filter on type, a name match against the search terms and
a radius join against the candidate sites, followed by first-match-wins
tagging. Every site is handled in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions.geo import haversine_m, valid_point, valid_site
from sitescope.functions.text import fold, name_contains
from sitescope.operators.dedup import latest_per_key
from sitescope.operators.radius_join import within_radius
from sitescope.session import cut_lineage, fresh_output_dir
from sitescope.sources.raw_csv import write_csv
from sitescope.sources.tables import Inputs

PLACE_COLUMNS = [
    "place_id", "name", "address", "rating", "user_ratings_total",
    "business_status", "latitude", "longitude",
]

# The collectors' fixed study area: centre (degrees) and radius (metres).
STUDY_CENTRE_LATITUDE = -23.675394
STUDY_CENTRE_LONGITUDE = -46.788774
STUDY_CENTRE_RADIUS_M = 2500


def current_places(places: DataFrame, with_history: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest snapshot of every place_id (exact repeats count once).

    ``columns`` names those wanted besides place_id (default: all); no others are read. With ``with_history`` also ``first_seen`` (earliest snapshot time) and
    ``snapshots`` (distinct snapshot times).
    """
    extra = []
    if with_history:
        extra = [F.min("collected_at").alias("first_seen"),
                 F.countDistinct("collected_at").alias("snapshots")]
    if columns is not None:
        places = places.select("place_id", "collected_at", *columns)
    return latest_per_key(places, ["place_id"], ["collected_at"], extra)


def valid_sites(areas: DataFrame) -> DataFrame:
    """Sites that define a circle, with the centre renamed for radius joins."""
    return areas.where(valid_site()).select(
        "area_id",
        F.col("latitude").alias("centre_lat"),
        F.col("longitude").alias("centre_lng"),
        "radius",
    )


def filter_type(places: DataFrame, searches: DataFrame) -> DataFrame:
    """Places whose ``types`` contain each searched ``place_type`` (exact, case-sensitive)."""
    kinds = searches.select("place_type").distinct()
    typed = places.select("place_id", "name", F.explode(F.array_distinct("types")).alias("place_type"))
    return typed.join(kinds, "place_type", "inner").select("place_type", "place_id", "name")


def match_keywords(places: DataFrame, searches: DataFrame) -> DataFrame:
    """(place_id, dataset, search_ord) for every search whose keyword the name contains.

    Matching ignores case, diacritics, outer white space and the length of white
    space runs; a NULL keyword matches every non-NULL name. The search list is
    a small scan, so Spark broadcasts it by its size estimate and the join is a
    filter per place.
    """
    terms = searches.select("dataset", "search_ord", "keyword")
    return (
        places.select("place_id", "name")
        .join(terms, name_contains(F.col("name"), F.col("keyword")), "inner")
        .select("place_id", "dataset", "search_ord")
    )


def search_matches(places: DataFrame, searches: DataFrame, dataset: str, tag: str) -> DataFrame:
    """Places matching any search of ``dataset``, tagged with the lowest matching search.

    A place matches a search when its types contain the search's place_type and
    its name contains the keyword (NULL keyword: any name). ``tag`` is the
    searched keyword for competitors and the searched type for workshops.

    The collectors' search terms are a short list, so each place looks them up in
    one array: the places are read once and neither joined nor shuffled.
    """
    terms = searches.where(F.col("dataset") == dataset).select(F.array_sort(F.collect_list(F.struct(
        "search_ord", F.col("keyword" if tag == "keyword" else "place_type").alias("tag"), "place_type",
        fold("keyword").alias("folded"))))).scalar()
    name = F.col("_name")

    def matches(term: Column) -> Column:
        named = F.when(term["folded"].isNull(), name.isNotNull()).otherwise(F.contains(name, term["folded"]))
        return F.array_contains("types", term["place_type"]) & named

    found = places.where("types is not null").withColumns({"_name": fold("name"), "_terms": terms}).withColumn(
        "_m", F.get(F.filter("_terms", matches), F.lit(0)))
    return found.where("_m is not null").select(F.col("_m.tag").alias("tag"), "_m.search_ord", *PLACE_COLUMNS)


def nearby_search(
    places: DataFrame, areas: DataFrame, searches: DataFrame, dataset: str, tag: str, tag_name: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """Every matching place within every valid site's radius, one row per (area_id, place_id).

    Pairs that are ``known`` (area_id, place_id) are left out. They travel with their place, so
    the pairs found, which are many more, need no shuffle.
    """
    matched = search_matches(current_places(places), searches, dataset, tag)
    if known is not None:
        matched = matched.join(known.groupBy("place_id").agg(F.collect_set("area_id").alias("_known")), "place_id", "left")
    pairs = within_radius(matched, valid_sites(areas))
    if known is not None:
        pairs = pairs.where(F.col("_known").isNull() | ~F.array_contains("_known", F.col("area_id")))
    return pairs.select(
        "area_id", F.col("tag").alias(tag_name), *PLACE_COLUMNS, "distance_m"
    )


def nearby_competitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competitor stores inside each site's radius, tagged with the first matching keyword."""
    t = Inputs(spark, base_dir)
    return nearby_search(t.places, t.study_areas, t.searches, "competitors", "keyword", "keyword_used")


def nearby_workshops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car-repair workshops inside each site's radius."""
    t = Inputs(spark, base_dir)
    return nearby_search(t.places, t.study_areas, t.searches, "workshops", "place_type", "business_type")


def study_centre_search(spark: SparkSession, base_dir: str, dataset: str, tag: str, tag_name: str) -> DataFrame:
    """One dataset for the collectors' fixed study centre (no distance column)."""
    t = Inputs(spark, base_dir)
    matched = search_matches(current_places(t.places), t.searches, dataset, tag)
    dist = haversine_m("latitude", "longitude", F.lit(STUDY_CENTRE_LATITUDE), F.lit(STUDY_CENTRE_LONGITUDE))
    inside = matched.where(valid_point("latitude", "longitude") & (dist <= STUDY_CENTRE_RADIUS_M))
    return inside.select(F.col("tag").alias(tag_name), *PLACE_COLUMNS)


def save_and_report(rows: DataFrame, out_dir: str, title: str, preview: int = 5) -> DataFrame:
    """Save ``rows`` as CSV with a header (replacing earlier output) and print the count and a preview."""
    rows = cut_lineage(rows)
    write_csv(rows, out_dir)
    print(f"{title}: {rows.count()} rows saved to {out_dir}")
    rows.show(preview, truncate=40)
    return rows


def reference_area_competitors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Auto-parts competitors within 2,500 m of the collectors' fixed study centre, saved as CSV."""
    rows = study_centre_search(spark, base_dir, "competitors", "keyword", "keyword_used")
    return save_and_report(rows, out_dir or fresh_output_dir(spark, "study_centre_competitors"), "competitors")


def reference_area_workshops(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Car-repair workshops within 2,500 m of the collectors' fixed study centre, saved as CSV."""
    rows = study_centre_search(spark, base_dir, "workshops", "place_type", "business_type")
    return save_and_report(rows, out_dir or fresh_output_dir(spark, "study_centre_workshops"), "workshops")


def within_radius_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (site, current place) pair with the place inside the site's circle."""
    t = Inputs(spark, base_dir)
    pts = current_places(t.places, columns=["latitude", "longitude"]).drop("collected_at")
    return within_radius(pts, valid_sites(t.study_areas)).select("area_id", "place_id", "distance_m")


def distinct_sectors(sectors: DataFrame) -> DataFrame:
    """Sectors with exact repeated rows counted once."""
    return sectors.dropDuplicates()


def sector_pairs(sectors: DataFrame, areas: DataFrame) -> DataFrame:
    """(area_id, sector) pairs whose centroid lies in the site's circle, with all sector columns."""
    return within_radius(distinct_sectors(sectors), valid_sites(areas)).drop("centre_lat", "centre_lng", "radius")


def within_radius_sectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (site, census sector) pair with the sector centroid inside the site's circle."""
    t = Inputs(spark, base_dir)
    return sector_pairs(t.sectors, t.study_areas).select("area_id", "sector_id", "zone_id", "distance_m")


def filter_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current places under each searched category."""
    t = Inputs(spark, base_dir)
    return filter_type(current_places(t.places, columns=["name", "types"]), t.searches)


def match_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current places matched against every search keyword."""
    t = Inputs(spark, base_dir)
    return match_keywords(current_places(t.places, columns=["name"]), t.searches)


# DuckDB SQL stating what the directory searches return, over tables registered
# under their own names; tests compare the Spark jobs with it.
_FOLD = "trim(regexp_replace(strip_accents(lower({x})), '\\s+', ' ', 'g'))"
_CURRENT_PLACES = """
cur AS (SELECT * FROM places
        QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY collected_at DESC) = 1)"""
_SITES = """
sites AS (SELECT area_id, latitude AS clat, longitude AS clng, radius FROM study_areas
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND radius > 0)"""
_PLACE_OK = ("c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND NOT isnan(c.latitude) "
             "AND NOT isnan(c.longitude) AND c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180")
_HAV = ("2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
        "* cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))))")


def _nearby_sql(dataset: str, tag_expr: str, tag_name: str) -> str:
    hav = _HAV.format(lat1="c.latitude", lng1="c.longitude", lat2="sites.clat", lng2="sites.clng")
    return f"""
WITH {_CURRENT_PLACES}, {_SITES},
m AS (SELECT c.place_id, min(s.search_ord) AS ord FROM cur c JOIN searches s
      ON s.dataset = '{dataset}' AND list_contains(c.types, s.place_type)
      AND (s.keyword IS NULL OR contains({_FOLD.format(x='c.name')}, {_FOLD.format(x='s.keyword')}))
      GROUP BY c.place_id),
d AS (SELECT sites.area_id, sites.radius, m.ord, c.*, {hav} AS distance_m
      FROM m JOIN cur c USING (place_id) CROSS JOIN sites WHERE {_PLACE_OK})
SELECT d.area_id, {tag_expr} AS {tag_name}, d.place_id, d.name, d.address, d.rating, d.user_ratings_total,
       d.business_status, d.latitude, d.longitude, d.distance_m
FROM d JOIN searches s ON s.dataset = '{dataset}' AND s.search_ord = d.ord
WHERE d.distance_m <= d.radius
"""


NEARBY_COMPETITORS_SQL = _nearby_sql("competitors", "s.keyword", "keyword_used")
NEARBY_WORKSHOPS_SQL = _nearby_sql("workshops", "s.place_type", "business_type")

WITHIN_RADIUS_PLACES_SQL = f"""
WITH {_CURRENT_PLACES}, {_SITES}
SELECT sites.area_id, c.place_id, {_HAV.format(lat1='c.latitude', lng1='c.longitude', lat2='sites.clat', lng2='sites.clng')} AS distance_m
FROM cur c CROSS JOIN sites
WHERE {_PLACE_OK} AND distance_m <= sites.radius
"""

WITHIN_RADIUS_SECTORS_SQL = f"""
WITH {_SITES}, sec AS (SELECT DISTINCT * FROM sectors)
SELECT sites.area_id, c.sector_id, c.zone_id,
       {_HAV.format(lat1='c.latitude', lng1='c.longitude', lat2='sites.clat', lng2='sites.clng')} AS distance_m
FROM sec c CROSS JOIN sites
WHERE {_PLACE_OK} AND distance_m <= sites.radius
"""

FILTER_TYPE_SQL = f"""
WITH {_CURRENT_PLACES}
SELECT DISTINCT s.place_type, c.place_id, c.name FROM cur c JOIN (SELECT DISTINCT place_type FROM searches) s
ON list_contains(c.types, s.place_type)
"""

MATCH_KEYWORDS_SQL = f"""
WITH {_CURRENT_PLACES}
SELECT c.place_id, s.dataset, s.search_ord FROM cur c JOIN searches s
ON (s.keyword IS NULL AND c.name IS NOT NULL)
   OR contains({_FOLD.format(x='c.name')}, {_FOLD.format(x='s.keyword')})
"""


def _study_centre_sql(dataset: str, tag_expr: str, tag_name: str) -> str:
    hav = _HAV.format(lat1="c.latitude", lng1="c.longitude", lat2="-23.675394", lng2="-46.788774")
    return f"""
WITH {_CURRENT_PLACES},
m AS (SELECT c.place_id, min(s.search_ord) AS ord FROM cur c JOIN searches s
      ON s.dataset = '{dataset}' AND list_contains(c.types, s.place_type)
      AND (s.keyword IS NULL OR contains({_FOLD.format(x='c.name')}, {_FOLD.format(x='s.keyword')}))
      GROUP BY c.place_id)
SELECT {tag_expr} AS {tag_name}, c.place_id, c.name, c.address, c.rating, c.user_ratings_total,
       c.business_status, c.latitude, c.longitude
FROM m JOIN cur c USING (place_id) JOIN searches s ON s.dataset = '{dataset}' AND s.search_ord = m.ord
WHERE {_PLACE_OK} AND {hav} <= 2500
"""


STUDY_CENTRE_COMPETITORS_SQL = _study_centre_sql("competitors", "s.keyword", "keyword_used")
STUDY_CENTRE_WORKSHOPS_SQL = _study_centre_sql("workshops", "s.place_type", "business_type")
