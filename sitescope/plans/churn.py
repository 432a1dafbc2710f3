"""Market churn: each candidate site's competitors month by month, with entries, exits, ratings and reviews.

A place's state at the end of a calendar month (UTC) is its latest directory
snapshot taken up to then. A place is an open competitor of a site in a month
when that state matches a competitor search, is open and lies inside the
site's circle. Each place's snapshots are first reduced to one per month, so
a place with a very long history adds one row per month, and a state that
stays the same for many months is one row until it has been paired with sites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.functions.geo import haversine_m, valid_point
from sitescope.functions.text import is_open, name_contains
from sitescope.operators.dedup import latest_per_key
from sitescope.operators.radius_join import within_radius
from sitescope.plans.directory import _FOLD, _HAV, _PLACE_OK, _SITES, valid_sites
from sitescope.plans.history import merge_snapshots
from sitescope.sources.tables import Inputs

STATE_FIELDS = ["name", "types", "business_status", "latitude", "longitude"]


def utc_month(spark: SparkSession, ts: str) -> F.Column:
    """First day of the UTC calendar month holding ``ts``, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.trunc(F.to_date(F.to_utc_timestamp(F.col(ts), tz)), "month")


def monthly_states(spark: SparkSession, places: DataFrame, fields: Sequence[str] = STATE_FIELDS) -> DataFrame:
    """(place_id, month, until, state fields): each place's latest snapshot as of every month end.

    A row stands for all months from ``month`` to ``until``, in which the place has no newer
    snapshot. The last one of each place reaches to the last month of the directory.
    """
    last_month = places.select(F.max(utc_month(spark, "collected_at"))).scalar()
    snaps = merge_snapshots(None, places).withColumn("month", utc_month(spark, "collected_at")).where("place_id is not null and month is not null")
    per_month = latest_per_key(snaps.select("place_id", "month", "collected_at", *fields),
                               ["place_id", "month"], ["collected_at"])
    following = F.lead("month").over(Window.partitionBy("place_id").orderBy("month"))
    return per_month.select("place_id", "month", F.coalesce(F.add_months(following, -1), last_month).alias("until"), *fields)


def open_competitor_states(states: DataFrame, searches: DataFrame) -> DataFrame:
    """Those of ``states`` that are open and match a competitor search."""
    terms = searches.where(F.col("dataset") == "competitors").select("keyword", "place_type")
    return (states.join(terms, F.array_contains("types", F.col("place_type"))
                        & name_contains(F.col("name"), F.col("keyword")), "left_semi")
            .where(is_open()))


def site_months(spark: SparkSession, sites: DataFrame, places: DataFrame) -> DataFrame:
    """Every site with every month from the directory's first to its last."""
    first, last = (places.select(f(utc_month(spark, "collected_at"))).scalar() for f in (F.min, F.max))
    return sites.select("area_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))


def competitor_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid site and month: open competitors inside, their mean rating, and the reviews they gained
    since the month before (a place first seen this month gained none).

    States are paired with sites first and then counted in each of their months.
    """
    t = Inputs(spark, base_dir)
    states = monthly_states(spark, t.places, [*STATE_FIELDS, "rating", "user_ratings_total"])
    before = F.lag("user_ratings_total").over(Window.partitionBy("place_id").orderBy("month"))
    matched = open_competitor_states(states.withColumn("growth", F.col("user_ratings_total") - before), t.searches)
    sites = valid_sites(t.study_areas)
    inside = within_radius(matched.select(F.col("month").alias("since"), "until", "latitude", "longitude", "rating", "growth"), sites)
    months = inside.select("area_id", "since", "rating", "growth", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # Reviews were gained in the month of the snapshot, none in those it is carried on to.
    per_month = months.groupBy("area_id", "month").agg(
        F.count(F.lit(1)).alias("competitors"), F.avg("rating").alias("mean_rating"),
        F.sum(F.when(F.col("month") == F.col("since"), F.col("growth"))).alias("review_growth"))
    return site_months(spark, sites, t.places).join(per_month, ["area_id", "month"], "left").select(
        "area_id", "month", F.coalesce("competitors", F.lit(0)).cast("bigint").alias("competitors"), "mean_rating",
        F.coalesce("review_growth", F.lit(0)).cast("bigint").alias("review_growth"))


def competitor_moves(spark: SparkSession, places: DataFrame, searches: DataFrame) -> DataFrame:
    """(month, latitude, longitude, other_lat, other_lng, step): where an open competitor appeared or vanished.

    A row with step 1 is where a competitor is from this month on, and the other point is
    where it was the month before; step -1 is the reverse. Points are NULL while a place
    is no open competitor. Months in which nothing changed have no rows.
    """
    snaps = merge_snapshots(None, places).withColumn("month", utc_month(spark, "collected_at"))
    per_month = latest_per_key(snaps.select("place_id", "month", "collected_at", *STATE_FIELDS), ["place_id", "month"], ["collected_at"])
    terms = searches.where(F.col("dataset") == "competitors").select("keyword", "place_type")
    matched = per_month.join(terms, F.array_contains("types", F.col("place_type"))
                             & name_contains(F.col("name"), F.col("keyword")), "left_semi")
    is_there = is_open() & valid_point("latitude", "longitude")
    where = F.when(is_there, F.struct("latitude", "longitude"))
    found = matched.select("place_id", "month", where.alias("now"))
    states = per_month.select("place_id", "month").join(found, ["place_id", "month"], "left")
    before = F.lag("now").over(Window.partitionBy("place_id").orderBy("month"))
    moved = states.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.col("now").alias("at"), F.col("before").alias("other"), F.lit(1).alias("step")),
                    F.struct(F.col("before").alias("at"), F.col("now").alias("other"), F.lit(-1).alias("step")))
    return moved.select("month", F.inline(sides)).where("at is not null").select(
        "month", "at.latitude", "at.longitude", F.col("other.latitude").alias("other_lat"), F.col("other.longitude").alias("other_lng"), "step")


def competitor_entry_exit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid site and month: open competitors inside, and how many entered or left since the month before.

    Only competitors that appeared, vanished or moved are paired with sites. They are
    counted by site and month right there, and the competitors inside are the sum of all
    entries less all exits so far.
    """
    t = Inputs(spark, base_dir)
    sites = valid_sites(t.study_areas)
    stayed = F.coalesce(haversine_m("other_lat", "other_lng", "centre_lat", "centre_lng") <= F.col("radius"), F.lit(False))
    changes = within_radius(competitor_moves(spark, t.places, t.searches), sites).where(~stayed).groupBy("area_id", "month").agg(
        F.count_if(F.col("step") == 1).alias("entries"), F.count_if(F.col("step") == -1).alias("exits"))
    grid = site_months(spark, sites, t.places).join(changes, ["area_id", "month"], "left").fillna(0, ["entries", "exits"])
    by_month = Window.partitionBy("area_id").orderBy("month")
    so_far = F.sum(F.col("entries") - F.col("exits")).over(by_month)
    # Those found in the first month were there already.
    return grid.select("area_id", "month", so_far.alias("competitors"),
                       F.when(F.row_number().over(by_month) == 1, F.lit(0)).otherwise(F.col("entries")).cast("bigint").alias("entries"), "exits")


# DuckDB statement: the as-of state of every place at every month end by a
# join of months with snapshots, then set differences between months.
_MONTHLY_COMPETITORS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (place_id, collected_at) * FROM places),
b AS (SELECT CAST(min(date_trunc('month', collected_at)) AS DATE) AS lo,
             CAST(max(date_trunc('month', collected_at)) AS DATE) AS hi FROM s),
months AS (SELECT CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
st AS (SELECT m.month, s.* FROM months m JOIN s ON s.collected_at < m.month + INTERVAL 1 MONTH
       QUALIFY row_number() OVER (PARTITION BY s.place_id, m.month ORDER BY s.collected_at DESC) = 1),
c AS (SELECT * FROM st
      WHERE (business_status IS NULL OR NOT starts_with(business_status, 'CLOSED'))
        AND EXISTS (SELECT 1 FROM searches q WHERE q.dataset = 'competitors' AND list_contains(st.types, q.place_type)
                    AND ((q.keyword IS NULL AND st.name IS NOT NULL)
                         OR contains({_FOLD.format(x='st.name')}, {_FOLD.format(x='q.keyword')})))),
{_SITES},
pres AS (SELECT sites.area_id, c.place_id, c.month FROM c CROSS JOIN sites
         WHERE {_PLACE_OK} AND {_HAV.format(lat1='c.latitude', lng1='c.longitude', lat2='sites.clat', lng2='sites.clng')}
               <= sites.radius)"""

COMPETITOR_ENTRY_EXIT_SQL = f"""{_MONTHLY_COMPETITORS_SQL},
prev AS (SELECT area_id, place_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM pres),
ent AS (SELECT * FROM (SELECT * FROM pres EXCEPT SELECT * FROM prev) WHERE month > (SELECT lo FROM b)),
ex AS (SELECT * FROM (SELECT * FROM prev EXCEPT SELECT * FROM pres) WHERE month <= (SELECT hi FROM b))
SELECT sites.area_id, months.month,
       (SELECT count(*) FROM pres p WHERE p.area_id = sites.area_id AND p.month = months.month) AS competitors,
       (SELECT count(*) FROM ent e WHERE e.area_id = sites.area_id AND e.month = months.month) AS entries,
       (SELECT count(*) FROM ex x WHERE x.area_id = sites.area_id AND x.month = months.month) AS exits
FROM sites CROSS JOIN months
"""

# The same states; a competitor's reviews are compared with its own state a month earlier.
COMPETITOR_RATING_TREND_SQL = f"""{_MONTHLY_COMPETITORS_SQL},
g AS (SELECT p.area_id, p.month, c.rating, c.user_ratings_total - o.user_ratings_total AS growth
      FROM pres p JOIN c USING (place_id, month)
      LEFT JOIN st o ON o.place_id = p.place_id AND o.month + INTERVAL 1 MONTH = p.month)
SELECT sites.area_id, months.month, count(g.area_id) AS competitors, avg(g.rating) AS mean_rating,
       CAST(coalesce(sum(g.growth), 0) AS BIGINT) AS review_growth
FROM sites CROSS JOIN months LEFT JOIN g ON g.area_id = sites.area_id AND g.month = months.month
GROUP BY ALL
"""
