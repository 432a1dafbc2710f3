"""The public business register: dated lifetimes of businesses, and how long stores last.

A new owner of a listed place gets a new register entry, so entries of one place
and activity whose periods touch are one business.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.functions.geo import valid_point
from sitescope.operators.radius_join import point_cells, within_radius
from sitescope.plans.quality import write_quarantine
from sitescope.session import cut_lineage, fresh_output_dir
from sitescope.sources.tables import Inputs

#: The day on which the register was extracted.
EXTRACTED_ON = dt.date(2026, 6, 30)
RIVAL_RADIUS_M = 2500
#: Stores are grouped by the number of rivals at their opening, from these numbers on.
RIVAL_GROUPS = (0, 1, 10, 100)
#: Grid cell less than RIVAL_RADIUS_M across: at most 1.7 km each way and 2.4 km diagonally.
CROWD_CELL_DEG = 0.015
YEARS = 10


def usable_entry() -> F.Column:
    """An entry with an opening day that is not after its closing day."""
    return F.col("opened_on").isNotNull() & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.col("opened_on")))


def lifetimes_of(entries: DataFrame) -> DataFrame:
    """One row per business of usable, distinct register entries.

    Entries of one place and activity are taken by opening day; one that opens after
    all before it have closed starts a new lifetime. Entries without a place stand alone.
    """
    never = F.lit(dt.date(9999, 12, 31))
    closed = F.coalesce("closed_on", never)
    by_day = Window.partitionBy("place_id", "activity").orderBy("opened_on", "register_id")
    listed = entries.where("place_id is not null").withColumn(
        "_before", F.max(closed).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    listed = listed.withColumn("_no", F.count_if(F.col("_before").isNull() | (F.col("opened_on") > F.col("_before"))).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_before")
    first = F.min(F.struct("opened_on", "register_id", "latitude", "longitude"))
    merged = listed.groupBy("place_id", "activity", "_no").agg(
        first.alias("_f"), F.max(closed).alias("_closed"), F.count(F.lit(1)).alias("entries"))
    alone = entries.where("place_id is null").select(
        "place_id", "activity", F.struct("opened_on", "register_id", "latitude", "longitude").alias("_f"),
        closed.alias("_closed"), F.lit(1).cast("long").alias("entries"))
    return merged.drop("_no").unionByName(alone).select(
        F.col("_f.register_id").alias("lifetime_id"), "place_id", "activity", "_f.latitude", "_f.longitude", "_f.opened_on",
        F.nullif("_closed", never).alias("closed_on"), "entries")


def business_lifetimes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One dated lifetime per business; entries with impossible days go to ``out_dir`` instead."""
    entries = cut_lineage(Inputs(spark, base_dir).business_register.dropDuplicates(["register_id"]))
    write_quarantine(entries.where(~usable_entry()), out_dir or fresh_output_dir(spark, "register_quarantine"))
    return lifetimes_of(entries.where(usable_entry()))


def with_crowding(stores: DataFrame, until: dt.date) -> DataFrame:
    """``stores`` with ``crowded``: the store's own grid cell alone had enough rivals for the last group when it opened.

    Every two stores of a cell are rivals, so those in business are counted by cell
    and day, and no pairs of stores are needed where they are many.
    """
    placed = point_cells(stores, "latitude", "longitude", CROWD_CELL_DEG)
    day = F.explode(F.array(F.struct(F.col("opened_on").alias("day"), F.lit(1).alias("n")), F.struct(F.col("closed_on").alias("day"), F.lit(-1).alias("n"))))
    changes = (placed.select("_cell_y", "_cell_x", day.alias("_d")).where(F.col("_d.day") <= until)
               .groupBy("_cell_y", "_cell_x", F.col("_d.day").alias("opened_on")).agg(F.sum("_d.n").alias("_n")))
    in_business = F.sum("_n").over(Window.partitionBy("_cell_y", "_cell_x").orderBy("opened_on"))
    itself = F.when(F.col("closed_on") == F.col("opened_on"), 0).otherwise(1)
    return (placed.join(changes.withColumn("_open", in_business).drop("_n"), ["_cell_y", "_cell_x", "opened_on"])
            .withColumn("crowded", F.col("_open") - itself >= RIVAL_GROUPS[-1]).select(*stores.columns, "crowded"))


def survival_of(stores: DataFrame, until: dt.date = EXTRACTED_ON) -> DataFrame:
    """Kaplan-Meier survival of ``stores`` by rivals at their opening and years since.

    ``stores`` has lifetime_id, latitude, longitude, opened_on and closed_on. Ages are
    counted before the estimate, so it works on days, not on stores.
    """
    known = cut_lineage(with_crowding(stores.where(valid_point("latitude", "longitude") & (F.col("opened_on") <= until)), until))
    # A store meets its rivals in the year in which it opened.
    others = known.select(F.col("lifetime_id").alias("_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"),
                          F.col("opened_on").alias("_opened"), F.col("closed_on").alias("_closed"),
                          F.explode(F.sequence(F.year("opened_on"), F.year(F.least("closed_on", F.lit(until))))).alias("_year"))
    there = ((F.col("distance_m") <= RIVAL_RADIUS_M) & (F.col("_id") != F.col("lifetime_id")) & (F.col("_opened") <= F.col("opened_on"))
             & (F.col("_closed").isNull() | (F.col("_closed") > F.col("opened_on"))))
    counted = within_radius(others, known.where(~F.col("crowded")).withColumn("_year", F.year("opened_on")), point_lat="_lat", point_lng="_lng",
                            centre_lat="latitude", centre_lng="longitude", radius=F.lit(RIVAL_RADIUS_M), keep=there, on=("_year",))
    rivals = counted.groupBy("lifetime_id").agg(F.count(F.lit(1)).alias("rivals"))
    group = F.greatest(*[F.when(F.col("crowded") | (F.coalesce("rivals", F.lit(0)) >= n), n) for n in RIVAL_GROUPS], F.lit(0))
    has_closed = F.coalesce(F.col("closed_on") <= until, F.lit(False))
    ages = known.join(rivals, "lifetime_id", "left").groupBy(
        group.alias("rivals_from"), F.datediff(F.when(has_closed, F.col("closed_on")).otherwise(until), "opened_on").alias("age")).agg(
        F.count(F.lit(1)).alias("stores"), F.count_if(has_closed).alias("closed"))
    older = Window.partitionBy("rivals_from").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    years = F.explode(F.sequence(F.lit(1), F.lit(YEARS))).alias("years")
    rows = ages.withColumn("left", 1 - F.col("closed") / F.sum("stores").over(older)).select("*", years)
    days = F.col("years") * 365
    out = rows.groupBy("rivals_from", "years").agg(
        F.sum("stores").alias("stores"), F.coalesce(F.sum(F.when(F.col("age") >= days, F.col("stores"))), F.lit(0)).alias("at_risk"),
        F.product(F.when(F.col("age") <= days, F.col("left")).otherwise(1.0)).alias("survival"))
    return out.withColumn("survival", F.when(F.col("at_risk") > 0, F.col("survival")))


def store_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many parts stores survive one to ten years, by the number of rivals around them when they opened."""
    stores = business_lifetimes(spark, base_dir).where(F.col("activity") == "parts_retail")
    return survival_of(stores)


# DuckDB statements: entries that share a day are linked pairwise and linked entries
# walked to the end; survival is worked out store by store.
BUSINESS_LIFETIMES_SQL = """
WITH RECURSIVE
r AS (SELECT DISTINCT ON (register_id) *, coalesce(closed_on, DATE '9999-12-31') AS until FROM business_register
      WHERE opened_on IS NOT NULL AND (closed_on IS NULL OR closed_on >= opened_on)),
e AS (SELECT a.register_id AS x, b.register_id AS y FROM r a JOIN r b
      ON a.place_id = b.place_id AND a.activity = b.activity AND a.opened_on <= b.until AND b.opened_on <= a.until),
reach(x, y) AS (SELECT register_id, register_id FROM r UNION SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x),
g AS (SELECT x, min(y) AS grp FROM reach GROUP BY x)
SELECT first(register_id ORDER BY opened_on, register_id) AS lifetime_id, any_value(place_id) AS place_id, any_value(activity) AS activity,
       arg_min(struct_pack(v := latitude), (opened_on, register_id)).v AS latitude,
       arg_min(struct_pack(v := longitude), (opened_on, register_id)).v AS longitude,
       min(opened_on) AS opened_on, nullif(max(until), DATE '9999-12-31') AS closed_on, count(*) AS entries
FROM r JOIN g ON g.x = r.register_id GROUP BY g.grp
"""

STORE_SURVIVAL_SQL = f"""
WITH s AS (SELECT * FROM ({BUSINESS_LIFETIMES_SQL}) l WHERE activity = 'parts_retail' AND opened_on <= DATE '2026-06-30'
           AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
n AS (SELECT a.lifetime_id, count(b.lifetime_id) AS rivals FROM s a LEFT JOIN s b
      ON a.lifetime_id <> b.lifetime_id AND b.opened_on <= a.opened_on AND (b.closed_on IS NULL OR b.closed_on > a.opened_on)
      AND 2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
          * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 2500 GROUP BY a.lifetime_id),
a AS (SELECT CASE WHEN rivals >= 100 THEN 100 WHEN rivals >= 10 THEN 10 WHEN rivals >= 1 THEN 1 ELSE 0 END AS rivals_from,
             coalesce(closed_on <= DATE '2026-06-30', false) AS gone,
             least(coalesce(closed_on, DATE '2026-06-30'), DATE '2026-06-30') - opened_on AS age
      FROM s JOIN n USING (lifetime_id)),
k AS (SELECT rivals_from, age, count(*) FILTER (WHERE gone) AS d, sum(count(*)) OVER (PARTITION BY rivals_from ORDER BY age DESC) AS n
      FROM a GROUP BY rivals_from, age),
y AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS years),
r AS (SELECT a.rivals_from, y.years, count(*) AS stores, count(*) FILTER (WHERE a.age >= 365 * y.years) AS at_risk FROM a CROSS JOIN y GROUP BY ALL),
f AS (SELECT k.rivals_from, y.years, product(CASE WHEN k.age <= 365 * y.years THEN 1 - k.d / k.n ELSE 1 END) AS survival
      FROM k CROSS JOIN y GROUP BY ALL)
SELECT CAST(rivals_from AS INTEGER) AS rivals_from, years, stores, at_risk, CASE WHEN at_risk > 0 THEN survival END AS survival
FROM r JOIN f USING (rivals_from, years)
"""
