"""Monthly competitor entries and exits per site."""

import datetime as dt

import pytest

from table_checks import assert_same_rows, duck
from sitescope.plans import churn
from sitescope.sources.tables import PLACES, SEARCHES, STUDY_AREAS


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_entry_exit_matches_duckdb_statement(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(churn.competitor_entry_exit(spark, base), duck(base, churn.COMPETITOR_ENTRY_EXIT_SQL))


def test_states_carry_forward_and_closures_exit(spark, scratch):
    def at(month, day=10):
        return dt.datetime(2026, month, day, 12, 0, 0)
    # Made-up directory: X opens in January, has no February snapshot (still
    # present), closes for good in March; Y first appears in February; Z is
    # never a competitor; W lies outside the circle.
    store = ["store"]
    places = [
        ("X", "Auto Peças Sul", "a", 4.0, 10, "OPERATIONAL", -23.6, -46.7, store, at(1)),
        ("X", "Auto Peças Sul", "a", 4.0, 10, "CLOSED_PERMANENTLY", -23.6, -46.7, store, at(3)),
        ("Y", "AUTO PECAS  NORTE", "a", 3.0, 5, None, -23.601, -46.7, store, at(2)),
        ("Z", "Padaria", "a", 4.5, 50, "OPERATIONAL", -23.6, -46.7, ["bakery"], at(1)),
        ("W", "Auto Peças Longe", "a", 4.0, 10, "OPERATIONAL", -22.0, -46.7, store, at(1)),
    ]
    searches = [("competitors", 0, "Auto Peças", "store"), ("workshops", 0, None, "car_repair")]
    areas = [(7, "Centro", -23.6, -46.7, 2500, at(1, 1))]
    root = f"{scratch}/churn"
    spark.createDataFrame(places, PLACES).write.parquet(f"{root}/places.parquet")
    spark.createDataFrame(searches, SEARCHES).write.parquet(f"{root}/searches.parquet")
    spark.createDataFrame(areas, STUDY_AREAS).write.parquet(f"{root}/study_areas.parquet")
    got = [(r.month.month, r.competitors, r.entries, r.exits)
           for r in churn.competitor_entry_exit(spark, root).orderBy("month").collect()]
    assert got == [(1, 1, 0, 0), (2, 2, 1, 0), (3, 1, 0, 1)]


def test_only_changes_are_paired_with_sites(spark, scratch):
    # Made-up directory: X stays as it is for three months and moves a little in the fourth.
    places = [("X", "Auto Peças Sul", "a", 4.0, month, "OPERATIONAL", -23.6 if month < 4 else -23.601, -46.7, ["store"],
               dt.datetime(2026, month, 10, 12)) for month in range(1, 5)]
    searches = spark.createDataFrame([("competitors", 0, "Auto Peças", "store")], SEARCHES)
    moves = churn.competitor_moves(spark, spark.createDataFrame(places, PLACES), searches)
    assert sorted((r.month.month, r.latitude, r.other_lat, r.step) for r in moves.collect()) == [
        (1, -23.6, None, 1), (4, -23.601, -23.6, 1), (4, -23.6, -23.601, -1)]
    root = f"{scratch}/moves"
    spark.createDataFrame(places, PLACES).write.parquet(f"{root}/places.parquet")
    searches.write.parquet(f"{root}/searches.parquet")
    areas = [(7, "Both", -23.6, -46.7, 2500, dt.datetime(2026, 1, 1)), (8, "First", -23.6, -46.7, 50, dt.datetime(2026, 1, 1))]
    spark.createDataFrame(areas, STUDY_AREAS).write.parquet(f"{root}/study_areas.parquet")
    got = [(r.area_id, r.month.month, r.competitors, r.entries, r.exits) for r in churn.competitor_entry_exit(spark, root).orderBy("area_id", "month").collect()]
    assert got == [*((7, m, 1, 0, 0) for m in range(1, 5)), *((8, m, 1, 0, 0) for m in range(1, 4)), (8, 4, 0, 0, 1)]


def test_state_is_one_row_until_the_next_snapshot(spark):
    # Made-up directory: X has snapshots in January, twice in April and in June; Y only in May.
    # Rows without an id or a time are never a state.
    def place(place_id, reviews, at):
        return (place_id, "Auto Peças", "a", 4.0, reviews, None, -23.6, -46.7, ["store"], at)
    places = spark.createDataFrame([
        place("X", 1, dt.datetime(2026, 1, 10)), place("X", 2, dt.datetime(2026, 4, 10)), place("X", 3, dt.datetime(2026, 4, 20)),
        place("X", None, dt.datetime(2026, 6, 1)), place("X", 9, None), place("Y", 5, dt.datetime(2026, 5, 31)),
        place("Z", 7, None), place(None, 8, dt.datetime(2026, 7, 1))], PLACES)
    states = churn.monthly_states(spark, places, ["user_ratings_total"]).collect()
    assert sorted((r.place_id, r.month.month, r.until.month, r.user_ratings_total) for r in states) == [
        ("X", 1, 3, 1), ("X", 4, 5, 3), ("X", 6, 7, None), ("Y", 5, 7, 5)]


def test_ratings_and_reviews_are_carried_to_months_without_snapshot(spark, scratch):
    # Made-up directory: X gains 6 reviews in March and closes in May; Y comes in March without a rating
    # and loses 2 reviews in April; a repeated row counts once, rows without an id or a time never.
    def place(place_id, rating, reviews, month, status=None):
        return (place_id, "Auto Peças", "a", rating, reviews, status, -23.6, -46.7, ["store"], month and dt.datetime(2026, month, 10))
    places = [place("X", 4.0, 10, 1), place("X", 5.0, 16, 3), place("X", 5.0, 16, 3), place("X", 5.0, 90, 5, "CLOSED_PERMANENTLY"),
              place("Y", None, 7, 3), place("Y", 3.0, 5, 4), place(None, 1.0, 3, 2), place("Z", 1.0, 3, None)]
    root = f"{scratch}/trend"
    spark.createDataFrame(places, PLACES).write.parquet(f"{root}/places.parquet")
    spark.createDataFrame([("competitors", 0, "Auto Peças", "store")], SEARCHES).write.parquet(f"{root}/searches.parquet")
    areas = [(7, "Centro", -23.6, -46.7, 2500, dt.datetime(2026, 1, 1)), (8, "Longe", 0.0, 0.0, 50, dt.datetime(2026, 1, 1))]
    spark.createDataFrame(areas, STUDY_AREAS).write.parquet(f"{root}/study_areas.parquet")
    got = [(r.area_id, r.month.month, r.competitors, r.mean_rating, r.review_growth)
           for r in churn.competitor_rating_trend(spark, root).orderBy("area_id", "month").collect()]
    assert got == [(7, 1, 1, 4.0, 0), (7, 2, 1, 4.0, 0), (7, 3, 2, 5.0, 6), (7, 4, 2, 4.0, -2), (7, 5, 1, 3.0, 0),
                   *((8, month, 0, None, 0) for month in range(1, 6))]
