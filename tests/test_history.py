"""Directory snapshot history: change log and current-places upsert."""

import datetime as dt

import pytest

from table_checks import assert_same_rows, duck
from sitescope.plans import history as h
from sitescope.sources.tables import PLACES

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def snap(pid, minutes, rating, reviews, status):
    return (pid, "Loja", "Rua 1", rating, reviews, status, -23.6, -46.7, ["store"], T0 + dt.timedelta(minutes=minutes))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_change_log_matches_duckdb_statement(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(h.places_change_log(spark, base), duck(base, h.PLACES_CHANGE_LOG_SQL))


def test_bucket_width_does_not_change_the_log(spark, odd):
    places = spark.read.schema(PLACES).parquet(f"{odd}/places.parquet")
    cols = ["place_id", "collected_at", "prev_collected_at", "rating_before", "rating_after",
            "reviews_before", "reviews_after", "status_before", "status_after"]
    fine = h.change_log(places, bucket_seconds=1).select(*cols)
    coarse = h.change_log(places, bucket_seconds=10 ** 9).select(*cols)
    assert fine.exceptAll(coarse).count() == 0 and coarse.exceptAll(fine).count() == 0


def test_changes_across_empty_buckets_and_null_equality(spark):
    rows = [
        snap("A", 0, 4.0, 10, "OPERATIONAL"),
        snap("A", 0, 4.0, 10, "OPERATIONAL"),       # exact repeat
        snap("A", 5, 4.0, 10, "OPERATIONAL"),       # no change
        snap("A", 600, None, None, "OPERATIONAL"),  # several empty hours later
        snap("A", 601, None, None, "OPERATIONAL"),  # NULL equals NULL
        snap("A", 900, None, None, None),
        snap("B", 0, 3.0, 1, "OPERATIONAL"),        # seen once
    ]
    got = h.change_log(spark.createDataFrame(rows, PLACES)).orderBy("collected_at").collect()
    assert [(r.place_id, r.collected_at - T0, r.prev_collected_at - T0) for r in got] == [
        ("A", dt.timedelta(minutes=600), dt.timedelta(minutes=5)),
        ("A", dt.timedelta(minutes=900), dt.timedelta(minutes=601)),
    ]
    assert got[0].rating_before == 4.0 and got[0].rating_after is None
    assert got[1].status_before == "OPERATIONAL" and got[1].status_after is None


def test_upsert_rerun_and_row_order_change_nothing(spark, odd, scratch):
    places = spark.read.schema(PLACES).parquet(f"{odd}/places.parquet")
    once = h.upsert_current_places(spark, places, f"{scratch}/a")
    twice = h.upsert_current_places(spark, places, f"{scratch}/a")
    shuffled = h.upsert_current_places(spark, places.orderBy("name").repartition(3), f"{scratch}/b")
    for other in (twice, shuffled):
        assert once.exceptAll(other).count() == 0 and other.exceptAll(once).count() == 0
    assert once.count() == places.select("place_id").distinct().count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_current_places_match_duckdb_statement(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    assert_same_rows(h.places_current_upsert(spark, base, f"{scratch}/current"), duck(base, h.PLACES_CURRENT_SQL))
