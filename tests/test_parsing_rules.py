"""Rules for names, coordinates, response bodies and versioned tables that the input tables seldom test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sitescope.functions.text import name_contains
from sitescope.plans.history import read_current_places, upsert_current_places
from sitescope.plans.quality import response_page_report
from sitescope.plans.replay import parse_bodies, plain_decimal
from sitescope.sources.tables import PLACES, RESPONSE_PAGES


def test_names_match_whatever_their_diacritics(spark):
    names = spark.createDataFrame([("Phụ tùng ế", "phu tung e"), ("Ανταλλακτικά", "ανταλλακτικα"), ("Autopeças", "auto pecas")], "name string, term string")
    assert [r[0] for r in names.select(name_contains("name", "term")).collect()] == [True, True, False]


def test_coordinates_keep_every_digit(spark):
    numbers = [0.00012345678901234567, -1e-20, 12.5, -46.6333, 0.0, 1.25e8, 1e7, 12345678.75]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", plain_decimal(F.col("x")).alias("text")).collect()
    assert all(float(r["text"]) == r["x"] and "E" not in r["text"] for r in rows), rows


def test_response_bodies(spark):
    # Bodies made up for this test.
    bodies = ['{"status":"OK","results":[{"name":"a","name":"b"}]}', '{"status":"OK"} trailing', '{"status":"OK"}, {}',
              '{"status":"OK","next_page_token":7}', '{"status":"OK","next_page_token":null}', "[1]", None]
    rows = parse_bodies(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")).orderBy("i").collect()
    assert [r["is_object"] for r in rows][:6] == [True, False, False, True, True, False]
    assert [r["has_token"] for r in rows][3:5] == [True, False]
    assert rows[3]["next_page_token"] is None


def test_merge_never_takes_a_damaged_table_for_empty(spark, scratch):
    place = lambda i: (i, "n", "a", 4.0, 1, "OPERATIONAL", 1.0, 1.0, ["store"], dt.datetime(2026, 1, 1))
    first, second = (spark.createDataFrame([place(i)], PLACES) for i in "pq")
    table = os.path.join(scratch, "places")
    upsert_current_places(spark, first, table)
    upsert_current_places(spark, second, table)
    assert {r["place_id"] for r in read_current_places(spark, table).collect()} == {"p", "q"}
    os.rename(os.path.join(table, "finished"), os.path.join(scratch, "lost"))
    with pytest.raises(ValueError, match="no finished version"):
        upsert_current_places(spark, second, table)


def test_page_checks_do_not_depend_on_the_session(spark):
    # Bodies made up for this test: a repeated key, and text after the object.
    rows = [(1, "competitors", i, None, b, dt.datetime(2026, 1, 1)) for i, b in enumerate(
        ['{"status":"UNKNOWN","status":"OK","results":[]}', '{"status":"OK","results":[]} trailing'])]
    pages, name = spark.createDataFrame(rows, RESPONSE_PAGES), "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    try:
        for setting in ("false", "true"):
            spark.conf.set(name, setting)
            found = {r["search_ord"]: r["problem"] for r in response_page_report(pages).collect()}
            assert found == {0: None, 1: "not_json"} and spark.conf.get(name) == setting
    finally:
        spark.conf.set(name, before)
