"""Merging replayed tables into clean businesses, and per-site summaries."""

import datetime as dt
import json

import pytest

from sitescope.plans import market as m
from sitescope.plans import quality as q
from sitescope.plans import models
from sitescope.sources.tables import RESPONSE_PAGES, SEARCHES, STUDY_AREAS

T0 = dt.datetime(2026, 1, 1)
SEARCH_ROWS = [("competitors", 0, "Auto Peças", "store"), ("workshops", 0, None, "car_repair")]


def page(dataset, results):
    return (7, dataset, 0, None, json.dumps({"status": "OK", "results": results}), T0)


def test_clean_businesses_prefers_competitor_row(spark):
    comp = [{"place_id": "A", "name": "  Auto   Peças  X ", "vicinity": "Rua", "rating": 4.0,
             "geometry": {"location": {"lat": 95.0, "lng": -46.6}}},
            {"name": "no id"}]
    work = [{"place_id": "A", "name": "Oficina", "business_status": "CLOSED_PERMANENTLY"},
            {"place_id": "W", "name": "Oficina W", "business_status": "CLOSED_TEMPORARILY"}]
    pages = spark.createDataFrame([page("competitors", comp), page("workshops", work)], RESPONSE_PAGES)
    searches = spark.createDataFrame(SEARCH_ROWS, SEARCHES)
    got = {r.place_id: r for r in m.businesses(pages, searches).collect()}
    assert set(got) == {"A", "W"}
    a_row, w_row = got["A"], got["W"]
    assert a_row.name == "Auto Peças X" and a_row.latitude is None and a_row.longitude == -46.6
    assert a_row.is_competitor and a_row.is_workshop and a_row.is_open and a_row.keyword_used == "Auto Peças"
    assert not w_row.is_competitor and w_row.keyword_used is None and not w_row.is_open


def test_sites_without_competitors_keep_a_row(spark):
    pages = spark.createDataFrame([page("workshops", [{"place_id": "W"}])], RESPONSE_PAGES)
    searches = spark.createDataFrame(SEARCH_ROWS, SEARCHES)
    areas = spark.createDataFrame([(7, "x", -23.5, -46.6, 1000, T0), (8, "y", -23.5, -46.6, None, T0)], STUDY_AREAS)
    biz = m.businesses(pages, searches)
    comp = {r.area_id: r for r in m.competition_summary_of(biz, areas).collect()}
    assert comp[7].competitors == 0 and comp[7].mean_rating is None and comp[7].open_per_km2 == 0.0
    assert comp[8].open_per_km2 is None
    work = {r.area_id: r for r in m.workshop_summary_of(biz, areas).collect()}
    assert work[7].open_workshops == 1 and work[7].per_open_competitor is None


def test_validators_flag_dirty_rows(spark, odd, scratch):
    areas = {(r.area_id, r.problem) for r in q.validate_study_areas(spark, odd, f"{scratch}/qa").collect()}
    assert any(p == "bad_radius" for _, p in areas) and any(p == "bad_centre" for _, p in areas)
    report = q.validate_response_pages(spark, odd, f"{scratch}/qp")
    problems = {r.problem for r in report.select("problem").distinct().collect()}
    assert {"null_body", "not_json"} <= problems
    assert report.where("copies > 1").count() > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_workshop_classifier_holdout_accuracy(spark, request, which):
    assert models.workshop_holdout_accuracy(spark, request.getfixturevalue(which)) >= 0.95


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(m.clean_businesses, m.CLEAN_BUSINESSES_SQL),
                                     (m.competition_summary, m.COMPETITION_SUMMARY_SQL),
                                     (m.workshop_summary, m.WORKSHOP_SUMMARY_SQL),
                                     (m.competitor_workshop_overlap, m.COMPETITOR_WORKSHOP_OVERLAP_SQL),
                                     (m.top_rated_competitors, m.TOP_RATED_COMPETITORS_SQL),
                                     (m.rating_histogram, m.RATING_HISTOGRAM_SQL),
                                     (m.replay_vs_directory_diff, m.REPLAY_VS_DIRECTORY_DIFF_SQL)],
                         ids=["clean_businesses", "competition_summary", "workshop_summary",
                              "competitor_workshop_overlap", "top_rated_competitors", "rating_histogram",
                              "replay_vs_directory_diff"])
def test_market_tables_match_duckdb_statements(spark, request, which, job, sql):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(q.validate_response_pages, q.VALIDATE_RESPONSE_PAGES_SQL),
                                     (q.validate_study_areas, q.VALIDATE_STUDY_AREAS_SQL),
                                     (q.validate_places, q.VALIDATE_PLACES_SQL),
                                     (q.validate_sectors, q.VALIDATE_SECTORS_SQL)],
                         ids=["response_pages", "study_areas", "places", "sectors"])
def test_validators_match_duckdb_statements(spark, request, scratch, which, job, sql):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base, f"{scratch}/checked"), duck(base, sql))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ingest_counts_match_duckdb_statement(spark, request, which):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(q.ingest_raw_inputs(spark, base), duck(base, q.INGEST_RAW_INPUTS_SQL))
