"""Replaying archived pages: hand-written cases for the collectors' rules."""

import datetime as dt
import json

import pytest

from sitescope.plans import replay as r
from sitescope.sources.tables import RESPONSE_PAGES, SEARCHES

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

SEARCH_ROWS = [
    ("competitors", 0, "Auto Peças", "store"),
    ("competitors", 1, "Autopeças", "store"),
    ("competitors", 2, "Peças Automotivas", "store"),
    ("competitors", 3, "Auto Center", "store"),
    ("workshops", 0, None, "car_repair"),
]


def place(pid, name=None, rating=None, status="OPERATIONAL", geo=True, **extra):
    d = {"name": name or f"Loja {pid}", "vicinity": "Rua 1", "business_status": status}
    if pid is not None:
        d["place_id"] = pid
    if rating is not None:
        d["rating"] = rating
    if geo:
        d["geometry"] = {"location": {"lat": -23.6, "lng": -46.7}}
    d.update(extra)
    return d


def body(results=None, token=None, status="OK", drop_results=False):
    d = {"status": status}
    if token is not None:
        d["next_page_token"] = token
    if not drop_results:
        d["results"] = results or []
    return json.dumps(d)


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(1, "competitors", s, tok, b, T0 + dt.timedelta(seconds=i)) for i, (s, tok, b) in enumerate(rows)],
        RESPONSE_PAGES,
    )


@pytest.fixture()
def searches(spark):
    return spark.createDataFrame(SEARCH_ROWS, SEARCHES)


def golden(spark):
    return pages_df(spark, [
        (0, None, body([place("A"), place("B", rating=3.0, geo=False)], token="t1")),
        (0, "t1", body([place("C", rating=4.0), place(None, name="x")], token="")),
        (0, "t9", body([place("Z")])),
        (1, None, body([place("C", rating=1.0), place("A", rating=5.0), place(None, name="y"), place("a")])),
        (2, None, body(status="REQUEST_DENIED", drop_results=True)),
        (3, None, body([place("D", status="CLOSED_PERMANENTLY")])),
    ])


def test_golden_case(spark, searches):
    out = r.collect(golden(spark), searches, "competitors")
    rows = {row.place_id: row for row in out.collect()}
    assert set(rows) == {"A", "B", "C", None, "a", "D"}
    assert rows["A"].rating is None and rows["A"].keyword_used == "Auto Peças"
    assert rows["B"].latitude is None and rows["B"].longitude is None
    assert rows["C"].rating == 4.0 and rows["C"].keyword_used == "Auto Peças"
    assert rows[None].name == "x"
    assert rows["a"].keyword_used == "Autopeças"
    assert rows["D"].business_status == "CLOSED_PERMANENTLY" and rows["D"].keyword_used == "Auto Center"


def test_chain_stops_at_loop_and_missing_page(spark):
    pages = pages_df(spark, [
        (0, None, body([place("A")], token="t1")),
        (0, "t1", body([place("B")], token="t2")),
        (0, "t2", body([place("C")], token="t1")),   # points back to page 2
        (1, None, body([place("D")], token="gone")),  # page never archived
    ])
    reached = r.reachable_pages(pages).select("search_ord", "request_token", "page_number").collect()
    got = sorted((x.search_ord, x.request_token or "", x.page_number) for x in reached)
    assert got == [(0, "", 1), (0, "t1", 2), (0, "t2", 3), (1, "", 1)]


def test_latest_fetch_wins_and_ties_take_greatest_body(spark, searches):
    b_old, b_new = body([place("OLD")]), body([place("NEW")])
    rows = [
        (1, "competitors", 0, None, b_old, T0),
        (1, "competitors", 0, None, b_new, T0 + dt.timedelta(hours=1)),
        (1, "competitors", 1, None, body([place("P")]), T0),
        (1, "competitors", 1, None, body([place("Q")]), T0),
        (1, "competitors", 1, None, None, T0),
    ]
    pages = spark.createDataFrame(rows, RESPONSE_PAGES)
    ids = {x.place_id for x in r.collect(pages, searches, "competitors").collect()}
    assert ids == {"NEW", "Q"}


def test_typed_fields(spark, searches):
    # Made-up bodies with deliberately wrong-typed fields.
    raw = ('{"status":"OK","results":[null,{"place_id":"A","rating":"4,5","user_ratings_total":12.0},'
           '{"place_id":"B","rating":4,"user_ratings_total":12.5,"geometry":null},{},7]}')
    pages = pages_df(spark, [(0, None, raw), (1, None, "<html>502</html>"), (2, None, '{"results":null}')])
    hits = r.page_hits(r.reachable_pages(pages)).orderBy("search_ord", "pos").collect()
    assert [(h.pos, h.place_id) for h in hits] == [(1, "A"), (2, "B"), (3, None), (4, None)]
    a, b = hits[0], hits[1]
    assert a.rating is None and a.user_ratings_total == 12
    assert b.rating == 4.0 and b.user_ratings_total is None and b.latitude is None
    parsed = {x.search_ord: x for x in r.parse_bodies(pages).collect()}
    assert parsed[0].is_corrupt and parsed[1].is_corrupt and not parsed[2].is_corrupt
    assert parsed[2].results is None


def test_empty_token_is_present_but_ends_chain(spark):
    pages = pages_df(spark, [(0, None, body([place("A")], token="")), (0, "", body([place("B")]))])
    reached = r.reachable_pages(pages).collect()
    assert len(reached) == 1 and reached[0].next_page_token == ""


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(r.collect_competitors, r.COLLECT_COMPETITORS_SQL),
                                     (r.collect_workshops, r.COLLECT_WORKSHOPS_SQL)],
                         ids=["competitors", "workshops"])
def test_collect_matches_duckdb_statement(spark, request, which, job, sql):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_chain_integrity_flags_only_back_pointers(spark):
    pages = pages_df(spark, [
        (0, None, body([place("A")], token="t1")),
        (0, "t1", body([place("B")], token="t2")),
        (0, "t2", body([place("C")])),                 # plain three-page chain
        (1, None, body([place("D")], token="u1")),
        (1, "u1", body([place("E")], token="u2")),
        (1, "u2", body([place("F")], token="u1")),     # points back to page 2
        (2, None, body([place("G")], token="v1")),
        (2, "v1", body(status="UNKNOWN_ERROR", drop_results=True)),
        (2, "orphan", body([place("H")])),
    ])
    got = {x.search_ord: x for x in r.chain_integrity_of(pages).collect()}
    assert (got[0].reachable, got[0].orphans, got[0].loops, got[0].failed) == (3, 0, False, False)
    assert (got[1].reachable, got[1].orphans, got[1].loops, got[1].failed) == (3, 0, True, False)
    assert (got[2].reachable, got[2].orphans, got[2].loops, got[2].failed) == (2, 1, False, True)


def test_compacting_a_compacted_archive_changes_nothing(spark, sf001, scratch):
    first = r.compact_response_archive(spark, sf001, f"{scratch}/once")
    again = r.compact_archive(first)
    cols = r.ARCHIVE_COLUMNS
    assert first.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert again.select(*cols).exceptAll(first.select(*cols)).count() == 0
    raw = spark.read.parquet(f"{sf001}/response_pages.parquet")
    assert first.agg({"copies": "sum"}).first()[0] == raw.count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_chain_integrity_matches_duckdb_statement(spark, request, which):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(r.chain_integrity_report(spark, base), duck(base, r.CHAIN_INTEGRITY_SQL))


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(r.union_hits, r.UNION_HITS_SQL), (r.keyword_yield, r.KEYWORD_YIELD_SQL),
                                     (r.status_summary, r.STATUS_SUMMARY_SQL),
                                     (r.parse_pages, r.PARSE_PAGES_SQL), (r.page_audit, r.PAGE_AUDIT_SQL),
                                     (r.follow_pages, r.FOLLOW_PAGES_SQL), (r.explode_results, r.EXPLODE_RESULTS_SQL),
                                     (r.project_places, r.PROJECT_PLACES_SQL), (r.tag_search, r.TAG_SEARCH_SQL),
                                     (r.dedup_first, r.DEDUP_FIRST_SQL), (r.count_places, r.COUNT_PLACES_SQL),
                                     (r.preview, r.PREVIEW_SQL), (r.keyword_overlap, r.KEYWORD_OVERLAP_SQL),
                                     (r.competitor_trend_daily, r.COMPETITOR_TREND_DAILY_SQL),
                                     (r.compact_response_archive, r.COMPACT_RESPONSE_ARCHIVE_SQL),
                                     (r.search_requests, r.SEARCH_REQUESTS_SQL)],
                         ids=["union_hits", "keyword_yield", "status_summary", "parse_pages", "page_audit",
                              "follow_pages", "explode_results", "project_places", "tag_search", "dedup_first",
                              "count_places", "preview", "keyword_overlap", "competitor_trend_daily",
                              "compact_response_archive", "search_requests"])
def test_replay_reports_match_duckdb_statements(spark, request, which, job, sql):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))
