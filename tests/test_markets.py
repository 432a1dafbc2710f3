"""Trends, shared residents, metros, recollection and the business register against DuckDB statements and laws."""

import datetime as dt

import pytest

from table_checks import  rows_of
from sitescope.plans import metros, register, replay, score
from sitescope.session import cut_lineage
from sitescope.sources.tables import Inputs


def test_metro_scores_are_those_of_the_metro_alone(spark, sf01):
    t = Inputs(spark, sf01)
    profile = cut_lineage(score.area_profile_of(t))
    ranked = cut_lineage(score.metro_ranking_of(profile, t.area_metros))
    assert ranked.count() == t.study_areas.count()
    columns = ["area_id", *score.DIMENSIONS, "dims_used", "score", "rank"]
    members = {}
    for r in t.area_metros.collect():
        members.setdefault(r.metro_id, []).append(r.area_id)
    for metro in sorted(m for m in members if m is not None)[:3]:
        alone = score.opportunity_ranking_of(cut_lineage(profile.where(profile.area_id.isin(members[metro]))))
        got = ranked.where(ranked.metro_id == metro)
        assert {r.metro_sites for r in got.collect()} <= {got.count()}
        assert rows_of(got.toPandas(), columns) == rows_of(alone.toPandas(), columns)
    assert ranked.where("metro_id is null and (score is not null or dims_used > 0 or metro_sites is not null)").isEmpty()


def test_stores_of_a_crowded_cell_need_no_pairs(spark):
    # Made-up stores at one spot: one opens each day, and every third one closes after 50 days.
    first = dt.date(2020, 1, 1)
    days = [first + dt.timedelta(n) for n in range(300)]
    rows = [(n, -23.601, -46.701, day, day + dt.timedelta(50) if n % 3 == 0 else None) for n, day in enumerate(days)]
    stores = spark.createDataFrame(rows, "lifetime_id long, latitude double, longitude double, opened_on date, closed_on date")
    rivals = [sum(o <= day and (c is None or c > day) for *_, o, c in rows) - 1 for day in days]
    crowded = {r.lifetime_id for r in register.with_crowding(stores, register.EXTRACTED_ON).where("crowded").collect()}
    assert crowded == {n for n, x in enumerate(rivals) if x >= 100}
    groups = {r.rivals_from: r.stores for r in register.survival_of(stores).where("years = 1").collect()}
    assert groups == {0: 1, 1: sum(1 <= x < 10 for x in rivals), 10: sum(10 <= x < 100 for x in rivals), 100: len(crowded)}
