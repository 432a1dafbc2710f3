"""Opportunity score laws and rank semantics."""

import pytest
from pyspark.sql import functions as F

from sitescope.plans import fleet as fl
from sitescope.plans import score as s

PROFILE = ("area_id bigint, open_per_km2 double, workshops_per_km2 double, density double, "
           "per_person double, vehicles_per_km2 double, mean_age double")


def test_single_site_scores_fifty(spark):
    one = spark.createDataFrame([(1, 2.0, 1.0, 300.0, 900.0, 50.0, 8.0)], PROFILE)
    row = s.opportunity_ranking_of(one).first()
    assert (row.competition, row.related, row.socioeconomic, row.fleet) == (0.5, 0.5, 0.5, 0.5)
    assert row.score == 50.0 and row.rank == 1 and row.dims_used == 4


def test_scores_bounded_and_ranks_count_higher(spark):
    rows = [(i, float(i % 4), float(i % 3), None if i % 5 == 0 else float(i), float(10 - i), float(i * i), None)
            for i in range(1, 11)] + [(99, None, None, None, None, None, None)]
    ranked = s.opportunity_ranking_of(spark.createDataFrame(rows, PROFILE)).collect()
    scores = {r.area_id: r.score for r in ranked}
    for r in ranked:
        if r.score is None:
            assert r.rank is None and r.dims_used == 0
            continue
        assert 0.0 <= r.score <= 100.0
        assert r.rank == 1 + sum(1 for v in scores.values() if v is not None and v > r.score)


def test_sensitivity_has_every_area_per_set(spark, sf001):
    out = s.score_weight_sensitivity(spark, sf001)
    n_areas = s.Inputs(spark, sf001).study_areas.count()
    counts = {r.weights: r["count"] for r in out.groupBy("weights").count().collect()}
    assert counts == {w: n_areas for w in s.WEIGHT_SETS}
    assert out.where(F.col("score") > 100).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(s.area_profile, s.AREA_PROFILE_SQL),
                                     (s.opportunity_ranking, s.OPPORTUNITY_RANKING_SQL),
                                     (s.opportunity_topk, s.OPPORTUNITY_TOPK_SQL),
                                     (s.score_weight_sensitivity, s.SCORE_WEIGHT_SENSITIVITY_SQL),
                                     (s.market_gap_areas, s.MARKET_GAP_AREAS_SQL),
                                     (fl.vehicles_per_capita, fl.VEHICLES_PER_CAPITA_SQL)],
                         ids=["area_profile", "opportunity_ranking", "opportunity_topk",
                              "score_weight_sensitivity", "market_gap_areas", "vehicles_per_capita"])
def test_scores_match_duckdb_statements(spark, request, which, job, sql):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))
