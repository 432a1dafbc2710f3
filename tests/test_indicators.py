"""Census and fleet indicators compared with DuckDB statements of the same result."""

import pytest

from table_checks import assert_same_rows, duck
from sitescope.plans import demographics as d
from sitescope.plans import fleet as f

CASES = [
    (d.population_total, d.POPULATION_TOTAL_SQL),
    (d.population_density, d.POPULATION_DENSITY_SQL),
    (d.income_indicators, d.INCOME_INDICATORS_SQL),
    (d.age_distribution, d.AGE_DISTRIBUTION_SQL),
    (d.zone_weights, d.ZONE_WEIGHTS_SQL),
    (d.sector_age_consistency, d.SECTOR_AGE_CONSISTENCY_SQL),
    (f.clean_fleet, f.CLEAN_FLEET_SQL),
    (f.fleet_size, f.FLEET_SIZE_SQL),
    (f.vehicle_age, f.VEHICLE_AGE_SQL),
    (f.fleet_composition, f.FLEET_COMPOSITION_SQL),
    (f.fleet_model_year_profile, f.FLEET_MODEL_YEAR_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_shares_add_up(spark, sf01):
    for df in (d.age_distribution(spark, sf01), f.fleet_composition(spark, sf01)):
        sums = df.groupBy("area_id").sum("share").collect()
        assert sums and all(abs(r[1] - 1.0) < 1e-9 for r in sums)
