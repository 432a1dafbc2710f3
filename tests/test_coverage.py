"""Coverage jobs against brute-force answers computed in plain Python."""

import math

import duckdb
import pytest

from table_checks import duck
from sitescope.operators.components import connected_components
from sitescope.plans import coverage as c
from sitescope.plans.demographics import SECTOR_PAIRS_SQL
from test_radius_join import hav


def test_connected_components_on_chain_and_pair(spark):
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "y")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_entity_clusters_link_transitively(spark, scratch):
    import datetime as dt
    from sitescope.sources.tables import PLACES
    t = dt.datetime(2026, 1, 1)
    step = 40 / 111195.0   # about 40 m of latitude
    rows = [
        ("P1", "Auto Peças Sol", -23.5, -46.6), ("P2", "AUTO PECAS  sol ", -23.5 + step, -46.6),
        ("P3", "auto peças sol", -23.5 + 2 * step, -46.6), ("P4", "Auto Peças Sol", -23.5 + 5 * step, -46.6),
        ("P5", "Padaria", -23.5, -46.6), ("P6", "Auto Peças Sol", -23.5, -46.6),
    ]
    places = spark.createDataFrame(
        [(p, n, "Rua", None, None, "OPERATIONAL", la, lo, ["store"], t) for p, n, la, lo in rows], PLACES)
    path = f"{scratch}/in"
    places.write.parquet(f"{path}/places.parquet")
    got = {r.place_id: (r.cluster_id, r.cluster_size) for r in c.place_entity_clusters(spark, path).collect()}
    assert got == {p: ("P1", 4) for p in ("P1", "P2", "P3", "P6")}


def test_greedy_matches_brute_force(spark, sf01):
    pairs = duck(sf01, f"WITH {SECTOR_PAIRS_SQL} SELECT area_id, sector_id, population FROM pairs")
    cover = {}
    for row in pairs.itertuples():
        cover.setdefault(row.area_id, {})[row.sector_id] = row.population
    covered, chosen, want = set(), [], []
    for step in range(1, 11):
        gains = {a: sum(p for s, p in secs.items() if s not in covered) for a, secs in cover.items() if a not in chosen}
        if not gains:
            break
        best = min(gains, key=lambda a: (-gains[a], a))
        if gains[best] <= 0:
            break
        chosen.append(best)
        covered |= set(cover[best])
        want.append((step, best, gains[best]))
    got = [(r.step, r.area_id, r.gain) for r in c.greedy_site_selection(spark, sf01).orderBy("step").collect()]
    assert got == want
    assert all(a[2] >= b[2] for a, b in zip(got, got[1:]))


def test_uncovered_sectors_match_brute_force(spark, sf01):
    con = duckdb.connect()
    sites = con.execute(f"SELECT area_id, latitude, longitude, radius FROM '{sf01}/study_areas.parquet' "
                        "WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND radius > 0").fetchall()
    secs = con.execute(f"SELECT DISTINCT sector_id, latitude, longitude, population FROM '{sf01}/sectors.parquet'").fetchall()
    want = {}
    for sid, lat, lng, pop in secs:
        if pop <= 0 or lat is None or math.isnan(lat):
            continue
        gaps = sorted((hav(lat, lng, a_lat, a_lng) - r, a) for a, a_lat, a_lng, r in sites)
        if gaps[0][0] > 0 and all(g > 0 for g, _ in gaps):
            want[sid] = (gaps[0][1], round(gaps[0][0], 3))
    got = {r.sector_id: (r.nearest_area_id, round(r.gap_m, 3)) for r in c.uncovered_sectors(spark, sf01).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(c.uncovered_sectors, c.UNCOVERED_SECTORS_SQL),
                                     (c.place_entity_clusters, c.PLACE_ENTITY_CLUSTERS_SQL)],
                         ids=["uncovered_sectors", "place_entity_clusters"])
def test_coverage_matches_duckdb_statements(spark, request, which, job, sql):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_clusters_near_a_pole_and_across_the_antimeridian(spark, scratch):
    from sitescope.sources.tables import PLACES
    import datetime as dt
    t0 = dt.datetime(2026, 2, 1)
    # Made-up listings: two near the north pole 30 m apart on opposite sides of
    # it, two 40 m apart across longitude 180, and a far one of the same name.
    rows = [
        ("P1", "Loja Polar", "a", None, None, None, 89.99985, 0.0, ["store"], t0),
        ("P2", "LOJA  POLAR", "a", None, None, None, 89.99988, 180.0, ["store"], t0),
        ("A1", "Casa Ponte", "a", None, None, None, -16.0, 179.99982, ["store"], t0),
        ("A2", "casa ponte", "a", None, None, None, -16.0, -179.99980, ["store"], t0),
        ("A3", "Casa Ponte", "a", None, None, None, -16.0, 179.9, ["store"], t0),
    ]
    path = f"{scratch}/places_poles"
    spark.createDataFrame(rows, PLACES).write.parquet(f"{path}/places.parquet")
    got = {r.place_id: (r.cluster_id, r.cluster_size) for r in c.place_entity_clusters(spark, path).collect()}
    assert got == {"P1": ("P1", 2), "P2": ("P1", 2), "A1": ("A1", 2), "A2": ("A1", 2)}


def test_greedy_selection_lists_no_pairs_of_all_sites(spark, scratch, monkeypatch):
    """Made-up sites around the same sectors: only the chosen site's sectors are listed one by one."""
    import datetime as dt
    from sitescope.sources.tables import SECTORS, STUDY_AREAS
    t0 = dt.datetime(2026, 1, 1)
    filled = {"latitude": -23.5, "longitude": -46.6, "area_m2": 1, "zone_id": 1}
    sectors = [{**filled, "sector_id": i, "latitude": -23.5 + i / 1000, "population": 10 + i} for i in range(20)]
    spark.createDataFrame([tuple(s.get(f.name) for f in SECTORS.fields) for s in sectors], SECTORS).write.parquet(f"{scratch}/sectors.parquet")
    spark.createDataFrame([(i, "x", -23.5 + i / 1000, -46.6, 600, t0) for i in range(20)], STUDY_AREAS).write.parquet(f"{scratch}/study_areas.parquet")
    listed, pairs = [], c.sector_pairs
    monkeypatch.setattr(c, "sector_pairs", lambda s, a: listed.append(a.count()) or pairs(s, a))
    got = [(r.area_id, r.gain) for r in c.greedy_site_selection(spark, scratch, 2).orderBy("step").collect()]
    assert got == [(14, sum(10 + i for i in range(9, 20))), (3, sum(10 + i for i in range(0, 9)))]
    assert listed == [1]
