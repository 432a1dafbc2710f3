"""Directory searches and spatial reports compared with DuckDB statements of the same result."""

import pytest
from sitescope.plans import directory as d


def test_known_pairs_are_left_out_before_pairs_are_shuffled(spark):
    """Made-up places: a pair that is known is no result, and is told by what its place carries."""
    import datetime as dt
    from sitescope.sources.tables import PLACES, SEARCHES, STUDY_AREAS
    t0 = dt.datetime(2026, 1, 1)
    places = spark.createDataFrame([(p, "Auto Peças", "Rua", None, None, None, -23.5, -46.6, ["store"], t0) for p in "AB"], PLACES)
    areas = spark.createDataFrame([(i, "x", -23.5, -46.6, 500, t0) for i in (1, 2)], STUDY_AREAS)
    searches = spark.createDataFrame([("competitors", 0, "Auto Peças", "store")], SEARCHES)
    known = spark.createDataFrame([(1, "A"), (9, "B")], "area_id long, place_id string")
    got = d.nearby_search(places, areas, searches, "competitors", "keyword", "keyword_used", known=known)
    assert {(r.area_id, r.place_id) for r in got.collect()} == {(1, "B"), (2, "A"), (2, "B")}
