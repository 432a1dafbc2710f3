"""The grid radius join equals brute force, across the antimeridian, near poles and for any size of circle or cell."""

import math
import random

import pytest

from pyspark.sql import functions as F

from sitescope.functions.geo import EARTH_RADIUS_M, haversine_m
from sitescope.operators import radius_join
from sitescope.operators.radius_join import circle_cells, point_cells, with_cells, within_radius


def hav(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def make_points(rng, n):
    pts = []
    for i in range(n):
        kind = i % 5
        if kind == 0:
            lat, lng = rng.uniform(-23.8, -23.5), rng.uniform(-46.9, -46.5)
        elif kind == 1:
            lat, lng = rng.uniform(-17.2, -16.8), rng.choice([rng.uniform(179.8, 180.0), rng.uniform(-180.0, -179.8)])
        elif kind == 2:
            lat, lng = rng.uniform(89.9, 90.0), rng.uniform(-180, 180)
        elif kind == 3:
            lat, lng = rng.uniform(-90, 90), rng.uniform(-180, 180)
        else:
            lat, lng = rng.uniform(-23.8, -23.5), rng.uniform(-46.9, -46.5)
        pts.append((f"p{i}", lat, lng))
    # Odd rows, made up for the test: missing, NaN and off-globe coordinates.
    pts += [("null", None, 1.0), ("nan", float("nan"), 1.0), ("off", 91.0, 0.0)]
    return pts


CIRCLES = [
    (1, -23.65, -46.7, 2500), (2, -23.6, -46.6, 20000), (3, -17.0, 179.95, 15000),
    (4, -17.0, -179.99, 3000), (5, 89.95, 10.0, 8000), (6, 0.0, 0.0, 1), (7, -23.65, -46.7, 2500),
]


@pytest.mark.parametrize("cell", [None, 0.025, 0.5, 10.0])
def test_grid_equals_brute_force(spark, cell):
    def square_cells(points, circles):
        pairs = point_cells(points, "latitude", "longitude", cell).join(
            circle_cells(circles, "centre_lat", "centre_lng", "radius", cell), ["_cell_y", "_cell_x"])
        return pairs.where(haversine_m("latitude", "longitude", "centre_lat", "centre_lng") <= F.col("radius"))

    rng = random.Random(7)
    pts = make_points(rng, 2000)
    points = spark.createDataFrame(pts, "place_id string, latitude double, longitude double")
    circles = spark.createDataFrame(CIRCLES, "area_id long, centre_lat double, centre_lng double, radius int")
    got = {(r.area_id, r.place_id) for r in (square_cells if cell else within_radius)(points, circles).collect()}
    want = set()
    for pid, lat, lng in pts:
        if lat is None or lng is None or math.isnan(lat) or not (-90 <= lat <= 90):
            continue
        for aid, clat, clng, rad in CIRCLES:
            if hav(lat, lng, clat, clng) <= rad:
                want.add((aid, pid))
    assert got == want
    assert any(a == 3 for a, _ in want) and any(a == 5 for a, _ in want)


def test_larger_radius_never_loses(spark):
    rng = random.Random(3)
    points = spark.createDataFrame(make_points(rng, 500), "place_id string, latitude double, longitude double")
    small = spark.createDataFrame(CIRCLES, "area_id long, centre_lat double, centre_lng double, radius int")
    big = small.selectExpr("area_id", "centre_lat", "centre_lng", "radius * 2 AS radius")
    a = {(r.area_id, r.place_id) for r in within_radius(points, small).collect()}
    b = {(r.area_id, r.place_id) for r in within_radius(points, big).collect()}
    assert a <= b


def test_circles_of_any_size_touch_few_cells(spark):
    rng = random.Random(11)
    centres = [(-23.6, -46.6), (0.0, 0.0), (89.99999, 40.0), (-89.9, -100.0), (-17.0, 179.9999), (60.0, 10.0), (-90.0, 0.0), (78.0, -179.0)]
    circles = [(i * 10 + k, lat, lng, radius) for i, (lat, lng) in enumerate(centres)
               for k, radius in enumerate([1.0, 2500.0, 90000.0, 1e6, 9e6, 2.1e7])]
    points = []
    for _, lat, lng, radius in circles:
        for _ in range(12):  # on and around the rim
            d, turn = math.degrees(radius * rng.uniform(0.7, 1.2) / EARTH_RADIUS_M), rng.uniform(0, 2 * math.pi)
            y = max(-90.0, min(90.0, lat + d * math.cos(turn)))
            x = lng + d * math.sin(turn) / max(math.cos(math.radians(lat)), 1e-7)
            points.append((len(points), y, (x + 180) % 360 - 180))
    frame = spark.createDataFrame(circles, "area_id long, centre_lat double, centre_lng double, radius double")
    got = {(r.area_id, r.p) for r in within_radius(spark.createDataFrame(points, "p long, latitude double, longitude double"), frame).collect()}
    want = {(a, p) for a, lat, lng, radius in circles for p, y, x in points if hav(y, x, lat, lng) <= radius}
    assert got == want and len(want) > len(circles)
    cells = with_cells(frame, "centre_lat", "centre_lng", F.col("radius")).groupBy("area_id").agg(F.count("*"), F.count_distinct("_cell")).collect()
    assert len(cells) == len(circles) and all(n == distinct <= 64 for _, n, distinct in cells), max(cells, key=lambda r: r[1])


def test_circles_are_counted_by_cell(spark):
    """Made-up points and circles: counts and nearest circles equal those of all pairs."""
    pick = random.Random(5)
    near = lambda: (pick.uniform(-0.03, 0.03), (179.99 + pick.uniform(-0.03, 0.03) + 180) % 360 - 180)
    points = spark.createDataFrame([(i, *near()) for i in range(3000)], "id int, latitude double, longitude double").cache()
    circles = spark.createDataFrame([(i, *near(), 2000 + i) for i in range(40)], "circle int, centre_lat double, centre_lng double, radius int").cache()
    pairs = within_radius(points, circles).groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("distance_m", "circle")).alias("first")).collect()
    got = {r["id"]: (r["circles"], r["nearest"], pytest.approx(r["distance_m"])) for r in radius_join.circles_around(points, circles, "id", "circle").collect()}
    assert got == {r["id"]: (r["n"], r["first"]["circle"], r["first"]["distance_m"]) for r in pairs}


def test_circles_shrink_to_their_nearest_points(spark):
    """Made-up points: a smaller circle still holds the three nearest, and one with too few points keeps its radius."""
    pick = random.Random(6)
    points = spark.createDataFrame([(pick.uniform(0, 0.05), pick.uniform(0, 0.05)) for _ in range(5000)], "latitude double, longitude double").cache()
    circles = spark.createDataFrame([(0, 0.025, 0.025, 2500), (1, 0.001, 0.049, 2500), (2, 40.0, 0.0, 900)],
                                    "circle int, centre_lat double, centre_lng double, radius int")
    smaller = radius_join.nearest_only(points, circles, 3).cache()
    radii = {r["circle"]: r["radius"] for r in smaller.collect()}
    held = {r["circle"]: r["count"] for r in within_radius(points, smaller).groupBy("circle").count().collect()}
    assert radii[2] == 900 and max(radii[0], radii[1]) < 1000 and min(held[0], held[1]) >= 3
