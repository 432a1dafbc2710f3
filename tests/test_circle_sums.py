"""Sums within circles equal those over all pairs of points and circles."""

import random

from pyspark.sql import functions as F

from sitescope.operators import circle_sums
from sitescope.operators.radius_join import within_radius
from test_radius_join import CIRCLES, make_points


def test_sums_equal_those_of_all_pairs(spark, monkeypatch):
    """Made-up points around poles and the antimeridian, some repeated, in cells dealt in many blocks."""
    monkeypatch.setattr(circle_sums, "BLOCK", 50)
    rng = random.Random(4)
    rows = [(lat, lng, rng.randrange(9), 1) for _, lat, lng in make_points(rng, 1500)]
    points = spark.createDataFrame(rows + rows[:100], "latitude double, longitude double, people int, n int").cache()
    circles = spark.createDataFrame([*CIRCLES, (8, 10.0, 10.0, 9_000_000), (9, 0.0, 0.0, 21_000_000)],
                                    "area_id long, centre_lat double, centre_lng double, radius int")
    shares = (0.25, 0.5, 1.0)
    radii = F.array(*[F.col("radius") * share for share in shares])
    got = {(r.area_id, r.radius): (r.people, r.n) for r in circle_sums.sums_within(points, circles, "area_id", radii, ["people", "n"]).collect() if r.n}
    pairs = within_radius(points, circles).select("area_id", "people", "distance_m", F.explode(radii).alias("within")).where("distance_m <= within")
    want = {(r.area_id, r.within): (r.people, r.n) for r in pairs.groupBy("area_id", "within").agg(
        F.sum("people").alias("people"), F.count(F.lit(1)).alias("n")).collect()}
    assert got == want and len(want) > 15
