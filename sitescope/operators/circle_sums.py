"""Sums over the points inside circles, without a row for every pair of them.

Sites and places both grow with the market, so their pairs grow with the product of
both. Where only sums by circle are wanted, points and circles are dealt by grid
cell, and each task adds up the points of a cell in arrays. Cells with many points
or circles are dealt in blocks, so no task holds a whole one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.functions.geo import EARTH_RADIUS_M, valid_point
from sitescope.operators.radius_join import TASKS_PER_CORE, level_of, with_cells, with_point_cells
from sitescope.session import cut_lineage

# Most points or circles of a cell that one array holds, on average.
BLOCK = 1 << 15
# Smaller circles share the cells of circles of this radius, which keeps cells few.
LEAST_REACH_M = 2000.0
# Rounding of a coordinate on the unit sphere.
_EPS = 1e-15


def on_sphere(lat: pd.Series, lng: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places on the unit sphere as x, y and z."""
    phi, lam = np.radians(lat.to_numpy(np.float64)), np.radians(lng.to_numpy(np.float64))
    return np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)


def straight_lines(radii: np.ndarray) -> np.ndarray:
    """Straight lines as long as great-circle distances in metres; from half the globe on, longer than any."""
    turn = radii / (2 * EARTH_RADIUS_M)
    return np.where(turn < math.pi / 2, 2 * np.sin(np.minimum(turn, math.pi / 2)), 3.0)


def sums_within(points: DataFrame, circles: DataFrame, key: str, radii: Column, values: Sequence[str]) -> DataFrame:
    """For each ``key`` of ``circles`` and each of its ``radii`` (rising, in metres): the sums of ``values`` over the points inside.

    Points have latitude, longitude and whole numbers as ``values``, circles centre_lat and
    centre_lng. Returns ``key``, radius (double) and ``values``; circles without points may lack.
    """
    spots = cut_lineage(points.where(valid_point("latitude", "longitude")).groupBy("latitude", "longitude").agg(
        *[F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(v) for v in values]))
    rounds = circles.select(key, "centre_lat", "centre_lng", radii.cast("array<double>").alias("_radii"))
    reach = F.greatest(F.array_max("_radii"), F.lit(LEAST_REACH_M))
    levels = rounds.select(F.collect_set(level_of(reach))).scalar()
    spots = with_point_cells(spots, "latitude", "longitude", levels).select("_cell", "latitude", "longitude", *values)
    rounds = with_cells(rounds, "centre_lat", "centre_lng", reach)

    blocks = F.ceil(F.count(F.lit(1)) / BLOCK)
    dealt = cut_lineage(spots.groupBy("_cell").agg(blocks.alias("_spots")).join(rounds.groupBy("_cell").agg(blocks.alias("_rounds")), "_cell"))
    of_spot, of_round = F.pmod(F.xxhash64("latitude", "longitude"), "_spots"), F.pmod(F.xxhash64(key, "centre_lat", "centre_lng"), "_rounds")
    each = ["_cell", "_s", "_r"]
    tasks = TASKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
    spots = (spots.join(dealt, "_cell").withColumn("_s", of_spot).withColumn("_r", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rounds") - 1)))
             .select(*each, "latitude", "longitude", *values).repartition(tasks, *each))
    rounds = (rounds.join(dealt, "_cell").withColumn("_r", of_round).withColumn("_s", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_spots") - 1)))
              .select(*each, key, "centre_lat", "centre_lng", "_radii").repartition(tasks, *each))

    def added(spots: pd.DataFrame, rounds: pd.DataFrame) -> pd.DataFrame:
        x, y, z = on_sphere(spots["latitude"], spots["longitude"])
        order = np.argsort(z)
        x, y, z = x[order], y[order], z[order]
        held = [spots[v].to_numpy(np.float64)[order] for v in values]
        keys, lengths, sums = [], [], [[] for _ in values]
        for name, cx, cy, cz, radii in zip(rounds[key], *on_sphere(rounds["centre_lat"], rounds["centre_lng"]), rounds["_radii"], strict=True):
            lines = straight_lines(radii)
            first, last = np.searchsorted(z, [cz - lines[-1] - _EPS, cz + lines[-1] + _EPS])
            apart = (x[first:last] - cx) ** 2 + (y[first:last] - cy) ** 2 + (z[first:last] - cz) ** 2
            inside = np.flatnonzero(apart <= lines[-1] ** 2)
            if len(inside):
                ring = np.searchsorted(lines ** 2, apart[inside])
                keys.extend([name] * len(lines))
                lengths.append(radii)
                for total, value in zip(sums, held, strict=True):
                    total.append(np.bincount(ring, value[first:last][inside], len(lines)).cumsum())
        return pd.DataFrame({key: keys, "radius": np.concatenate([*lengths, np.empty(0)])} | {
            v: np.concatenate([*total, np.empty(0)]).astype(np.int64) for v, total in zip(values, sums, strict=True)})

    columns = ", ".join([f"{key} {circles.schema[key].dataType.simpleString()}", "radius double", *[f"{v} long" for v in values]])
    return (spots.groupBy(*each).cogroup(rounds.groupBy(*each)).applyInPandas(added, columns)
            .groupBy(key, "radius").agg(*[F.sum(v).alias(v) for v in values]))
