"""Radius (range) join of points against circles, planned as a hash equi-join.

A join on distance alone plans as a nested loop over points × circles. Here
circles list the grid cells their bounding box touches, each point has one cell,
and the join is an equi-join on the cell followed by an exact haversine filter.

There is a grid for every size of circle. Level ``n`` divides the latitudes into
2^n bands, and a circle uses the finest level whose bands are not much narrower
than its radius, so it touches few bands whether it measures a metre or a
continent. A band has fewer cells the nearer it is to a pole, which keeps cells about
as wide as high, so a circle over a pole touches few cells as well. A point has
one cell on each level that any circle uses, and a circle uses one level, so no
pair can appear twice.

Spark chooses how to join: it broadcasts a side below its size threshold, and
else shuffles both on the cell, where adaptive execution splits skewed (dense
downtown) cells. The points are dealt evenly over the cluster first: they take few
bytes for the number of circles that each may meet.

Candidates are compared by the straight line between point and centre, which needs
no trigonometry. Only those within ``_SLACK`` of the rim are decided by the
great-circle distance.

``point_cells`` and ``circle_cells`` are the same with one grid of square cells
in degrees, for callers that need to know the size of a cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.functions.geo import EARTH_RADIUS_M, haversine_m, valid_point
from sitescope.session import cut_lineage

# The finest level: bands of about 1.2 m.
FINEST_LEVEL = 24
# A circle's bands are at least this share of its radius.
LEAST_BAND = 0.8
# Slack added to bounding boxes so rounding never drops a point on the rim.
_EPS_DEG = 1e-9
# Straight lines this close to the rim (in Earth radii, 6 micrometres) do not decide.
_SLACK = 1e-12
# Circles wider than this (in Earth radii) are left to the great-circle distance alone.
_WIDEST_LINE = 1.0
# Tasks that join points, for each core of the cluster.
TASKS_PER_CORE = 4


def _n_lng_cells(cell_deg: float) -> int:
    n = round(360.0 / cell_deg)
    if abs(n * cell_deg - 360.0) > 1e-9:
        raise ValueError(f"cell size {cell_deg} must divide 360 degrees")
    return n


def point_cells(points: DataFrame, lat: str, lng: str, cell_deg: float) -> DataFrame:
    """Keep points with usable coordinates and give each its one grid cell."""
    n_lng = _n_lng_cells(cell_deg)
    return (
        points.where(valid_point(lat, lng))
        .withColumn("_cell_y", F.floor(F.col(lat) / cell_deg).cast("int"))
        .withColumn("_cell_x", F.pmod(F.floor((F.col(lng) + 180.0) / cell_deg), F.lit(n_lng)).cast("int"))
    )


def _reach(lat: Column, radius: Column) -> tuple[Column, Column]:
    """How many degrees of latitude and of longitude a circle reaches from its centre.

    The longitude is NULL if the circle reaches every one.
    """
    delta = radius.cast("double") / EARTH_RADIUS_M
    dlat = F.degrees(delta) + _EPS_DEG
    polar = (lat + dlat >= 90.0) | (lat - dlat <= -90.0) | (delta >= math.pi / 2)
    ratio = F.when(~polar, F.sin(delta) / F.cos(F.radians(lat)))
    return dlat, F.degrees(F.asin(F.when(ratio < 1.0, ratio))) + _EPS_DEG


def _around(lng: Column, dlng: Column, cells: Column) -> Column:
    """Each of ``cells`` equal longitude cells within ``dlng`` of ``lng`` once, across ±180°."""
    low, high = (F.floor((lng + side * dlng + 180.0) / 360.0 * cells) for side in (-1, 1))
    return F.when(dlng.isNull() | (high - low + 1 >= cells), F.sequence(F.lit(0).cast("long"), cells.cast("long") - 1)).otherwise(
        F.transform(F.sequence(low, high), lambda x: F.pmod(x, cells.cast("long"))))


def circle_cells(circles: DataFrame, lat: str, lng: str, radius: Column | str, cell_deg: float) -> DataFrame:
    """One row per (circle, grid cell touched by the circle's bounding box).

    Longitude cells wrap at ±180; a circle reaching a pole, or wider than the
    grid, lists every longitude cell exactly once.
    """
    lat_c = F.col(lat)
    dlat, dlng = _reach(lat_c, F.col(radius) if isinstance(radius, str) else radius)
    ys = F.sequence(*(F.floor(x / cell_deg).cast("int") for x in (F.greatest(lat_c - dlat, F.lit(-90.0)), F.least(lat_c + dlat, F.lit(90.0)))))
    xs = _around(F.col(lng), dlng, F.lit(_n_lng_cells(cell_deg)))
    return circles.withColumn("_cell_y", F.explode(ys)).withColumn("_cell_x", F.explode(xs.cast("array<int>")))


def level_of(radius: Column) -> Column:
    """The grid level for a circle of ``radius`` metres."""
    widest = math.pi * EARTH_RADIUS_M / LEAST_BAND
    return F.greatest(F.lit(0), F.least(F.lit(FINEST_LEVEL), F.floor(F.log2(widest / radius.cast("double"))).cast("int")))


def _band(lat: Column, level: Column) -> Column:
    """The band of ``lat``, counted from the south pole."""
    bands = F.pow(F.lit(2.0), level)
    return F.greatest(F.lit(0.0), F.least(F.floor((lat + 90.0) / 180.0 * bands), bands - 1))


def _band_cells(band: Column, level: Column) -> Column:
    """Number of cells in a band: about twice the bands at the equator, few at the poles.

    A parabola stands in for the cosine: it gives every machine the same number.
    """
    half = F.pow(F.lit(2.0), level) / 2
    from_pole = 1 - F.greatest(band - half, half - 1 - band, F.lit(0.0)) / half
    return F.greatest(F.lit(1.0), F.floor(4 * half * from_pole * (2 - from_pole)))


def _cell(level: Column, band: Column, x: Column) -> Column:
    """One number for a cell: 5 bits of level, 25 of band, 26 of longitude."""
    return F.shiftleft(F.shiftleft(level.cast("long"), 25) + band.cast("long"), 26) + x.cast("long")


def with_cells(circles: DataFrame, lat: str, lng: str, radius: Column, finer: int = 0) -> DataFrame:
    """One row per (circle, cell of its level touched by its bounding box), as ``_cell``.

    With ``finer`` the cells are those of so many levels below, and each row has bounds for the distance
    from the centre to any point of the cell, ``_from`` and ``_to``.
    """
    lat_c, level = F.col(lat), F.col("_level")
    dlat, dlng = _reach(lat_c, radius)
    sized = circles.withColumns({"_level": F.least(level_of(radius) + finer, F.lit(FINEST_LEVEL)), "_dlat": dlat, "_dlng": dlng})
    bands = F.sequence(*(_band(x, level).cast("long") for x in (lat_c - F.col("_dlat"), lat_c + F.col("_dlat"))))
    banded = sized.withColumn("_band", F.explode(bands)).withColumn("_cells", _band_cells(F.col("_band"), level))
    placed = (banded.withColumn("_x", F.explode(_around(F.col(lng), F.col("_dlng"), F.col("_cells"))))
              .withColumn("_cell", _cell(level, F.col("_band"), F.col("_x"))))
    if finer:
        placed = _with_bounds(placed, lat, lng)
    return placed.drop("_level", "_dlat", "_dlng", "_band", "_cells", "_x")


def _with_bounds(placed: DataFrame, lat: str, lng: str) -> DataFrame:
    """``placed`` with bounds for the distance from a point to all points of the cell at ``_band`` and ``_x``."""
    high, wide = 180.0 / F.pow(F.lit(2.0), F.col("_level")), 360.0 / F.col("_cells")
    middle = placed.withColumns({"_lat0": (F.col("_band") + 0.5) * high - 90.0, "_lng0": (F.col("_x") + 0.5) * wide - 180.0})
    # From the middle along its parallel and then along a meridian every point of the cell is reached.
    half = F.radians(high + wide * F.cos(F.radians("_lat0"))) / 2 * EARTH_RADIUS_M * (1 + 1e-9) + 1e-3
    away = haversine_m(lat, lng, "_lat0", "_lng0")
    return middle.withColumns({"_from": away - half, "_to": away + half}).drop("_lat0", "_lng0")


def with_point_cells(points: DataFrame, lat: str, lng: str, levels: Column) -> DataFrame:
    """One row per (point with usable coordinates, level of the array ``levels``), with its ``_cell`` there."""
    level, cells = F.col("_level"), F.col("_cells")
    return (points.where(valid_point(lat, lng)).withColumn("_level", F.explode(levels))
            .withColumn("_band", _band(F.col(lat), level)).withColumn("_cells", _band_cells(F.col("_band"), level))
            .withColumn("_x", F.pmod(F.floor((F.col(lng) + 180.0) / 360.0 * cells), cells))
            .withColumn("_cell", _cell(level, F.col("_band"), F.col("_x"))))


def _with_vector(df: DataFrame, lat: str, lng: str, name: str) -> DataFrame:
    """``df`` with the place on the unit sphere as columns ``name`` + x, y and z."""
    phi, lam = F.radians(lat), F.radians(lng)
    return df.withColumns({f"{name}x": F.cos(phi) * F.cos(lam), f"{name}y": F.cos(phi) * F.sin(lam), f"{name}z": F.sin(phi)})


def _with_lines(circles: DataFrame, radius: Column) -> DataFrame:
    """``circles`` with squared straight lines: below ``_sure`` a point is inside, above ``_most`` it is outside."""
    delta = radius.cast("double") / EARTH_RADIUS_M
    line = F.when(delta <= _WIDEST_LINE, 2 * F.sin(delta / 2))
    return circles.withColumns({"_sure": F.coalesce(F.pow(F.greatest(line - _SLACK, F.lit(0.0)), F.lit(2.0)), F.lit(0.0)),
                                "_most": F.coalesce(F.pow(line + _SLACK, F.lit(2.0)), F.lit(5.0))})


def within_radius(
    points: DataFrame,
    circles: DataFrame,
    *,
    point_lat: str = "latitude",
    point_lng: str = "longitude",
    centre_lat: str = "centre_lat",
    centre_lng: str = "centre_lng",
    radius: Column | str = "radius",
    keep: Column | None = None,
    distance_col: str = "distance_m",
    on: tuple[str, ...] = (),
) -> DataFrame:
    """Pair every point with every circle containing it (distance ≤ radius).

    ``points`` and ``circles`` must have disjoint column names apart from the
    extra equi-join keys in ``on``. Points with NULL, NaN or off-globe
    coordinates are never inside. ``radius`` is the search radius used for the
    cells; ``keep`` (default: distance ≤ radius) is the exact predicate applied
    after the distance is known, so callers can ask for strict inequalities.
    Returns all columns of both sides plus ``distance_col``.
    """
    r = F.col(radius) if isinstance(radius, str) else radius
    # At most one for each level, whatever the number of circles.
    levels = circles.select(F.collect_set(level_of(r))).scalar()
    tasks = TASKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
    pts = (with_point_cells(_with_vector(points, point_lat, point_lng, "_p"), point_lat, point_lng, levels)
           .drop("_level", "_band", "_cells", "_x").repartition(tasks))
    rounds = _with_lines(_with_vector(circles, centre_lat, centre_lng, "_c"), r)
    joined = pts.join(with_cells(rounds, centre_lat, centre_lng, r), ["_cell", *on], "inner")
    line = sum(((F.col(f"_p{x}") - F.col(f"_c{x}")) * (F.col(f"_p{x}") - F.col(f"_c{x}")) for x in "xyz"), F.lit(0.0))
    joined = joined.where(line <= F.col("_most")).withColumn(distance_col, haversine_m(point_lat, point_lng, centre_lat, centre_lng))
    inside = keep if keep is not None else F.when(line < F.col("_sure"), True).otherwise(F.col(distance_col) <= r)
    return joined.where(inside).drop("_cell", "_sure", "_most", *[f"_{side}{x}" for side in "pc" for x in "xyz"])


def circles_around(points: DataFrame, circles: DataFrame, key: str, circle: str) -> DataFrame:
    """For each ``key`` of ``points`` inside any circle: ``circles`` that hold it, and the ``nearest`` one with ``distance_m``.

    Points have latitude and longitude, circles centre_lat, centre_lng and radius; of circles
    equally near, the smallest ``circle`` is taken.

    Circles are laid on cells much smaller than they are. Those that hold a whole cell are
    counted by cell, and only the nearest of them are compared with its points; so are
    circles whose rim crosses the cell. The more points there are, the smaller the cells.
    """
    points = cut_lineage(points.select(key, "latitude", "longitude").where(valid_point("latitude", "longitude")))
    finer = max(1, round(math.log2(points.count() + 1) / 3 - 3))
    radius = F.col("radius")
    levels = circles.select(F.collect_set(F.least(level_of(radius) + finer, F.lit(FINEST_LEVEL)))).scalar()
    touched = with_cells(circles, "centre_lat", "centre_lng", radius, finer).where(F.col("_from") <= radius)
    whole = F.col("_to") <= radius
    by_cell = touched.groupBy("_cell").agg(F.count_if(whole).alias("_whole"), F.min(F.when(whole, F.col("_to"))).alias("_within"))
    by_cell = cut_lineage(by_cell.where("_whole > 0"))
    compared = touched.join(by_cell, "_cell", "left").where(~whole | (F.col("_from") <= F.col("_within"))).select(
        "_cell", circle, "centre_lat", "centre_lng", "radius", (~whole).cast("long").alias("_n"))
    placed = with_point_cells(points, "latitude", "longitude", levels).select(key, "latitude", "longitude", "_cell")
    distance = haversine_m("latitude", "longitude", "centre_lat", "centre_lng")
    near = placed.join(compared, "_cell").withColumn("distance_m", distance).where(F.col("distance_m") <= radius).select(
        key, "_n", F.struct("distance_m", circle).alias("_nearest"))
    counted = placed.join(by_cell, "_cell").select(key, F.col("_whole").alias("_n"), F.lit(None).cast(near.schema["_nearest"].dataType).alias("_nearest"))
    return near.unionByName(counted).groupBy(key).agg(F.sum("_n").alias("circles"), F.min("_nearest").alias("_nearest")).select(
        key, "circles", F.col(f"_nearest.{circle}").alias("nearest"), "_nearest.distance_m")


def nearest_only(points: DataFrame, circles: DataFrame, k: int) -> DataFrame:
    """``circles`` with a smaller ``radius`` where it is certain to hold ``k`` points.

    A circle around the smallest cell that holds its centre and ``k`` points will do.
    """
    # Coarser cells are wider than any circle; much finer ones would save little more.
    level = level_of(F.col("radius"))
    levels = circles.select(F.sequence(F.min(level), F.least(F.max(level) + 6, F.lit(FINEST_LEVEL)))).scalar()
    full = with_point_cells(points, "latitude", "longitude", levels).groupBy("_cell").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    centres = _with_bounds(with_point_cells(circles.select("centre_lat", "centre_lng").distinct(), "centre_lat", "centre_lng", levels),
                           "centre_lat", "centre_lng")
    reach = centres.join(full, "_cell").groupBy("centre_lat", "centre_lng").agg(F.min("_to").alias("_reach"))
    return circles.join(reach, ["centre_lat", "centre_lng"], "left").withColumn("radius", F.least(F.col("radius").cast("double"), "_reach")).drop("_reach")
