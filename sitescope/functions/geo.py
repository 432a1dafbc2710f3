"""Great-circle geometry as Spark column expressions (no Python per row)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), the sphere every distance here uses.
EARTH_RADIUS_M = 6371008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in metres by the haversine formula.

    NULL in, NULL out: the clamp to 1 is a CASE, not ``least``, because
    ``least`` skips NULL and would turn a missing coordinate into half the globe.
    """
    lat1, lng1, lat2, lng2 = map(_col, (lat1, lng1, lat2, lng2))
    h = (
        F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    )
    clamped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(clamped))


def valid_point(lat, lng) -> Column:
    """Both coordinates present, finite and on the globe."""
    lat, lng = _col(lat), _col(lng)
    return (
        lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
        & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)
    )


def valid_site(lat="latitude", lng="longitude", radius="radius") -> Column:
    """A site whose centre is on the globe and whose radius is positive."""
    radius = _col(radius)
    return valid_point(lat, lng) & radius.isNotNull() & (radius > 0)


def circle_km2(radius="radius") -> Column:
    """Area of the search circle in km² (π·r²/10⁶); NULL unless the radius is positive."""
    radius = _col(radius)
    return F.when(radius > 0, F.lit(math.pi) * radius.cast("double") * radius.cast("double") / 1e6)


def per_km2(value, radius="radius") -> Column:
    """``value`` divided by the circle area, NULL for a missing or non-positive radius."""
    return F.try_divide(_col(value).cast("double"), circle_km2(radius))
