"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt

from cinderwind.functions.numbers import ColumnOrName, to_column, double

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are in range. Null and NaN never pass."""
    return to_column(latitude).between(-90, 90) & to_column(longitude).between(
        -180, 180
    )


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance with the haversine formula; null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(double, (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_angle = asin(
        sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    )
    # For antipodal points, rounding error can push the sine just above 1, which makes asin return NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(half_angle, lit(math.pi / 2))


def unit_vector(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert a position to x, y, z on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    lat = radians(double(latitude))
    lon = radians(double(longitude))
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def squared_chord(a: Sequence[ColumnOrName], b: Sequence[ColumnOrName]) -> Column:
    """Return the squared Euclidean distance between unit vectors, which increases with great-circle distance."""
    dx, dy, dz = (to_column(p) - to_column(q) for p, q in zip(a, b))
    return dx * dx + dy * dy + dz * dz


def km_to_chord(kilometres: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2)
