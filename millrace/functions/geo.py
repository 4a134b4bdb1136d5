"""Column expressions for geographic coordinates in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, cos, radians, sin, substring_index, when

from millrace.functions.numbers import format_double
from millrace.functions.text import fill_null_text

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and within range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert coordinates to x, y and z columns on the unit sphere.

    Equivalent coordinates at a pole or on the antimeridian produce exactly the same vector.
    """
    cos_lat = when(F.abs(latitude) == 90, 0.0).otherwise(cos(radians(latitude)))
    lon_rad = radians(when(longitude == -180, 180.0).otherwise(longitude))
    return {
        "x": cos_lat * cos(lon_rad),
        "y": cos_lat * sin(lon_rad),
        "z": sin(radians(latitude)),
    }


def vector_to_lat_lon(vector: Sequence[float]) -> tuple[float, float]:
    """Convert a Cartesian vector to latitude and longitude."""
    x, y, z = vector
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between unit vectors."""
    return 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def squared_norm(components: Sequence[Column]) -> Column:
    """Return the squared norm of a vector given as three columns."""
    x, y, z = components
    return x * x + y * y + z * z


def location_key(latitude: Column, longitude: Column) -> Column:
    """Build a ``latitude,longitude`` string key from which both values round-trip exactly."""
    return concat_ws(
        ",",
        fill_null_text(format_double(latitude)),
        fill_null_text(format_double(longitude)),
    )


def split_location_key(key: Column) -> dict[str, Column]:
    """Parse a location key into latitude and longitude columns."""
    return {
        "latitude": substring_index(key, ",", 1).try_cast("double"),
        "longitude": substring_index(key, ",", -1).try_cast("double"),
    }
