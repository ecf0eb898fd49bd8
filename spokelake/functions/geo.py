"""Geospatial expressions for coordinates and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokelake.functions.columns import as_column

EARTH_RADIUS_METRES = 6_371_000.0

Position = tuple[Column | str, Column | str]


def is_valid_position(position: Position) -> Column:
    """Check that latitude and longitude are in range and not both 0. False for null and NaN."""
    latitude, longitude = map(as_column, position)
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def distance_metres(start: Position, end: Position) -> Column:
    """Compute the great-circle distance between two valid positions with the haversine formula."""
    start_latitude, start_longitude = map(as_column, start)
    end_latitude, end_longitude = map(as_column, end)
    sin_half_dlat = F.sin(F.radians(end_latitude - start_latitude) / 2)
    sin_half_dlon = F.sin(F.radians(end_longitude - start_longitude) / 2)
    cos_lat_product = F.cos(F.radians(start_latitude)) * F.cos(F.radians(end_latitude))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # For near-antipodal points, rounding can push the sum just above 1, where asin returns NaN.
    return (
        2 * EARTH_RADIUS_METRES * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))
    )


def to_cartesian(position: Position) -> dict[str, Column]:
    """Convert to Earth-centred x, y, z in metres, which are continuous at the poles and date line."""
    latitude, longitude = (F.radians(as_column(angle)) for angle in position)
    return {
        "x": EARTH_RADIUS_METRES * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_METRES * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_METRES * F.sin(latitude),
    }
