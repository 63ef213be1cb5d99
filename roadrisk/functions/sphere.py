"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_009.0
METRES_PER_DEGREE = 111_195.08


def is_valid_latitude(lat: ColumnOrName) -> Column:
    """Check that a latitude is in [-90, 90]; false for NaN."""
    return as_column(lat).between(-90.0, 90.0)


def is_valid_longitude(lon: ColumnOrName) -> Column:
    """Check that a longitude is in [-180, 180]; false for NaN."""
    return as_column(lon).between(-180.0, 180.0)


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both latitude and longitude are in range."""
    return is_valid_latitude(lat) & is_valid_longitude(lon)


def great_circle_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the haversine distance in metres. Swapping the points gives an identical double."""

    def haversine(a: ColumnOrName, b: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(F.abs(as_column(a) - as_column(b))) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lon_a, lon_b)
    return F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle))) * (
        2 * EARTH_RADIUS_M
    )


def to_cartesian(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert a position to a struct of Earth-centred `x`, `y` and `z` coordinates in metres.

    Euclidean distances in this space have the same ordering as great-circle distances, and
    neither the poles nor the antimeridian need special handling.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
