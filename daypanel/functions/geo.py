"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return whether both coordinates are in range; null if one is null and neither is out of range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is stable at short range."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return chord_to_arc_km(2 * EARTH_RADIUS_KM * sqrt(haversine))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centered x, y and z in km, avoiding antimeridian and pole edge cases."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def inverse_square_weight(distance: Column | str) -> Column:
    """Return the inverse squared distance, clamping the distance to at least 1 km."""
    return F.pow(greatest(distance, lit(1.0)), -2)


def weighted_mean(value_col: str, weight_col: str = "weight") -> Column:
    """Aggregate the weighted mean of a column. The column must not contain nulls."""
    return F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col)
