"""Coordinate checks and distance calculations on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_null_island(latitude: Column, longitude: Column) -> Column:
    """Check whether a point is (0, 0), a common placeholder for missing coordinates."""
    return (latitude == 0) & (longitude == 0)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude is within [-90, 90] and longitude within [-180, 180]."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_in_bounding_box(latitude: Column, longitude: Column, bbox: Column) -> Column:
    """Check a point against a struct of ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max``.

    Bounds are inclusive. Returns null if either coordinate or the bounding box is null.
    """
    is_inside = latitude.between(bbox["lat_min"], bbox["lat_max"]) & longitude.between(
        bbox["lon_min"], bbox["lon_max"]
    )
    return when(latitude.isNotNull() & longitude.isNotNull(), is_inside)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in km between two points given in degrees."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to unit-sphere ``x``, ``y`` and ``z``, avoiding pole and date line edge cases."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
