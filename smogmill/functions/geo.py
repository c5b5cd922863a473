"""Geospatial functions using a spherical Earth model. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0

# Coordinates have seven decimal places.
STEPS_PER_DEGREE = 10_000_000


def coordinates_in_range() -> Column:
    """Check whether both coordinates are in range; null if that depends on a null coordinate."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def has_position() -> Column:
    """Check whether both coordinates are present. The feed uses (0, 0) for an unknown position."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def is_valid_site() -> Column:
    """Check whether the coordinates are present and in range."""
    return has_position() & coordinates_in_range()


def quantize_coordinates() -> tuple[Column, Column]:
    """Convert latitude and longitude to exact integers. In-range values fit in 31 and 32 bits."""
    return (
        ((col("latitude") + 90) * STEPS_PER_DEGREE).cast("bigint"),
        ((col("longitude") + 180) * STEPS_PER_DEGREE).cast("bigint"),
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is stable at short range."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_km(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, avoiding pole and antimeridian edge cases."""
    lat = radians(latitude)
    lon = radians(longitude)
    axis_distance = EARTH_RADIUS_KM * cos(lat)
    return (
        axis_distance * cos(lon),
        axis_distance * sin(lon),
        EARTH_RADIUS_KM * sin(lat),
    )
