"""Helpers for compass directions and coordinates on a spherical Earth. All angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Below this mean resultant length, the unit vectors cancel out and their direction is undefined.
MIN_MEAN_VECTOR_LENGTH = 1e-6


def wrap_angle(degrees: Column) -> Column:
    """Normalize an angle to [-180, 180)."""
    remainder = degrees % 360
    return (
        F.when(remainder >= 180, remainder - 360)
        .when(remainder < -180, remainder + 360)
        .otherwise(remainder)
    )


def vector_to_direction(east: Column, north: Column) -> Column:
    """Return the direction of a mean unit vector in [0, 360) to six decimals, or null if its length is near zero."""
    degrees = F.round(F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0)), 6)
    return F.when(F.hypot(east, north) >= MIN_MEAN_VECTOR_LENGTH, degrees % 360)


def distance_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = F.sin(F.radians(longitude_b - longitude_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }


def chord_length(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
