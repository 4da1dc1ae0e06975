"""Coordinates and distances on a spherical Earth. Angles are in degrees, lengths in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return true if the latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_m(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre.

    Both arguments are structs with ``latitude`` and ``longitude`` fields.
    """

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(destination[field] - origin[field]) / 2), 2)

    cos_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    half_chord = sqrt(haversine("latitude") + cos_product * haversine("longitude"))
    central_angle = 2 * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    return floor(central_angle * EARTH_RADIUS_M + 0.5)


def to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert latitude and longitude to non-negative 3D Cartesian coordinates.

    Grids built on these have no discontinuity at the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    return [(component + 1) * EARTH_RADIUS_M for component in unit_vector]


def chord_length_m(distance: float) -> float:
    """Convert a great-circle distance to the straight-line chord length through the Earth."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(distance / (2 * EARTH_RADIUS_M), math.pi / 2))
    )
