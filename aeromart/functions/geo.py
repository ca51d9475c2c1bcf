"""Coordinate parsing and great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.functions.parsing import DECIMAL_PATTERN
from aeromart.functions.text import extract_pattern

EARTH_RADIUS_KM = 6371.0

_COORDINATES_PATTERN = rf"\A *+({DECIMAL_PATTERN}) *+, *+({DECIMAL_PATTERN}) *+\z"


def parse_coordinates(coordinates: Column) -> Column:
    """Parse ``"13.7, 100.7"`` as a latitude/longitude struct; null if malformed or out of range."""
    latitude = extract_pattern(coordinates, _COORDINATES_PATTERN, 1).cast("double")
    longitude = extract_pattern(coordinates, _COORDINATES_PATTERN, 2).cast("double")
    return F.when(
        (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180),
        F.struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two points in km, or null if either is null."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
