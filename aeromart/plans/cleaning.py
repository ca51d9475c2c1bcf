"""Cleaning rules that turn each raw input into a warehouse table. None requires a shuffle."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.clock import HOUR
from aeromart.functions.parsing import to_integer
from aeromart.functions.text import sentinel_to_null, two_character_code
from aeromart.operators.columns import conform_to_schema, normalize_columns

FareBands = Mapping[str, tuple[int, int]]

# Minimum and maximum valid fare per class, in baht (inclusive).
FARE_BANDS: FareBands = {
    "Economy": (1_000, 30_000),
    "Business": (10_000, 100_000),
    "First": (30_000, 200_000),
}

# Minimum and maximum valid flight duration, in hours.
DURATION_RANGE_HOURS = (1, 14)

ROUTE_KEYS = ["departure_airport", "destination_airport"]

# Sentinel for a missing place ID in the airport input.
NULL_PLACE_MARKER = "\\N"


def has_route() -> Column:
    """Check that the departure and destination airports are non-empty and different."""
    origin = F.col("departure_airport")
    destination = F.col("destination_airport")
    return (origin != "") & (destination != "") & (origin != destination)


def in_fare_band(bands: FareBands = FARE_BANDS) -> Column:
    """Check that the fare is within its class's band.

    Uses plain comparisons so the predicate can be pushed down to Parquet scans.
    """
    conditions = [
        (F.col("flight_class") == flight_class) & F.col("price_baht").between(*band)
        for flight_class, band in bands.items()
    ]
    return reduce(operator.or_, conditions)


def is_valid_flight(bands: FareBands = FARE_BANDS) -> Column:
    """Check a flight's route and fare. A null airport, class or fare can make the result null."""
    return has_route() & in_fare_band(bands)


def clean_flights(raw: DataFrame, bands: FareBands = FARE_BANDS) -> DataFrame:
    """Return flights with two different airports and a fare within the band for their class."""
    return conform_to_schema(raw, schemas.FLIGHT).where(is_valid_flight(bands))


def with_landing_time(flights: DataFrame) -> DataFrame:
    """Add ``landing``, dropping rows with a null departure time or an invalid duration."""
    is_valid_duration = F.col("duration_hours").between(*DURATION_RANGE_HOURS)
    hours = F.when(is_valid_duration, F.col("duration_hours"))
    valid_df = flights.where(
        is_valid_duration & F.col("departing_timestamp").isNotNull()
    )
    return valid_df.withColumn(
        "landing", F.col("departing_timestamp") + F.lit(HOUR) * hours
    )


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Cast bookings to their declared schema without dropping rows."""
    return conform_to_schema(raw, schemas.BOOKING)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Cast customers to their declared schema, with phone as a string, without dropping rows."""
    return conform_to_schema(raw, schemas.CUSTOMER)


def clean_airports(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return airports that have a country, with numeric place IDs. Extra columns pass through.

    A non-integer place ID becomes null, or fails the job if ``strict`` is set.
    """
    place_ids = {
        name: to_integer(
            sentinel_to_null(F.col(name).cast("string"), NULL_PLACE_MARKER), strict
        )
        for name in ("city_name_geo_name_id", "country_name_geo_name_id")
    }
    valid_df = normalize_columns(raw).where(F.col("country_code").isNotNull())
    return valid_df.withColumns(place_ids).drop("country_name", "coordinates")


def clean_countries(raw: DataFrame) -> DataFrame:
    """Return each country's name and two-character code, keeping rows without a valid code."""
    iso_code = two_character_code(F.col("iso_codes"))
    return normalize_columns(raw).select("country", iso_code.alias("iso_code_2_digits"))
