"""Find rows excluded from the fact table and label each with the first validation rule it fails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.plans.cleaning import FARE_BANDS, FareBands, is_valid_flight
from aeromart.plans.fact import booked_before_departure


def find_rejected_flights(
    flights: DataFrame, fare_bands: FareBands = FARE_BANDS
) -> DataFrame:
    """Return the flights dropped during cleaning, with a ``reason`` column."""
    origin = F.col("departure_airport")
    destination = F.col("destination_airport")
    price = F.col("price_baht")
    flight_class = F.col("flight_class")
    is_missing_airport = (
        origin.isNull() | destination.isNull() | (origin == "") | (destination == "")
    )
    reason = (
        F.when(is_missing_airport, "missing_airport")
        .when(origin == destination, "same_airport")
        .when(flight_class.isNull() | ~flight_class.isin(*fare_bands), "unknown_class")
        .when(price.isNull(), "missing_price")
    )
    for class_name, (min_price, max_price) in fare_bands.items():
        reason = reason.when(
            (flight_class == class_name) & (price < min_price), "below_band"
        )
        reason = reason.when(
            (flight_class == class_name) & (price > max_price), "above_band"
        )
    return flights.withColumn("reason", reason).where(F.col("reason").isNotNull())


def find_rejected_bookings(
    raw_flights: DataFrame, bookings: DataFrame, fare_bands: FareBands = FARE_BANDS
) -> DataFrame:
    """Return the bookings that do not count as sales, with a ``reason`` column."""
    is_valid = F.coalesce(is_valid_flight(fare_bands), F.lit(False))
    flight_lookup = raw_flights.select(
        "flight_id", "departing_timestamp", is_valid.alias("valid")
    )
    reason = (
        F.when(F.col("valid").isNull(), "unknown_flight")
        .when(~F.col("valid"), "invalid_flight")
        .when(booked_before_departure().isNull(), "missing_time")
        .when(~booked_before_departure(), "not_before_departure")
    )
    joined = bookings.join(flight_lookup, "flight_id", "left")
    return joined.select(*schemas.BOOKING.names, reason.alias("reason")).dropna(
        subset="reason"
    )
