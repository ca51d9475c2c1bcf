"""Data quality checks that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from aeromart.plans.mart import Mart
from aeromart.quality import (
    airport_changes,
    fares,
    funnel,
    keys,
    lateness,
    profile,
    purchases,
    rejects,
)
from aeromart.storage.datasets import write_parquet
from aeromart.storage.files import join_path
from aeromart.storage.scratch import resolve_output_folder

_INPUT_TABLES = ("flights", "bookings", "airline_customers", "airports", "countries")


def flight_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine flights dropped during cleaning, with the rejection reason."""
    rejected = rejects.find_rejected_flights(Mart(spark, data_dir).raw("flights"))
    path = join_path(
        resolve_output_folder(spark, output_dir, "rejects"), "quarantine", "flights"
    )
    return write_parquet(rejected, path).select(
        "flight_id", "flight_class", "price_baht", "reason"
    )


def booking_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine bookings excluded from the fact table, with the rejection reason."""
    mart = Mart(spark, data_dir)
    rejected = rejects.find_rejected_bookings(mart.raw("flights"), mart.raw("bookings"))
    path = join_path(
        resolve_output_folder(spark, output_dir, "rejects"), "quarantine", "bookings"
    )
    return write_parquet(rejected, path)


def booking_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings after each filter and join of the report to show row loss and fan-out."""
    mart = Mart(spark, data_dir)
    return funnel.build_loss_funnel(
        mart.raw("flights"),
        mart.raw("bookings"),
        mart.customers(),
        mart.airports(),
        mart.countries(),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate airport codes, country codes and booking ids that fan out report rows."""
    mart = Mart(spark, data_dir)
    loaded_airports = mart.raw("airports").where(F.col("country_code").isNotNull())
    return keys.find_duplicate_keys(
        {
            "airport": (loaded_airports, "airport_code"),
            "country": (mart.countries(), "iso_code_2_digits"),
            "booking": (mart.raw("bookings"), "booking_id"),
        }
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched foreign keys that cause bookings to be dropped from the report."""
    mart = Mart(spark, data_dir)
    airport_codes = mart.airports().select("airport_code")
    country_codes = mart.countries().select("iso_code_2_digits")
    foreign_keys = {
        ("bookings", "flight_id"): mart.raw("flights").select("flight_id"),
        ("bookings", "customer_id"): mart.customers().select("customer_id"),
        ("flights", "departure_airport"): airport_codes,
        ("flights", "destination_airport"): airport_codes,
        ("airports", "country_code"): country_codes,
        ("airline_customers", "country_code"): country_codes,
    }
    return keys.find_orphan_keys(
        {
            f"{table}.{column}": (mart.raw(table).select(column), referenced_keys)
            for (table, column), referenced_keys in foreign_keys.items()
        }
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges for every column of the five raw input tables."""
    mart = Mart(spark, data_dir)
    return profile.profile_columns({name: mart.raw(name) for name in _INPUT_TABLES})


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid fares that are outliers for their route and class."""
    return fares.find_fare_outliers(Mart(spark, data_dir).flights())


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving bookings, more than a day older than the latest one received before them."""
    return lateness.find_late_arrivals(Mart(spark, data_dir).raw("bookings"))


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that duplicate a recent purchase under a new booking id."""
    return purchases.find_duplicate_purchases(Mart(spark, data_dir).raw("bookings"))
