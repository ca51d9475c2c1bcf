"""Trip and flight schedule queries that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.mart import Mart
from aeromart.trips import itineraries, schedule


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sale to the same customer's next return flight, if there is one within 30 days."""
    return itineraries.match_return_flights(Mart(spark, data_dir).distinct_sales())


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that book a customer on overlapping flights, or twice on the same flight."""
    return itineraries.find_overlapping_sales(Mart(spark, data_dir).distinct_sales())


def flight_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of onward connections for each flight, and the earliest one."""
    return schedule.find_onward_connections(Mart(spark, data_dir).flights())


def peak_flights_in_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently airborne flights per day."""
    return schedule.compute_daily_airborne_peaks(Mart(spark, data_dir).flights())


def airport_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each airport's departing bookings are transfers, per year."""
    return itineraries.aggregate_transfers_by_airport(
        Mart(spark, data_dir).distinct_sales()
    )
