"""Per-customer itinerary analyses. All functions expect sales deduplicated by booking."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import HOUR, MINUTE, elapsed_units
from aeromart.operators.asof import asof_join
from aeromart.operators.intervals import count_overlaps
from aeromart.plans.cleaning import ROUTE_KEYS, with_landing_time
from aeromart.plans.fact import departure_year, filter_known_customers
from aeromart.storage.scratch import materialize
from aeromart.trips.schedule import MIN_LAYOVER


def match_return_flights(
    sales: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Match each sale to the customer's next return flight, if it departs within ``max_gap``."""
    legs = filter_known_customers(sales).select(
        "booking_id", "customer_id", *ROUTE_KEYS, "departing_timestamp"
    )
    legs = materialize(legs, "legs")
    joined = asof_join(
        legs,
        legs.toDF(
            "booking_id", "customer_id", *reversed(ROUTE_KEYS), "departing_timestamp"
        ),
        keys=["customer_id", *ROUTE_KEYS],
        time="departing_timestamp",
        prefer=F.bitwise_not("booking_id"),
        forward=True,
        same_instant=False,
    )
    outbound_time = F.col("departing_timestamp")
    return_time = F.col("match.departing_timestamp")
    return joined.where(return_time - outbound_time <= F.lit(max_gap)).select(
        "booking_id",
        "customer_id",
        F.col("match.booking_id").alias("return_booking_id"),
        elapsed_units(outbound_time, return_time, HOUR).alias("hours_between"),
    )


def find_overlapping_sales(sales: DataFrame) -> DataFrame:
    """Return sales that overlap the same customer's other sales in flight time, with a count."""
    trips = with_landing_time(filter_known_customers(sales)).select(
        "booking_id", "customer_id", "flight_id", "departing_timestamp", "landing"
    )
    trips = materialize(trips, "trips")
    overlap_counts = count_overlaps(
        trips, ["customer_id"], "departing_timestamp", "landing"
    )
    return overlap_counts.where(F.col("overlap_count") > 0)


def aggregate_transfers_by_airport(
    sales: DataFrame,
    min_layover: timedelta = MIN_LAYOVER,
    max_layover: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Compute the transfer count, transfer share and mean layover per departure airport and year.

    Each sale is matched to the customer's latest arrival at that airport at least ``min_layover``
    before departure. It is a transfer if the layover is at most ``max_layover`` and the customer
    is not flying back to the airport they arrived from.
    """
    legs = with_landing_time(filter_known_customers(sales))
    legs = legs.select(
        "booking_id", "customer_id", *ROUTE_KEYS, "departing_timestamp", "landing"
    )
    legs = materialize(legs, "legs")
    arrivals = legs.select(
        "booking_id",
        "customer_id",
        "landing",
        F.col("departure_airport").alias("came_from"),
        F.col("destination_airport").alias("departure_airport"),
        (F.col("landing") + F.lit(min_layover)).alias("departing_timestamp"),
    )
    joined = asof_join(
        legs.drop("booking_id", "landing"),
        arrivals,
        keys=["customer_id", "departure_airport"],
        time="departing_timestamp",
        prefer=F.col("booking_id"),
    )
    arrival = F.col("match.landing")
    departure = F.col("departing_timestamp")
    is_onward = F.col("match.came_from") != F.col("destination_airport")
    layover = F.when(
        is_onward & (departure - arrival <= F.lit(max_layover)),
        elapsed_units(arrival, departure, MINUTE),
    )
    return joined.groupBy(
        F.col("departure_airport").alias("airport_code"), departure_year()
    ).agg(
        F.count("*").alias("bookings"),
        F.count(layover).alias("transfers"),
        (F.count(layover) / F.count("*")).alias("transfer_share"),
        F.avg(layover).alias("mean_layover_minutes"),
    )
