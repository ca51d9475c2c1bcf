"""Detect duplicate purchases recorded under different booking ids, e.g. after a payment page reload."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import SECOND, elapsed_units
from aeromart.operators.ordered import nearest, sort_within_groups
from aeromart.plans.fact import deduplicate_bookings

_PURCHASE_KEYS = ["customer_id", "flight_id", "quantity"]


def find_duplicate_purchases(
    bookings: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Return bookings that match an earlier one on customer, flight and quantity within ``max_gap``.

    Deduplicating by booking id does not catch these, so every report double-counts their revenue.
    """
    booked_at = F.col("booking_timestamp")
    complete_bookings = deduplicate_bookings(bookings).dropna(
        subset=[*_PURCHASE_KEYS, "booking_timestamp"]
    )
    ordered = sort_within_groups(
        complete_bookings, _PURCHASE_KEYS, ["booking_timestamp", "booking_id"]
    )
    with_previous = ordered.with_running(
        previous=nearest(F.struct("booking_id", "booking_timestamp"))
    ).rows
    return with_previous.where(
        booked_at - F.col("previous.booking_timestamp") <= F.lit(max_gap)
    ).select(
        "booking_id",
        *_PURCHASE_KEYS,
        F.col("previous.booking_id").alias("repeats_booking_id"),
        elapsed_units(F.col("previous.booking_timestamp"), booked_at, SECOND).alias(
            "seconds_after"
        ),
    )
