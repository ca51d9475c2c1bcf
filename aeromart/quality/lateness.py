"""Measure late-arriving bookings to size the lookback window for incremental loads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import DAY, SECOND, elapsed_units
from aeromart.operators.ordered import running_max, sort_within_groups


def find_late_arrivals(
    bookings: DataFrame, allowed_lateness: timedelta = DAY
) -> DataFrame:
    """Return bookings more than ``allowed_lateness`` older than the newest one already received.

    Booking IDs increase in arrival order. Duplicates cannot affect a running maximum, so only the
    few late rows are deduplicated rather than the whole table.
    """
    event_time = F.col("booking_timestamp")
    max_event_time = F.col("newest_before")
    arrivals = bookings.select("booking_id", "booking_timestamp").dropna()
    ordered = sort_within_groups(arrivals, [], ["booking_id"]).with_running(
        newest_before=running_max(event_time)
    )
    late_df = ordered.rows.where(
        max_event_time - event_time > F.lit(allowed_lateness)
    ).distinct()
    return late_df.withColumn(
        "seconds_late", elapsed_units(event_time, max_event_time, SECOND)
    )
