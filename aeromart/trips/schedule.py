"""Flight schedule analyses that do not depend on bookings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import MINUTE, elapsed_units
from aeromart.operators.intervals import daily_peak_concurrency
from aeromart.operators.ordered import nearest, sort_within_groups, total
from aeromart.plans.cleaning import with_landing_time

MIN_LAYOVER = timedelta(hours=1)
MAX_LAYOVER = timedelta(hours=6)

# Sweep-line event types. The values break ties between events with the same timestamp.
_OPENS, _DEPARTS, _CLOSES = -1, 0, 1


def find_onward_connections(
    flights: DataFrame,
    min_layover: timedelta = MIN_LAYOVER,
    max_layover: timedelta = MAX_LAYOVER,
) -> DataFrame:
    """Return each flight's number of onward connections, the earliest one and the wait for it.

    Flights back to the origin do not count as connections. Joining arrivals to departures would
    be quadratic at a hub, so this sweeps over one event timeline per airport and a smaller one
    per route. For each arrival, the departures in its layover window are the difference between
    those remaining when the window opens and when it closes. The count for the return route is
    then subtracted from the airport-wide count.
    """
    origin = F.col("departure_airport")
    destination = F.col("destination_airport")

    def build_events(
        event_type: int, airport: Column, other_airport: Column, event_time: Column
    ) -> list[Column]:
        return [
            F.struct(
                airport.alias("airport"),
                route_key.alias("towards"),
                event_time.alias("time"),
                F.lit(event_type).alias("kind"),
                other_airport.alias("other"),
            )
            for route_key in (F.lit(None).cast("string"), other_airport)
        ]

    all_events = F.array(
        *build_events(_DEPARTS, origin, destination, F.col("departing_timestamp")),
        *build_events(
            _OPENS, destination, origin, F.col("landing") + F.lit(min_layover)
        ),
        *build_events(
            _CLOSES, destination, origin, F.col("landing") + F.lit(max_layover)
        ),
    )
    events = with_landing_time(flights).select("flight_id", F.inline(all_events))

    is_departure = F.col("kind") == _DEPARTS
    is_airport_wide = F.col("towards").isNull()
    departure = F.when(
        is_departure & is_airport_wide, F.struct("time", "flight_id", "other")
    )
    next_route_differs = F.col("upcoming.other") != F.col("other")
    # Events are scanned in reverse chronological order, so the preceding row is the next event.
    latest_first = [F.desc("time"), F.desc("kind"), F.desc("flight_id")]
    window_events = (
        sort_within_groups(events, ["airport", "towards"], latest_first)
        .with_running(
            to_come=total(is_departure.cast("int")), upcoming=nearest(departure)
        )
        # The first later departure whose destination differs from that of the upcoming one.
        .with_running(
            turn=nearest(F.when(is_departure & next_route_differs, F.col("upcoming")))
        )
        .rows.where(~is_departure)
    )

    first_connection = F.when(next_route_differs, F.col("upcoming")).otherwise(
        F.col("turn")
    )
    first_connection = F.when(
        (F.col("kind") == _OPENS) & is_airport_wide, first_connection
    )
    wait_minutes = elapsed_units(
        F.col("time") - F.lit(min_layover), first_connection["time"], MINUTE
    )
    sign = F.when((F.col("kind") == _OPENS) == is_airport_wide, 1).otherwise(-1)
    connection_count = F.sum(sign * F.col("to_come"))
    return window_events.groupBy("flight_id").agg(
        connection_count.alias("connections"),
        F.when(connection_count > 0, F.max(first_connection["flight_id"])).alias(
            "next_flight_id"
        ),
        F.when(connection_count > 0, F.max(wait_minutes)).alias("wait_minutes"),
    )


def compute_daily_airborne_peaks(flights: DataFrame) -> DataFrame:
    """Return the daily peak of concurrently airborne flights and the time it is first reached."""
    peaks = daily_peak_concurrency(
        with_landing_time(flights), "departing_timestamp", "landing"
    )
    return peaks.toDF("flight_date", "peak_flights", "peak_at")
