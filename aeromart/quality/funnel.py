"""Reconcile row counts between the raw bookings and the report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.plans.cleaning import ROUTE_KEYS, is_valid_flight
from aeromart.plans.fact import booked_before_departure
from aeromart.storage.scratch import materialize


def build_loss_funnel(
    flights: DataFrame,
    bookings: DataFrame,
    customers: DataFrame,
    airports: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Count the rows and distinct bookings remaining after each filter and join in the report.

    ``flights`` must be raw; ``airports`` and ``countries`` must be cleaned. All ten steps are
    computed in one pass: each booking is joined to match counts rather than the matching rows,
    and the product of those counts is its fan-out.
    """
    country_counts = countries.groupBy(
        F.col("iso_code_2_digits").alias("country_code")
    ).count()
    country_counts = materialize(
        country_counts.withColumnRenamed("count", "countries"), "country_matches"
    )
    airport_counts = airports.join(country_counts, "country_code", "left").groupBy(
        "airport_code"
    )
    airport_counts = materialize(
        airport_counts.agg(F.count("*"), F.sum("countries")), "airport_matches"
    )

    known_flights = flights.select(
        "flight_id",
        *ROUTE_KEYS,
        "departing_timestamp",
        is_valid_flight().alias("valid"),
        F.lit(1).alias("flight"),
    )
    known_customers = customers.join(country_counts, "country_code", "left").select(
        "customer_id",
        F.lit(1).alias("customer"),
        F.col("countries").alias("cus_countries"),
    )
    joined_df = (
        bookings.groupBy("booking_id", "booking_timestamp", "flight_id", "customer_id")
        .agg(F.count("*").alias("copies"))
        .join(known_customers, "customer_id", "left")
        .join(known_flights, "flight_id", "left")
    )
    for join_key, prefix in zip(ROUTE_KEYS, ["dep", "des"]):
        joined_df = joined_df.join(
            airport_counts.toDF(join_key, prefix, f"{prefix}_countries"),
            join_key,
            "left",
        )

    col = F.col
    sale_flag = F.when(col("valid") & booked_before_departure(), 1)
    route_fanout = sale_flag * col("dep_countries") * col("des_countries")
    fanout_by_step = {
        "all bookings": F.lit(1),
        "flight is known": col("flight"),
        "flight is valid": F.when(col("valid"), 1),
        "booked before departure": sale_flag,
        "departure airport is listed": sale_flag * col("dep"),
        "destination airport is listed": sale_flag * col("dep") * col("des"),
        "departure country is listed": sale_flag * col("dep_countries") * col("des"),
        "destination country is listed": route_fanout,
        "customer is known": route_fanout * col("customer"),
        "customer's country is listed": route_fanout * col("cus_countries"),
    }
    steps = [
        _funnel_step(step_no, *step)
        for step_no, step in enumerate(fanout_by_step.items(), start=1)
    ]
    return joined_df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def _funnel_step(step_no: int, step_name: str, fanout: Column) -> Column:
    """Build the aggregate struct for one funnel step; ``fanout`` is null for dropped bookings."""
    return F.struct(
        F.lit(step_no).alias("step_no"),
        F.lit(step_name).alias("step_name"),
        F.coalesce(F.sum(F.col("copies") * fanout), F.lit(0)).alias("row_count"),
        F.count(fanout).alias("bookings"),
    )
