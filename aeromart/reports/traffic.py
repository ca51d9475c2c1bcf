"""Flight and seat traffic reports, including flights with no sales.

Flights and sales are unioned and aggregated together. An outer join would give the same rows, but
Spark cannot split its skewed partitions when one flight has a large share of the sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import DAY, elapsed_units
from aeromart.operators.joins import mask_partitioning
from aeromart.plans.cleaning import ROUTE_KEYS
from aeromart.plans.fact import (
    departure_year,
    revenue,
    sales_aggregates,
    seats,
    sum_columns,
)
from aeromart.storage.scratch import materialize


def traffic_by_airport(flights: DataFrame, sales: DataFrame) -> DataFrame:
    """Return yearly outbound and inbound flights and seats, and destination count, per airport."""
    routes = _union_flights_and_sales(_drop_undated_flights(flights), sales).groupBy(
        departure_year(), *ROUTE_KEYS
    )
    routes = routes.agg(*sum_columns("flights", "seats"))
    endpoints = routes.select(
        "*", F.posexplode(F.array(*ROUTE_KEYS)).alias("end", "airport_code")
    )

    def sum_at_endpoint(endpoint_index: int, value: Column, name: str) -> Column:
        return F.sum(F.when(F.col("end") == endpoint_index, value).otherwise(0)).alias(
            name
        )

    return endpoints.groupBy("airport_code", "departure_year").agg(
        sum_at_endpoint(0, F.col("flights"), "departures"),
        sum_at_endpoint(1, F.col("flights"), "arrivals"),
        sum_at_endpoint(0, F.lit(1), "destinations"),
        sum_at_endpoint(0, F.col("seats"), "seats_out"),
        sum_at_endpoint(1, F.col("seats"), "seats_in"),
    )


def traffic_by_weekday_and_hour(flights: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate flights, seats and revenue for all 168 hours of the week; Monday is day 1."""
    hour_of_week = F.weekday("departing_timestamp") * 24 + F.hour("departing_timestamp")
    all_hours = flights.sparkSession.range(0, 7 * 24, 1, 1).toDF("slot")
    combined = _union_flights_and_sales(
        _drop_undated_flights(flights), sales
    ).withColumn("slot", hour_of_week.cast("bigint"))
    return (
        combined.unionByName(all_hours, allowMissingColumns=True)
        .groupBy(
            (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
            (F.col("slot") % 24).cast("int").alias("hour_of_day"),
        )
        .agg(*sum_columns("flights", "seats", "revenue"))
        .withColumn("seats_per_flight", F.try_divide("seats", "flights"))
    )


def sales_by_flight(flights: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate sales for every valid flight, with zero totals for flights with no sales."""
    return (
        _union_flights_and_sales(flights, sales)
        .groupBy("flight_id", "flight_class", "departing_timestamp")
        .agg(
            F.count("booking_timestamp").alias("bookings"),
            F.count_distinct("customer_id").alias("customers"),
            *sum_columns("seats", "revenue"),
            F.min("booking_timestamp").alias("first_booking"),
            F.max("booking_timestamp").alias("last_booking"),
        )
    )


def load_factors(
    flights: DataFrame, sales: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Compute the load factor (seats sold / capacity) of each valid flight and its route.

    A flight with a missing or non-positive capacity gets a null load factor and is excluded from
    the route's load factor.
    """
    capacity = F.col("seat_capacity")
    seats_sold = F.col("seats_sold")
    per_flight = (
        _union_flights_and_sales(flights, sales)
        .groupBy("flight_id", *ROUTE_KEYS)
        .agg(*sum_columns("seats"))
    )
    flight_loads = per_flight.join(capacities.where(capacity > 0), "flight_id", "left")
    flight_loads = materialize(
        flight_loads.withColumnRenamed("seats", "seats_sold"), "loads"
    )
    route_load_factor = (F.sum(seats_sold) / F.sum(capacity.cast("double"))).alias(
        "route_load_factor"
    )
    route_loads = (
        flight_loads.where(capacity.isNotNull())
        .groupBy(*ROUTE_KEYS)
        .agg(route_load_factor)
    )
    return flight_loads.join(
        mask_partitioning(route_loads, ROUTE_KEYS), list(ROUTE_KEYS), "left"
    ).select(
        "flight_id",
        *ROUTE_KEYS,
        capacity,
        seats_sold,
        (seats_sold / capacity).alias("load_factor"),
        (seats_sold > capacity).alias("oversold"),
        "route_load_factor",
    )


def sales_curve(sales: DataFrame) -> DataFrame:
    """Aggregate seats by class and whole days before departure, with the cumulative share sold."""
    lead_days = elapsed_units(
        F.col("booking_timestamp"), F.col("departing_timestamp"), DAY
    )
    daily = sales.groupBy("flight_class", lead_days.alias("days_before")).agg(
        *sales_aggregates()
    )
    class_window = Window.partitionBy("flight_class")
    cumulative_seats = F.sum("seats").over(class_window.orderBy(F.desc("days_before")))
    return (
        daily.drop("revenue")
        .withColumn("seats_so_far", cumulative_seats)
        .withColumn(
            "share_sold",
            F.try_divide("seats_so_far", F.sum("seats").over(class_window)),
        )
    )


def _drop_undated_flights(flights: DataFrame) -> DataFrame:
    return flights.dropna(subset="departing_timestamp")


def _union_flights_and_sales(flights: DataFrame, sales: DataFrame) -> DataFrame:
    """Union flight rows (with ``flights`` = 1) and sales rows (with ``seats`` and ``revenue``)."""
    sales_with_measures = sales.withColumns({"seats": seats(), "revenue": revenue()})
    return flights.withColumn("flights", F.lit(1)).unionByName(
        sales_with_measures, allowMissingColumns=True
    )
