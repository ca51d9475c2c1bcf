"""Reachability from the main hub: cheapest fares and earliest arrivals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import timestamp_ntz_literal
from aeromart.network.routes import find_main_hub, build_route_edges
from aeromart.operators.paths import shortest_path_costs
from aeromart.plans.cleaning import with_landing_time
from aeromart.storage.scratch import materialize
from aeromart.trips.schedule import MIN_LAYOVER


def cheapest_fares(flights: DataFrame) -> DataFrame:
    """Return the lowest ``total_price`` from the hub to each airport, and that path's ``legs``.

    ``fewest_legs`` is the minimum over all paths, regardless of price. Each leg costs the lowest
    fare recorded on its route; flight times are ignored.
    """
    routes = build_route_edges(flights)
    zero_cost = F.struct(
        F.lit(0).cast("bigint").alias("total_price"), F.lit(0).alias("legs")
    )
    initial_costs = find_main_hub(routes).withColumns(
        {"cheapest": zero_cost, "fewest_legs": F.lit(0)}
    )

    def extend_paths(legs: DataFrame) -> DataFrame:
        next_cost = F.struct(
            (F.col("cheapest.total_price") + F.col("fare")).alias("total_price"),
            (F.col("cheapest.legs") + 1).alias("legs"),
        )
        return legs.select(F.col("target"), next_cost, F.col("fewest_legs") + 1).toDF(
            *initial_costs.columns
        )

    costs = shortest_path_costs(initial_costs, routes, extend_paths)
    return costs.select(
        F.col("node").alias("airport_code"), "cheapest.*", "fewest_legs"
    )


def earliest_arrivals(
    flights: DataFrame, start_time: datetime, min_layover: timedelta = MIN_LAYOVER
) -> DataFrame:
    """Return the earliest arrival at each airport, leaving the hub at or after ``start_time``.

    Every connection takes at least ``min_layover``; there is no maximum layover.
    """
    timed_flights = with_landing_time(flights)
    hub = materialize(find_main_hub(build_route_edges(timed_flights)), "hub")
    # A node's cost is the earliest time at which the traveller can depart from it.
    legs = timed_flights.where(
        F.col("departing_timestamp") >= timestamp_ntz_literal(start_time)
    ).select(
        F.col("departure_airport").alias("source"),
        F.col("destination_airport").alias("target"),
        "departing_timestamp",
        (F.col("landing") + F.lit(min_layover)).alias("ready_at_target"),
    )

    def extend_paths(legs: DataFrame) -> DataFrame:
        feasible_legs = legs.where(F.col("departing_timestamp") >= F.col("ready"))
        return feasible_legs.select("target", "ready_at_target").toDF("node", "ready")

    def prune_legs(legs: DataFrame, costs: DataFrame) -> DataFrame:
        cannot_improve = [
            F.col("target") == F.col("node"),
            F.col("ready_at_target") >= F.col("ready"),
        ]
        return legs.join(costs, cannot_improve, "left_anti")

    costs = shortest_path_costs(
        hub.withColumn("ready", timestamp_ntz_literal(start_time)),
        legs,
        extend_paths,
        prune_legs,
    )
    return costs.join(hub, "node", "left_anti").select(
        F.col("node").alias("airport_code"),
        (F.col("ready") - F.lit(min_layover)).alias("earliest_arrival"),
    )
