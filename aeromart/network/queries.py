"""Entry points that run the route network analyses on a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aeromart.network import reach, routes
from aeromart.plans.mart import Mart


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank in the route network."""
    return routes.rank_airports(Mart(spark, data_dir).flights())


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route network's connected components, including isolated groups of airports."""
    return routes.find_airport_components(Mart(spark, data_dir).flights())


def cheapest_fares_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest total fare and fewest legs from the hub to each reachable airport."""
    return reach.cheapest_fares(Mart(spark, data_dir).flights())


def earliest_arrival_from_hub(
    spark: SparkSession, data_dir: str, start_time: datetime = datetime(2010, 1, 1)
) -> DataFrame:
    """Return the earliest scheduled arrival at each airport reachable from the main hub."""
    return reach.earliest_arrivals(Mart(spark, data_dir).flights(), start_time)
