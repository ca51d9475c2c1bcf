"""Route network topology. Flights are aggregated to one edge per route before any iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.components import connected_components
from aeromart.operators.pagerank import pagerank
from aeromart.storage.scratch import materialize


def build_route_edges(flights: DataFrame) -> DataFrame:
    """Return each route's ``source``, ``target``, ``weight`` (flight count) and lowest ``fare``."""
    routes = flights.groupBy(
        F.col("departure_airport").alias("source"),
        F.col("destination_airport").alias("target"),
    )
    edges = routes.agg(F.count("*").alias("weight"), F.min("price_baht").alias("fare"))
    return materialize(edges, "routes")


def rank_airports(flights: DataFrame) -> DataFrame:
    """Return each airport's departure count and PageRank, with routes weighted by flight count."""
    routes = build_route_edges(flights)
    scores = pagerank(routes).join(_count_departures(routes), "node", "left")
    return scores.select(
        F.col("node").alias("airport_code"),
        F.coalesce("departures", F.lit(0)).alias("departures"),
        "score",
    )


def find_airport_components(flights: DataFrame) -> DataFrame:
    """Label each airport with its connected component, treating routes as undirected."""
    routes = build_route_edges(flights)
    components = connected_components(routes.select("source", "target").toDF("a", "b"))
    flight_counts = components.join(_count_departures(routes), "node").groupBy(
        "component"
    )
    flight_counts = flight_counts.agg(F.sum("departures").alias("group_flights"))
    return components.join(materialize(flight_counts, "groups"), "component").select(
        F.col("node").alias("airport_code"),
        F.col("component").alias("group_code"),
        F.col("size").alias("group_airports"),
        "group_flights",
    )


def find_main_hub(routes: DataFrame) -> DataFrame:
    """Return the ``node`` with the most departures, breaking ties by lowest airport code."""
    return (
        _count_departures(routes)
        .orderBy(F.desc("departures"), "node")
        .limit(1)
        .select("node")
    )


def _count_departures(routes: DataFrame) -> DataFrame:
    return routes.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
