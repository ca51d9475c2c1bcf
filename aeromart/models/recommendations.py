"""Destination recommendations for each customer.

Customers are peers if they share a home airport (their most frequent departure airport). A
destination's score is the number of peers who have flown there, plus a global popularity prior
that dominates when there are few peers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.operators.joins import join_dimension
from aeromart.operators.ranking import top_per_group
from aeromart.plans.cleaning import ROUTE_KEYS
from aeromart.plans.fact import filter_known_customers
from aeromart.storage.scratch import materialize, materialize_with_metric

# Sentinel home airport for the global ranking; no valid flight has an empty airport code.
_GLOBAL_GROUP = ""

_VISIT_KEYS = ["customer_id", "destination_airport"]


def recommend_destinations(
    sales: DataFrame, top_k: int = 5, prior_weight: float = 30.0
) -> DataFrame:
    """Return each customer's ``top_k`` unvisited destinations, ranked best first.

    Global popularity has a total weight of ``prior_weight`` peer visits. The result is exact
    without scoring every customer-destination pair: for a customer with n visited destinations,
    the best new ones are in the top n + ``top_k`` of the peer ranking or the global ranking.
    """
    routes = filter_known_customers(sales).groupBy("customer_id", *ROUTE_KEYS).count()
    routes = materialize(routes, "customer_routes")
    origins = routes.groupBy("customer_id", "departure_airport").agg(
        F.sum("count").alias("uses")
    )
    home_airport = F.min(F.struct(-F.col("uses"), "departure_airport"))[
        "departure_airport"
    ]
    home_airports = origins.groupBy("customer_id").agg(home_airport.alias("home"))
    visits = routes.select(*_VISIT_KEYS).distinct().join(home_airports, "customer_id")
    visits, total_visits = materialize_with_metric(visits, "visits", F.count("*"))

    max_rank = F.count("*") + top_k
    candidate_ranks = (
        visits.groupBy("customer_id", "home")
        .agg(F.sequence(F.lit(1), max_rank.cast("int")).alias("ranks"))
        .select(
            "customer_id",
            F.explode(F.array("home", F.lit(_GLOBAL_GROUP))).alias("home"),
            "ranks",
        )
        .select("customer_id", "home", F.explode("ranks").alias("rank"))
    )
    rankings = materialize(
        _rank_destinations(visits, prior_weight / max(total_visits, 1)),
        "destination_lists",
    )
    candidates = (
        candidate_ranks.join(rankings, ["home", "rank"])
        .groupBy(*_VISIT_KEYS)
        .agg(F.max("score").alias("score"))
        .join(visits, _VISIT_KEYS, "left_anti")
    )
    top_candidates = top_per_group(candidates, ["customer_id"], _ranking_order(), top_k)
    return top_candidates.select("customer_id", "position", "destination_airport")


def _rank_destinations(visits: DataFrame, visit_weight: float) -> DataFrame:
    """Rank destinations per home airport and globally; each appears at most once per ranking."""
    peer_counts = visits.groupBy("home", "destination_airport").count()
    popularity = peer_counts.groupBy("destination_airport").agg(
        (F.sum("count") * visit_weight).alias("popularity")
    )
    peer_scores = join_dimension(peer_counts, popularity, "destination_airport").select(
        "home",
        "destination_airport",
        (F.col("count") + F.col("popularity")).alias("score"),
    )
    global_scores = popularity.select(
        F.lit(_GLOBAL_GROUP), "destination_airport", "popularity"
    )
    rank = F.row_number().over(Window.partitionBy("home").orderBy(*_ranking_order()))
    return peer_scores.union(global_scores).withColumn("rank", rank)


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("destination_airport")]
