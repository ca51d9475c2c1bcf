"""Detect fares that are within their class's band but are outliers for the route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.plans.cleaning import ROUTE_KEYS
from aeromart.storage.scratch import materialize

_MARKET_KEYS = [*ROUTE_KEYS, "flight_class"]


def find_fare_outliers(
    flights: DataFrame, min_flights: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return valid flights priced over ``iqr_multiplier`` IQRs outside their market's quartiles.

    A market is a route and class with at least ``min_flights`` flights. Quartiles are exact.
    Spark computes them from per-task counts of each distinct fare, and the fare band bounds the
    number of distinct fares even in the largest market.
    """
    market_stats = flights.groupBy(*_MARKET_KEYS).agg(
        F.count("*").alias("flights"),
        F.percentile("price_baht", [0.25, 0.5, 0.75]).alias("q"),
    )
    quartiles = market_stats.where(F.col("flights") >= min_flights).select(
        *_MARKET_KEYS,
        *[
            F.col("q")[i].alias(name)
            for i, name in enumerate(["q1", "median_price", "q3"])
        ]
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    return (
        flights.join(materialize(quartiles, "quartiles"), _MARKET_KEYS)
        .where(~F.col("price_baht").between(F.col("q1") - margin, F.col("q3") + margin))
        .select("flight_id", *_MARKET_KEYS, "price_baht", "q1", "median_price", "q3")
    )
