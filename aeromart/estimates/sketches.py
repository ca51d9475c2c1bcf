"""Approximate counts and quantiles that shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import MINUTE, elapsed_units
from aeromart.plans.fact import departure_year, filter_known_customers
from aeromart.storage.scratch import materialize_with_metric

# A frequent-items sketch tracking k items has an error of at most this factor * total rows / k.
_FREQUENT_ITEMS_ERROR = 3.5

# Merge sketches in this many groups so that no single task has to merge every task's sketch.
_SKETCH_GROUPS = 64


def estimate_distinct_customers(sales: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct customers per departure airport and year, with subtotals and a grand total.

    A null airport or year marks a total over that dimension. Totals are computed by merging the
    finest-grain HyperLogLog sketches. The standard error is 1.04 / sqrt(2 ** ``precision``).
    """
    grouped = filter_known_customers(sales).groupBy(
        "departure_airport", departure_year()
    )
    sketches = grouped.agg(F.hll_sketch_agg("customer_id", precision).alias("sketch"))
    return sketches.cube("departure_airport", "departure_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )


def estimate_lead_time_quantiles(
    sales: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 booking lead time in minutes, per departure year and class."""
    lead_minutes = elapsed_units(
        F.col("booking_timestamp"), F.col("departing_timestamp"), MINUTE
    )
    percentiles = [50, 90, 99]
    quantiles = F.percentile_approx(
        lead_minutes, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return sales.groupBy(departure_year(), "flight_class").agg(
        F.count("*").alias("bookings"),
        *[
            quantiles[i].alias(f"p{percentile}_minutes")
            for i, percentile in enumerate(percentiles)
        ],
    )


def find_frequent_customers(bookings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all customers with at least ``min_share`` of bookings, and none with under half that.

    Runs in a single pass, building one frequent-items sketch per group of tasks. Within a group,
    the error in a customer's count is at most ``min_share`` / 5 of the group's rows, whether or not
    the sketch reports that customer. The same bound therefore holds for the sum over all groups.
    """
    k = math.ceil(10 / min_share)
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * k)
    top_k = F.call_function(
        "approx_top_k", F.col("customer_id"), F.lit(k), F.lit(max_items_tracked)
    )
    salted = filter_known_customers(bookings).withColumn(
        "group", F.spark_partition_id() % _SKETCH_GROUPS
    )
    sketches = salted.groupBy("group").agg(
        top_k.alias("top"), F.count("*").alias("rows")
    )
    sketches, total_bookings = materialize_with_metric(
        sketches, "sketches", F.sum("rows")
    )
    return (
        sketches.select(F.inline("top").alias("customer_id", "bookings"))
        .groupBy("customer_id")
        .agg(F.sum("bookings").alias("bookings"))
        .withColumn("total_bookings", F.lit(total_bookings).cast("bigint"))
        .where(F.col("bookings") >= 0.75 * min_share * F.col("total_bookings"))
    )
