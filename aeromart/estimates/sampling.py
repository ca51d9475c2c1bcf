"""Deterministic stratified sampling of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.draws import RowRandomGenerator
from aeromart.operators.ranking import top_per_group
from aeromart.plans.fact import departure_year
from aeromart.storage.scratch import materialize

_STRATUM_COLUMNS = ["departure_year", "flight_class"]

# Each task emits a full sample of candidates per stratum, so reduce them in salted buckets first.
_SALT_BUCKETS = 64


def stratified_sample(sales: DataFrame, size: int = 200, seed: int = 42) -> DataFrame:
    """Sample ``size`` sales per departure year and class, without replacement.

    Smaller strata are returned in full. Selecting the rows with the lowest hashes makes the sample
    uniform and independent of input order. ``weight`` is the number of sales that each sampled row
    represents.
    """
    columns = ["booking_id", departure_year(), "flight_class", "price_baht", "quantity"]
    population = materialize(sales.select(*columns), "population")
    hash_order = [
        RowRandomGenerator(seed, F.col("booking_id")).bits("sample"),
        "booking_id",
    ]
    salted = population.withColumn("heat", F.spark_partition_id() % _SALT_BUCKETS)
    candidates = top_per_group(
        salted, [*_STRATUM_COLUMNS, "heat"], hash_order, size
    ).drop("position")
    sampled = top_per_group(candidates, _STRATUM_COLUMNS, hash_order, size)
    weight = F.count("*") / F.least(F.count("*"), F.lit(size))
    weights = population.groupBy(*_STRATUM_COLUMNS).agg(weight.alias("weight"))
    return sampled.join(weights, _STRATUM_COLUMNS).select(*population.columns, "weight")
