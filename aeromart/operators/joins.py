"""Equi-joins that tolerate skewed join keys.

None uses a broadcast hint. Spark broadcasts a side that it finds to be small; otherwise it
shuffles both sides and splits skewed partitions across tasks. However, it skips this skew-join
optimization if doing so saves a shuffle, because a side is already partitioned by the key or a
downstream aggregation needs that partitioning. :func:`mask_partitioning` prevents this.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mask_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in no-op expressions to hide their partitioning from the optimizer.

    Use this only between a join and an aggregation on the same key, because it also blocks
    predicate pushdown on the masked keys.
    """
    return rows.withColumns({key: F.coalesce(key, key) for key in keys})


def join_dimension(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``: unmatched and null keys are dropped, duplicate keys multiply rows."""
    return rows.join(dimension, key)


def with_keys_in(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join: keep rows whose keys occur in ``others``. Both sides may be skewed."""
    return mask_partitioning(
        rows.join(_distinct_keys(others, keys), list(keys), "left_semi"), keys
    )


def without_keys_in(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join: keep rows whose keys do not occur in ``others``. Both sides may be skewed."""
    return mask_partitioning(
        rows.join(_distinct_keys(others, keys), list(keys), "left_anti"), keys
    )


def _distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return mask_partitioning(rows.select(*keys).distinct(), keys)
