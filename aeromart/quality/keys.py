"""Check key uniqueness and referential integrity, which the report assumes but nothing enforces."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return duplicate keys, given a mapping of ``source`` name to (DataFrame, key column).

    ``variants`` counts the distinct rows per key: 1 for exact duplicates, more for conflicts.
    """

    def find_duplicates(source: str, df: DataFrame, key: str) -> DataFrame:
        variants = (
            df.dropna(subset=key)
            .groupBy(*df.columns)
            .agg(F.count("*").alias("_copies"))
        )
        key_counts = variants.groupBy(key).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("variants")
        )
        return key_counts.where(F.col("row_count") > 1).select(
            F.lit(source).alias("source"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "variants",
        )

    return reduce(
        DataFrame.unionByName,
        [find_duplicates(name, *table) for name, table in tables.items()],
    )


def find_orphan_keys(
    references: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return orphaned foreign keys, given named (child, parent) pairs of single-column DataFrames.

    Nulls never match and are reported as one row. Values are aggregated before the anti join, so
    a hot key is not shuffled once per occurrence.
    """

    def find_orphans(
        name: str, child_keys: DataFrame, parent_keys: DataFrame
    ) -> DataFrame:
        key_counts = (
            child_keys.toDF("key").groupBy("key").agg(F.count("*").alias("row_count"))
        )
        return key_counts.join(parent_keys.toDF("key"), "key", "left_anti").select(
            F.lit(name).alias("reference"),
            F.col("key").cast("string").alias("key_value"),
            "row_count",
        )

    return reduce(
        DataFrame.unionByName,
        [find_orphans(name, *pair) for name, pair in references.items()],
    )
