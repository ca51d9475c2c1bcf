"""Column statistics for profiling a delivery before it is loaded."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from aeromart import schemas

_VALUE_FIELD_TYPES = {
    "number": schemas.INTEGER,
    "time": schemas.TIMESTAMP,
    "text": schemas.TEXT,
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts and value ranges for each column in ``tables``.

    Each table is scanned once. Cells are counted by value, with partial aggregation in each task,
    and all statistics are derived from those counts.
    """
    return reduce(
        DataFrame.unionByName, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    cells = df.select(
        F.inline(F.array(*[_typed_cell(*pair) for pair in enumerate(df.schema)]))
    )
    value_counts = cells.groupBy("at", *_VALUE_FIELD_TYPES).count()
    # Add a zero-count placeholder row per column so that empty tables are still profiled.
    placeholders = spark.range(0, len(df.columns), 1, 1).select(
        F.col("id").cast("int").alias("at")
    )
    value_counts = value_counts.unionByName(
        placeholders.withColumn("count", F.lit(0)), allowMissingColumns=True
    )

    is_null = F.col("number").isNull() & F.col("time").isNull() & F.col("text").isNull()
    statistics = value_counts.groupBy("at").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.max(F.length("text")).cast("bigint").alias("max_length"),
    )
    column_name = F.get(F.lit(df.columns), "at").alias("column_name")
    return statistics.select(
        F.lit(table_name).alias("table_name"), column_name, "*"
    ).drop("at")


def _typed_cell(column_index: int, field: StructField) -> Column:
    """Build a struct with the value in the field for its type; other types are cast to string."""
    if isinstance(field.dataType, IntegralType):
        target_field = "number"
    else:
        target_field = "time" if field.dataType == schemas.TIMESTAMP else "text"
    value_fields = [
        (F.col(field.name) if name == target_field else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _VALUE_FIELD_TYPES.items()
    ]
    return F.struct(F.lit(column_index).alias("at"), *value_fields)
