"""Column and schema helpers for DataFrames."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case the column names and replace spaces with underscores."""
    names = [name.lower().replace(" ", "_") for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in its order and cast to its types."""
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive new columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter down by inlining the expression of every column it references, so a line
    could be parsed a dozen times. Filters on a generator's output are not pushed through it.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows to be empty."""
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )
