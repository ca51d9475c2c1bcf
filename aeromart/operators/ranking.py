"""Select the top rows per group without shuffling a whole group into one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key; nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    return _pick_row_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_per_key`, but return the row with the smallest ``order_by`` value."""
    return _pick_row_per_key(df, keys, order_by, F.min_by)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    *,
    ties: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, with a 1-based ``position``.

    With ``ties``, tied rows share a position and are all kept. For limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in each task before
    the shuffle, so only candidate rows are shuffled.
    """
    position = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("position", position).where(F.col("position") <= limit)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    selected_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_winner")
    )
    return selected_df.select(*keys, "_winner.*").select(*df.columns)
