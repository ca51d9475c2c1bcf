"""As-of join: match each row to the nearest row in time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.ordered import nearest, sort_within_groups


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    prefer: Column,
    forward: bool = False,
    same_instant: bool = True,
) -> DataFrame:
    """Add ``match`` to each left row: a struct of the nearest right row with equal keys, or null.

    The nearest row is the latest at or before the left row's ``time``, or the earliest at or after
    it if ``forward``. If ``same_instant`` is false, equal timestamps do not match. Ties between
    right rows are broken by the highest ``prefer``. A null time is treated as earlier than any
    other, and null keys never match.

    Both sides are unioned and sorted into one timeline, which avoids generating row pairs and
    splits hot keys across partitions.
    """
    value_cols = [name for name in right.columns if name not in keys]
    candidates = right.dropna(subset=keys).select(
        *keys,
        time,
        prefer.alias("_preference"),
        F.struct(*value_cols).alias("_candidate"),
    )
    timeline = left.unionByName(candidates, allowMissingColumns=True)

    is_left_row = F.col("_candidate").isNull()
    order_by = [
        F.desc(time) if forward else F.asc(time),
        is_left_row if same_instant else ~is_left_row,
    ]
    ordered = sort_within_groups(timeline, keys, [*order_by, "_preference"])
    matched = ordered.with_running(match=nearest(F.col("_candidate")))
    return matched.rows.where(is_left_row).select(*left.columns, "match")
