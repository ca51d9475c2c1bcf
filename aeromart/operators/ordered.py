"""Running aggregates and lag/lead lookups for groups too large for a window function.

A window function processes each group in a single task, which fails for an agency that makes a
third of all bookings, or when the whole table is one group. Instead, rows are range-partitioned
evenly, splitting large groups across partitions. A window runs within each partition, and a small
table of subtotals carries a group's result from one partition to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aeromart.operators.sizing import estimate_num_partitions
from aeromart.storage.scratch import materialize, materialize_partitions

_RANGE_COL = "_range"
_OFFSET_COL = "_offset"
_WHOLE_COL = "_whole"

# The low bits of monotonically_increasing_id hold the zero-based row index within a partition.
_OFFSET_MASK = 2**33 - 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, or following rows if ``ahead``, excluding the current row.

    ``over_range`` reduces one range partition, given each row's position in the scan direction.
    ``combine`` merges the result within a row's own partition with the carry-over from the others.
    """

    value: Column
    over_window: Callable[[Column], Column]
    over_range: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False

    def along(self, position_col: str) -> Column:
        """Return ``position_col``, negated if needed so that it increases in the scan direction."""
        return -F.col(position_col) if self.ahead else F.col(position_col)


def total(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, giving 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda values, _: F.sum(values),
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Take the maximum of ``value`` over the preceding rows, giving null if there are none."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), F.greatest)


def nearest(value: Column, ahead: bool = False) -> RunningAggregate:
    """Take the last non-null ``value`` before the row, or the first after it if ``ahead``."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda values, position: F.max_by(values, F.when(values.isNotNull(), position)),
        F.coalesce,
        ahead,
    )


@dataclass(frozen=True)
class Ordered:
    """Rows in a fixed order within each group. Create one with :func:`sort_within_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _cut_groups: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns and without the internal helper columns."""
        return self._rows.drop(_RANGE_COL, _OFFSET_COL, _WHOLE_COL)

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows; later steps see only those that match ``condition``."""
        return replace(self, _rows=self._rows.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add running aggregates over each row's group without reshuffling the rows."""
        partition_cols = [_RANGE_COL, *self._keys]
        df = self._rows.withColumns(
            {
                name: agg.over_window(agg.value).over(
                    _preceding_rows_window(partition_cols, agg.along(_OFFSET_COL))
                )
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: each partition contains at most two split groups.
        carry_df = _prefix_columns(self._carried(aggregates), "_carried")
        df = df.join(
            F.broadcast(carry_df),
            _null_safe_join_conditions(partition_cols, "_carried"),
            "left",
        ).withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_carried{name}"))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, _rows=df.drop(*carry_df.columns))

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carry-over into each partition of a split group from its other partitions."""
        # Safe to broadcast: there is one group key per partition.
        split_groups = F.broadcast(_prefix_columns(self._cut_groups, "_cut"))
        df = self._rows.join(
            split_groups, _null_safe_join_conditions(self._keys, "_cut"), "left_semi"
        )
        subtotals = df.groupBy(_RANGE_COL, *self._keys).agg(
            *[
                agg.over_range(agg.value, agg.along(_OFFSET_COL)).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        return subtotals.withColumns(
            {
                name: agg.over_window(F.col(name)).over(
                    _preceding_rows_window(self._keys, agg.along(_RANGE_COL))
                )
                for name, agg in aggregates.items()
            }
        )


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Ordered:
    """Sort each group of ``keys`` by ``order_by``; without keys, the whole table is one group.

    Ties are ordered arbitrarily, and large runs of ties are split by input partition ID. The sort
    is the only shuffle of the rows. They are then materialized to shared storage, so the range
    partitions stay the same for every later step, even if executors are lost.

    The rows are counted first, so larger inputs get more partitions rather than larger ones.
    """
    num_partitions = estimate_num_partitions(df)
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by], num_partitions)
    sorted_df = materialize_partitions(sorted_df, "ordered", _RANGE_COL, num_partitions)
    keys = list(keys) or [_WHOLE_COL]
    # A group that crosses a partition boundary is always the first group of the next partition.
    split_groups = sorted_df.where(F.col(_OFFSET_COL) == 0).select(*keys)
    return Ordered(sorted_df, keys, split_groups)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based global row number ordered by ``order_by``."""
    sorted_df = materialize(
        _range_partition_and_sort(df, order_by, estimate_num_partitions(df)), "ordered"
    )
    rows_before = F.coalesce(
        F.sum("count").over(_preceding_rows_window([_WHOLE_COL], F.col(_RANGE_COL))),
        F.lit(0),
    )
    partition_offsets = (
        sorted_df.groupBy(_WHOLE_COL, _RANGE_COL)
        .count()
        .select(_RANGE_COL, rows_before.alias(output_col))
    )
    joined_df = sorted_df.join(F.broadcast(partition_offsets), _RANGE_COL)
    return joined_df.select(
        *df.columns, (F.col(output_col) + F.col(_OFFSET_COL)).alias(output_col)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.lit(True).alias(_WHOLE_COL),
            F.spark_partition_id().alias(_RANGE_COL),
            F.monotonically_increasing_id().bitwiseAND(_OFFSET_MASK).alias(_OFFSET_COL),
        )
    )


def _preceding_rows_window(keys: Sequence[str], position: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[prefix + name for name in df.columns])


def _null_safe_join_conditions(keys: Sequence[str], prefix: str) -> list[Column]:
    return [F.col(key).eqNullSafe(F.col(prefix + key)) for key in keys]
