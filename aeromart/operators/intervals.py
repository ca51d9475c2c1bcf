"""Count and merge time intervals without self-joins."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import (
    MICROSECOND,
    truncate_to_day,
    elapsed_units,
    timestamp_ntz_literal,
)
from aeromart.operators.ordered import sort_within_groups, total


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlap_count``: how many other intervals with the same keys overlap each one.

    Intervals are half-open, [start, end), and rows must be distinct. An interval overlaps those
    that start before it ends, minus those that have ended by the time it starts, so a sweep line
    with two running counts is enough.
    """
    id_cols = [name for name in intervals.columns if name not in (start_col, end_col)]
    boundaries = F.array(
        _boundary_event(F.col(start_col), 1), _boundary_event(F.col(end_col), -1)
    )
    events = intervals.select(*id_cols, F.inline(boundaries))

    is_start = F.col("step") > 0
    running_counts = sort_within_groups(events, keys, ["instant", "step"]).with_running(
        begun=total(is_start.cast("int")), ended=total((~is_start).cast("int"))
    )
    contribution = F.when(is_start, -F.col("ended")).otherwise(F.col("begun") - 1)
    return running_counts.rows.groupBy(*id_cols).agg(
        F.sum(contribution).alias("overlap_count")
    )


def daily_peak_concurrency(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the ``peak`` number of concurrent intervals for each ``day`` an interval overlaps.

    ``peak_at`` is the first timestamp of the day at which the peak is reached. Intervals are
    half-open, [start, end).
    """
    first_day = F.col(start_col).cast("date")
    days_crossed = F.date_diff(
        (F.col(end_col) - F.lit(MICROSECOND)).cast("date"), first_day
    )
    # Zero-step events make the sweep sample the count at each midnight inside an interval.
    midnight_events = F.transform(
        F.sequence(F.lit(1), days_crossed),
        lambda n: _boundary_event(truncate_to_day(F.date_add(first_day, n)), 0),
    )
    events = F.array(
        _boundary_event(F.col(start_col), 1), _boundary_event(F.col(end_col), -1)
    )
    events = F.when(days_crossed > 0, F.concat(events, midnight_events)).otherwise(
        events
    )
    deltas = (
        intervals.select(F.inline(events))
        .groupBy("instant")
        .agg(F.sum("step").alias("step"))
    )

    running_counts = (
        sort_within_groups(deltas, [], ["instant"])
        .with_running(before=total(F.col("step")))
        .rows
    )
    peak_sort_key = F.struct((-F.col("open")).alias("negated"), "instant")
    return (
        running_counts.withColumn("open", F.col("before") + F.col("step"))
        .where(F.col("open") > 0)
        .groupBy(F.col("instant").cast("date").alias("day"))
        .agg(
            F.max("open").alias("peak"),
            F.min(peak_sort_key)["instant"].alias("peak_at"),
        )
    )


def merge_nearby_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing ``sum_cols``.

    Intervals that start in the same time bucket of length ``max_gap`` always merge, so they are
    pre-aggregated. The window then processes at most one row per key and bucket, however skewed
    the key is.
    """
    merge_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[F.sum(c).alias(c) for c in sum_cols],
    ]
    bucket = elapsed_units(timestamp_ntz_literal(date.min), F.col(start_col), max_gap)
    buckets = intervals.groupBy(*keys, bucket.alias("_slot")).agg(*merge_aggs)

    window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col(start_col) - prev_max_end <= F.lit(max_gap), 0
    ).otherwise(1)
    sessions = buckets.withColumn("_opens", is_new_session).withColumn(
        "_run", F.sum("_opens").over(window)
    )
    return sessions.groupBy(*keys, "_run").agg(*merge_aggs).drop("_run")


def _boundary_event(timestamp: Column, delta: int) -> Column:
    return F.struct(timestamp.alias("instant"), F.lit(delta).alias("step"))
