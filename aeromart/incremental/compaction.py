"""Compaction of the small files that appends create in a booking table. Row data is unchanged."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.operators.ordered import sort_within_groups, total
from aeromart.plans.fact import seats
from aeromart.storage.partitioned import by_month
from aeromart.storage.plain import ParquetTable
from aeromart.storage.scratch import materialize

ROWS_PER_FILE = 1_000_000

_PARTITION_COLUMN = "booking_month"


def monthly_bookings_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table at ``path``, partitioned by booking month; null dates share a partition."""
    return ParquetTable(
        spark, path, schemas.BOOKING, by_month(_PARTITION_COLUMN, "booking_timestamp")
    )


def compact(table: ParquetTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite partitions that have a file over ``rows_per_file``, or multiple under half of it.

    Returns per-month totals read back from storage, with ``files_before`` and ``files_after``. A
    rewritten partition has full files plus one for any remainder, so a rerun is a no-op. Any
    interrupted run is completed first.
    """
    if rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    row_count = F.col("count")
    needs_compaction = (F.max(row_count) > rows_per_file) | (
        F.count_if(2 * row_count < rows_per_file) > 1
    )
    stats_before = _file_row_counts(table).agg(
        F.count("*").alias("files_before"), needs_compaction.alias("untidy")
    )
    stats_before = materialize(stats_before, "files")

    if months := [
        month
        for (month,) in stats_before.where("untidy").select(_PARTITION_COLUMN).collect()
    ]:
        # Row numbers split each partition into exact-size files that can be written in parallel.
        df = table.read().where(F.col(_PARTITION_COLUMN).isin(months))
        ordered = sort_within_groups(df, [_PARTITION_COLUMN], ["booking_id"])
        numbered = ordered.with_running(number=total(F.lit(1))).rows
        df = numbered.withColumn("file", F.floor(F.col("number") / rows_per_file))
        table.replace(df, together=["file"], rows_per_file=rows_per_file)

    totals = (
        table.read()
        .groupBy(_PARTITION_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("booking_id").alias("bookings"),
            F.sum(seats()).alias("seats"),
        )
    )
    stats_after = _file_row_counts(table).agg(F.count("*").alias("files_after"))
    report = totals.join(stats_before.drop("untidy"), _PARTITION_COLUMN).join(
        stats_after, _PARTITION_COLUMN
    )
    return report.withColumn(
        _PARTITION_COLUMN, F.col(_PARTITION_COLUMN).try_cast("date")
    )


def _file_row_counts(table: ParquetTable) -> GroupedData:
    """Return the row ``count`` of each data file, grouped by month."""
    df = table.read().select(_PARTITION_COLUMN, F.input_file_name().alias("file"))
    return df.groupBy(_PARTITION_COLUMN, "file").count().groupBy(_PARTITION_COLUMN)
