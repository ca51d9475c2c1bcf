"""Streaming aggregates that account for late bookings: hourly sales and shopping sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart import schemas
from aeromart.functions.clock import hour_start, month_start
from aeromart.operators.intervals import merge_nearby_intervals
from aeromart.plans.fact import (
    booking_with_flight,
    sales_aggregates,
    seats,
    sum_columns,
)
from aeromart.storage.partitioned import BufferedTable, by_month, by_year
from aeromart.streaming.feeds import StreamConfig

HOURLY_SALES_SCHEMA = schemas.record(
    hour_start=schemas.TIMESTAMP,
    flight_class=schemas.TEXT,
    bookings=schemas.INTEGER,
    seats=schemas.INTEGER,
    revenue=schemas.INTEGER,
)
SESSION_SCHEMA = schemas.record(
    customer_id=schemas.INTEGER,
    session_start=schemas.TIMESTAMP,
    session_end=schemas.TIMESTAMP,
    bookings=schemas.INTEGER,
    seats=schemas.INTEGER,
)
SESSION_GAP = timedelta(minutes=30)


def get_hourly_sales_table(spark: SparkSession, path: str) -> BufferedTable:
    """Return the hourly sales table at ``path``."""

    def merge_totals(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("hour_start", "flight_class")
        return grouped.agg(*sum_columns("bookings", "seats", "revenue"))

    return BufferedTable(
        spark,
        path,
        HOURLY_SALES_SCHEMA,
        by_year("booking_year", "hour_start"),
        merge_totals,
    )


def maintain_hourly_sales(
    bookings: DataFrame,
    flights: DataFrame,
    table: BufferedTable,
    stream_config: StreamConfig,
) -> StreamingQuery:
    """Start a query that maintains one row of sales totals per booking hour and flight class.

    ``flights`` is the static table of valid flights that each micro-batch is joined to.
    """
    booking_hour = hour_start(F.col("booking_timestamp")).alias("hour_start")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        sales = booking_with_flight(flights, batch_df)
        table.add(
            sales.groupBy(booking_hour, "flight_class").agg(*sales_aggregates()),
            batch_name,
        )

    return stream_config.start(bookings, process_batch)


class SessionTable:
    """Customer booking sessions, one row each. Inactivity longer than ``gap`` ends a session.

    Stored sessions are split at month boundaries, so a booking only affects its own month's
    partition, however late it arrives. The few fragments near a boundary are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        self._gap = gap
        partitioning = by_month("session_month", "session_start")
        self.pieces = BufferedTable(
            spark, path, SESSION_SCHEMA, partitioning, self._within_months
        )

    def add(self, bookings: DataFrame, batch_name: str) -> None:
        """Ingest a batch of bookings. A new booking may cause existing sessions to merge."""
        booking_time = F.col("booking_timestamp")
        new_sessions = bookings.dropna(
            subset=["customer_id", "booking_timestamp"]
        ).select(
            "customer_id", booking_time, booking_time, F.lit(1).cast("bigint"), seats()
        )
        self.pieces.add(new_sessions.toDF(*SESSION_SCHEMA.names), batch_name)

    def read(self) -> DataFrame:
        """Return the current sessions, merging fragments across month boundaries."""
        fragments = self.pieces.read()
        gap = F.lit(self._gap)
        padded_start = F.col("session_start") - gap
        padded_end = F.col("session_end") + gap
        within_month = month_start(padded_start) == month_start(padded_end)
        return fragments.where(within_month).unionByName(
            self._merged(fragments.where(~within_month))
        )

    def _within_months(self, fragments: DataFrame) -> DataFrame:
        with_month = fragments.withColumn("month", month_start(F.col("session_start")))
        return self._merged(with_month, "month").drop("month")

    def _merged(self, fragments: DataFrame, *keys: str) -> DataFrame:
        bounds = ("session_start", "session_end")
        return merge_nearby_intervals(
            fragments, ["customer_id", *keys], *bounds, self._gap, ["bookings", "seats"]
        )


def maintain_sessions(
    bookings: DataFrame, table: SessionTable, stream_config: StreamConfig
) -> StreamingQuery:
    """Start a query that incrementally updates the shopping sessions table."""
    return stream_config.start(bookings, table.add)
