"""Streaming ingestion: deduplicate bookings and keep the latest version of each customer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aeromart.incremental.bookings import BookingTable
from aeromart.incremental.current import CurrentTable
from aeromart.streaming.feeds import StreamConfig


def ingest_bookings(
    bookings: DataFrame, table: BookingTable, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate and store incoming bookings, however far apart the duplicates arrive.

    Each batch inserts only IDs that are not already in the table, so replays are idempotent.
    """
    return config.start(bookings, lambda batch_df, _: table.add_rows(batch_df))


def apply_updates(
    updates: DataFrame, table: CurrentTable, config: StreamConfig
) -> StreamingQuery:
    """Apply a change stream to a customer or flight table, tolerating late or duplicate updates."""
    return config.start(updates, table.defer)
