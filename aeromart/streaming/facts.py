"""Streaming updates of the fact table and the report from incoming bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart import schemas
from aeromart.plans.cleaning import clean_flights
from aeromart.plans.fact import booking_with_flight
from aeromart.plans.mart import Mart
from aeromart.plans.wide import booking_wide
from aeromart.storage.files import join_path
from aeromart.storage.partitioned import Change, PartitionedTable, by_id_block
from aeromart.storage.segmented import SegmentedTable
from aeromart.streaming.feeds import StreamConfig


def maintain_report(
    bookings: DataFrame, mart: Mart, path: str, config: StreamConfig
) -> StreamingQuery:
    """Append the report rows of each incoming booking to the Parquet table at ``path``.

    Flights and dimensions come from ``mart``. The query reuses the batch report's plan and is
    stateless; the file sink's commit log provides exactly-once output.
    """
    sales = booking_with_flight(mart.flights(), bookings)
    report = booking_wide(sales, mart.airports(), mart.countries(), mart.customers())
    return config.writer(report).format("parquet").start(str(path))


class StreamingFactTable:
    """The fact table in ``folder``, built by joining a flight stream and a booking stream.

    A booking may arrive arbitrarily long before its flight, so a stream-stream join would retain
    every booking forever. Each flight arrives only once, however, so only unmatched bookings need
    to be buffered, and only until their flight arrives. Flights and pending bookings are
    partitioned by flight ID range, and a batch reads only the partitions it touches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        partitioning = by_id_block("flight_id")
        self._flights = PartitionedTable(
            spark, join_path(folder, "flights"), schemas.FLIGHT, partitioning
        )
        self._waiting = PartitionedTable(
            spark, join_path(folder, "waiting"), schemas.BOOKING, partitioning
        )
        self._sales = SegmentedTable(spark, join_path(folder, "sales"), schemas.FACT)

    def waiting(self) -> DataFrame:
        """Return the pending bookings, whose flight has not arrived yet."""
        return self._waiting.read()

    def read(self) -> DataFrame:
        """Return the fact rows written so far."""
        return self._sales.read()

    def start(
        self, flights: DataFrame, bookings: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that consumes the raw flight and booking streams."""
        combined = flights.withColumn("is_flight", F.lit(True)).unionByName(
            bookings.withColumn("is_flight", F.lit(False)), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            self.add(
                batch_df.where("is_flight"), batch_df.where("not is_flight"), batch_name
            )

        return config.start(combined, process_batch)

    def add(self, flights: DataFrame, bookings: DataFrame, batch_name: str) -> None:
        """Process one micro-batch of raw flights and bookings idempotently.

        The pending bookings are committed last. A replay before that commit rewrites the same
        data; a replay after it is skipped.
        """
        if self._waiting.last_change() == batch_name:
            return
        self._flights.create_if_missing()
        self._waiting.create_if_missing()
        # Store invalid flights too, so that their bookings do not stay pending.
        self._flights.update(["flight_id"], Change(put=flights), batch_name)

        bookings = bookings.dropna(subset=["flight_id", "booking_timestamp"])
        flight_ids = flights.select("flight_id").union(bookings.select("flight_id"))
        if partitions := self._flights.partitions_of(flight_ids):
            known_flights = self._flights.read(partitions)
            pending = self._waiting.read(partitions).union(
                bookings.select(*schemas.BOOKING.names)
            )
            self._sales.write(
                batch_name, booking_with_flight(clean_flights(known_flights), pending)
            )
            self._waiting.overwrite(
                pending.join(known_flights, "flight_id", "left_anti"),
                partitions,
                batch_name,
            )
