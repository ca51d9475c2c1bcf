"""Helpers for reading file streams and starting the queries that consume them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from aeromart.sources.csv_files import STRICT_OPTIONS
from aeromart.storage.datasets import CSV_DIALECT
from aeromart.storage.files import make_deterministic_name


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files arriving in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.options(**CSV_DIALECT, **STRICT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(folder))


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a streaming query.

    A query restarted with the same ``checkpoint`` resumes where it stopped. ``every`` is a trigger
    interval such as ``"1 minute"``; without one, the query processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for the stream, configured with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def start(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a unique name that is stable on replay."""
        prefix = make_deterministic_name("batch", self.checkpoint)
        writer = self.writer(stream).foreachBatch(
            lambda df, batch_id: handler(df, f"{prefix}_{batch_id}")
        )
        return writer.start()
