"""A Parquet table that is written one segment at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeromart import schemas
from aeromart.operators.columns import empty_dataframe
from aeromart.storage import files
from aeromart.storage.datasets import write_parquet


class SegmentedTable:
    """A table with one ``segment=<name>`` partition per micro-batch.

    A plain append is not idempotent: the next job to commit in a folder also publishes the output
    of a crashed job's completed tasks. Each segment is written by one job and overwritten in full.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the rows of all segments."""
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        read_schema = schemas.record(self.schema, segment=schemas.TEXT)
        return self.spark.read.schema(read_schema).parquet(self.path).drop("segment")

    def write(self, segment: str, df: DataFrame) -> DataFrame:
        """Create or overwrite one segment and read it back."""
        segment_path = files.join_path(self.path, f"segment={segment}")
        return write_parquet(df.select(*self.schema.names), segment_path)
