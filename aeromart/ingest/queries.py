"""Ingestion jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.ingest import customer_files
from aeromart.sources.tables import read_table
from aeromart.storage.scratch import resolve_output_folder
from aeromart.storage.warehouse import Warehouse


def customer_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load customer CSV files, quarantining malformed lines and files with invalid headers."""
    lines = read_table(spark, data_dir, "customer_csv")
    output_dir = resolve_output_folder(spark, output, "ingest")
    warehouse = Warehouse.for_job(spark, output_dir, "ingest")
    return customer_files.ingest_customer_lines(lines, warehouse, output_dir)
