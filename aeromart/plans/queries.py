"""Entry points that run the core pipeline on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.plans import star
from aeromart.plans.mart import Mart
from aeromart.storage.files import join_path
from aeromart.storage.scratch import materialize, resolve_output_folder
from aeromart.storage.warehouse import Warehouse

# Write options per format: compact Parquet for Spark, and CSV for spreadsheets.
STORAGE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "compression": "gzip",
        "header": "true",
        "sep": ";",
        "escape": '"',
        "multiLine": "true",
    },
}


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport dimension: airports that have a country, with numeric place IDs."""
    return Mart(spark, data_dir).airports()


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension: each country's name and two-character code."""
    return Mart(spark, data_dir).countries()


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with two different airports and a fare within the band for their class."""
    return Mart(spark, data_dir).flights()


def booking_with_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: bookings on valid flights made before departure."""
    return Mart(spark, data_dir).sales()


def booking_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25-column report of sales with customer, airport and country details."""
    return Mart(spark, data_dir).wide()


def star_schema_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a star schema with stable surrogate keys and return sales joined to their dimensions."""
    mart = Mart(spark, data_dir)
    warehouse = Warehouse.for_job(spark, output, "star")
    star.load_star_schema(
        warehouse, mart.sales(), mart.airports(), mart.countries(), mart.customers()
    )
    return star.build_star_report(warehouse)


def table_load_with_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write customers as zstd Parquet, then as gzipped CSV, reading each back by table name only."""
    warehouse = Warehouse.for_job(spark, output, "options")
    customers = Mart(spark, data_dir).customers()
    codec = F.regexp_extract(F.input_file_name(), r"\.(\w+)(\.parquet)?$", 1)
    snapshots = []
    for file_format, options in STORAGE_OPTIONS.items():
        warehouse.replace(
            "customer", customers, file_format=file_format, options=options
        )
        stored_df = warehouse.table("customer").select(
            F.lit(file_format).alias("stored_as"),
            F.regexp_replace(codec, "^gz$", "gzip").alias("compression"),
            "*",
        )
        snapshots.append(materialize(stored_df, "reading"))
    return snapshots[0].union(snapshots[1])
