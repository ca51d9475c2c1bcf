"""The airline's raw tables, stored as Parquet in one folder."""

from pyspark.sql import DataFrame, SparkSession

from aeromart import schemas
from aeromart.storage import files

RAW_SCHEMAS = {
    "flights": schemas.FLIGHT,
    "bookings": schemas.BOOKING,
    "airline_customers": schemas.CUSTOMER,
    "airports": schemas.RAW_AIRPORT,
    "countries": schemas.RAW_COUNTRY,
    "airport_export": schemas.EXPORT_LINE,
    "country_pages": schemas.STORED_PAGE,
    "booking_csv": schemas.FILE_LINE,
    "customer_csv": schemas.FILE_LINE,
    "flight_updates": schemas.FLIGHT_UPDATE,
    "customer_updates": schemas.CUSTOMER_UPDATE,
    "flight_capacity": schemas.FLIGHT_CAPACITY,
}

# Text tables that compress well but are expensive to parse.
_CPU_INTENSIVE_TABLES = {"country_pages", "booking_csv", "customer_csv"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema.

    A CPU-intensive table is repartitioned when it is too small for its scan to use all cores.
    Large tables are never shuffled here.
    """
    path = files.join_path(data_dir, f"{name}.parquet")
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if name in _CPU_INTENSIVE_TABLES and files.is_small_input(spark, path):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
