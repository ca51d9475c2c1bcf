"""Input preparation jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.inputs import country_pages, synthetic
from aeromart.inputs.prepare import prepare_delivery, write_input
from aeromart.inputs.synthetic import BOOKED_ID_RANGE, DEFAULT_SEED
from aeromart.plans.delivery import input_path
from aeromart.sources.tables import read_table
from aeromart.storage.files import join_path
from aeromart.storage.scratch import resolve_output_folder
from aeromart.storage.warehouse import Warehouse


def prepare_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five CSV inputs of a refresh and return their row and column counts."""
    lines = read_table(spark, data_dir, "airport_export")
    pages = read_table(spark, data_dir, "country_pages")
    return prepare_delivery(
        lines, pages, resolve_output_folder(spark, output, "delivery")
    )


def country_page_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the first table of each stored country page and write its rows as CSV."""
    countries = country_pages.extract_countries(
        read_table(spark, data_dir, "country_pages")
    )
    path = join_path(resolve_output_folder(spark, output, "pages"), "country_rows.csv")
    return country_pages.write_country_file(countries, path)


def country_table_from_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the country table with each country's latest code from the stored pages."""
    countries = country_pages.get_latest_country_codes(
        read_table(spark, data_dir, "country_pages")
    )
    return Warehouse.for_job(spark, output, "countries").replace("country", countries)


def generate_flights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic flights as CSV. ``size`` defaults to the source table's row count."""
    size = read_table(spark, data_dir, "flights").count() if size is None else size
    flights = synthetic.generate_flights(
        read_table(spark, data_dir, "airports"), size, seed
    )
    return write_input(
        flights, resolve_output_folder(spark, output, "delivery"), "flight"
    )


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic customers as CSV. ``size`` defaults to the source table's row count."""
    size = (
        read_table(spark, data_dir, "airline_customers").count()
        if size is None
        else size
    )
    customers = synthetic.generate_customers(
        read_table(spark, data_dir, "countries"), size, seed
    )
    return write_input(
        customers, resolve_output_folder(spark, output, "delivery"), "customer"
    )


def generate_bookings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
    flight_ids: tuple[int, int] = BOOKED_ID_RANGE,
    customer_ids: tuple[int, int] = BOOKED_ID_RANGE,
) -> DataFrame:
    """Write synthetic bookings as CSV. ``size`` defaults to the source table's row count."""
    size = read_table(spark, data_dir, "bookings").count() if size is None else size
    bookings = synthetic.generate_bookings(spark, size, seed, flight_ids, customer_ids)
    return write_input(
        bookings, resolve_output_folder(spark, output, "delivery"), "booking"
    )
