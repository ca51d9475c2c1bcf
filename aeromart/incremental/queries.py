"""Incremental maintenance jobs that run on a directory of raw tables.

When ``output`` points to the directory of a previous run, a job reuses the existing tables.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aeromart import schemas
from aeromart.incremental import erasure, fact, history, schedule_changes
from aeromart.plans.mart import Mart
from aeromart.storage.files import join_path
from aeromart.storage.scratch import resolve_output_folder
from aeromart.storage.warehouse import Warehouse


def fact_month_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Collection[date] = tuple(fact.month_starts(2024)),
) -> DataFrame:
    """Backfill the given departure months of the fact table and return totals for all months."""
    mart = Mart(spark, data_dir)
    table = fact.fact_table(
        spark, join_path(resolve_output_folder(spark, output, "backfill"), "fact")
    )
    table.create_if_missing(mart.sales())
    fact.reload_months(table, mart.flights(), mart.raw("bookings"), months)
    return fact.compute_monthly_totals(table.read(), months)


def customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the customer history table with every version and its validity period."""
    mart = Mart(spark, data_dir)
    versions = history.build_customer_history(
        mart.customers(), mart.raw("customer_updates")
    )
    return Warehouse.for_job(spark, output, "history").replace(
        "customer_history", versions
    )


def booking_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the customer's country as of booking time."""
    mart = Mart(spark, data_dir)
    return history.with_country_at_booking(
        mart.raw("bookings"), mart.customers(), mart.raw("customer_updates")
    )


def flight_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights added, cancelled, rerouted, retimed or repriced in each month."""
    mart = Mart(spark, data_dir)
    return schedule_changes.count_changes_by_month(
        mart.raw("flights"), mart.raw("flight_updates")
    )


def inactive_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date | datetime = erasure.DEFAULT_CUTOFF,
) -> DataFrame:
    """Erase the PII of inactive customers from the customer table and its change log."""
    mart = Mart(spark, data_dir)
    records = erasure.CustomerRecords(
        spark, resolve_output_folder(spark, output, "erasure")
    )
    records.customers.create_if_missing(mart.customers())
    records.updates.create_if_missing(mart.raw("customer_updates"))
    return records.erase_inactive(mart.raw("bookings"), cutoff)
