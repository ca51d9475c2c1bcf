"""Direct refresh: load a delivery into the four warehouse tables without staging."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from aeromart import schemas
from aeromart.plans.delivery import INPUT_NAMES, Delivery
from aeromart.plans.fact import booking_with_flight
from aeromart.plans.steps import run_together
from aeromart.plans.wide import booking_wide
from aeromart.sources.multiline import read_records
from aeromart.storage.warehouse import Warehouse

FACT_TABLE = "booking_with_flight"
TABLES = ("airport", "country", "customer", FACT_TABLE)


def load_table(
    delivery: Delivery,
    warehouse: Warehouse,
    table: str,
    file_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite one of the four tables from the delivered files and return the stored table.

    A header mismatch or malformed line fails the load and leaves the table unchanged.
    ``file_format`` and ``options`` are passed to :meth:`Warehouse.replace`.
    """
    if table not in TABLES:
        raise ValueError(
            f"{table} is none of the warehouse's tables: {', '.join(TABLES)}"
        )
    if table == FACT_TABLE:
        df = booking_with_flight(delivery.clean("flight"), delivery.clean("booking"))
    else:
        df = delivery.clean(table)
    return warehouse.replace(table, df, file_format=file_format, options=options)


def load_customers_with_lineage(
    path: str, warehouse: Warehouse, pieces: int | None = None
) -> DataFrame:
    """Overwrite customers from one file, keeping each record's ``first_line`` and ``last_line``.

    The file is read in ``pieces`` parallel splits, even if quoted values contain line breaks.
    Any malformed record fails the load with its line number and leaves the table unchanged.
    """
    records = read_records(warehouse.spark, path, schemas.CUSTOMER, pieces=pieces)
    return warehouse.replace("customer", records.drop("file_path"))


def refresh_direct(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Overwrite all four tables and return the report built from them.

    No load starts unless all five inputs exist. The loads are independent: if one fails, the
    others still finish and the error is raised. Rerun the refresh to recover.
    """
    delivery.require(*INPUT_NAMES)
    load_steps = {
        table: partial(load_table, delivery, warehouse, table) for table in TABLES
    }
    run_together(warehouse.spark, load_steps)
    return build_warehouse_report(warehouse)


def build_warehouse_report(warehouse: Warehouse) -> DataFrame:
    """Build the 25-column report from the warehouse tables."""
    return booking_wide(
        warehouse.table(FACT_TABLE),
        warehouse.table("airport"),
        warehouse.table("country"),
        warehouse.table("customer"),
    )
