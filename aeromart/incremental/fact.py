"""Incremental maintenance of the fact table, partitioned by departure month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.clock import (
    timestamp_ntz_literal,
    month_start,
    next_month_start,
)
from aeromart.incremental.current import without_deleted
from aeromart.operators.joins import with_keys_in
from aeromart.plans.cleaning import clean_flights
from aeromart.plans.fact import (
    booking_with_flight,
    deduplicate_bookings,
    revenue,
    seats,
)
from aeromart.storage.files import join_path
from aeromart.storage.partitioned import Change, PartitionedTable, by_id_block, by_month
from aeromart.storage.scratch import Workspace, materialize

_DEPARTURE_SCHEMA = schemas.record(
    flight_id=schemas.INTEGER, departing_timestamp=schemas.TIMESTAMP
)


def fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the partitioned fact table at ``path``."""
    partitioning = by_month("departure_month", "departing_timestamp")
    return PartitionedTable(spark, path, schemas.FACT, partitioning)


def month_starts(year: int) -> list[date]:
    """Return the first day of each month in ``year``."""
    return [date(year, month, 1) for month in range(1, 13)]


def reload_months(
    table: PartitionedTable,
    flights: DataFrame,
    bookings: DataFrame,
    months: Collection[date],
) -> None:
    """Overwrite the partitions for ``months`` using valid ``flights`` and ``bookings``.

    Other partitions are not modified. A month that no longer has any sales is cleared.
    """
    if not months:
        return
    months = sorted(month.replace(day=1) for month in months)
    end = timestamp_ntz_literal(next_month_start(months[-1]))
    departure = F.col("departing_timestamp")
    # A sale always precedes its departure, so both scans can filter out rows after the last month.
    flights = flights.where(
        (departure >= timestamp_ntz_literal(months[0])) & (departure < end)
    )
    sales = booking_with_flight(
        flights, bookings.where(F.col("booking_timestamp") < end)
    )
    table.overwrite(sales, [month.isoformat() for month in months])


def compute_monthly_totals(
    fact: DataFrame, reloaded_months: Collection[date]
) -> DataFrame:
    """Aggregate row count, seats and revenue by month, flagging those in ``reloaded_months``."""
    month = month_start(F.col("departing_timestamp")).alias("departure_month")
    is_reloaded = F.col("departure_month").isin(
        [day.replace(day=1) for day in reloaded_months]
    )
    return fact.groupBy(month).agg(
        is_reloaded.alias("reloaded"),
        F.count("*").alias("row_count"),
        F.sum(seats()).alias("seats"),
        F.sum(revenue()).alias("revenue"),
    )


def merge_flight_changes(
    table: PartitionedTable, changed_flights: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Merge flight changes into the fact table and return one row per changed booking.

    ``changed_flights`` holds the latest version of each changed flight, including deleted ones.
    A change can turn a previously excluded booking into a sale, so sales are recomputed from
    ``bookings`` rather than from the stored rows. Only partitions with sales for these flights
    are read, and unchanged partitions are not rewritten.
    """
    departure_index = _load_departure_index(table)
    with Workspace(table.spark) as workspace:
        changed_flights = workspace.store(changed_flights, "changed_flights")

        def filter_to_changed(df: DataFrame) -> DataFrame:
            return df.join(changed_flights, "flight_id", "left_semi")

        months = table.partitions_of(
            filter_to_changed(
                departure_index.read(departure_index.partitions_of(changed_flights))
            )
        )
        old_sales = workspace.store(filter_to_changed(table.read(months)), "old_sales")
        new_sales = booking_with_flight(
            clean_flights(without_deleted(changed_flights)), bookings
        )
        new_sales = workspace.store(new_sales, "new_sales")
        diff = materialize(_diff_bookings(old_sales, new_sales), "fact_changes")

        upserts, deletes = (
            with_keys_in(sales, diff, ["flight_id"]) for sales in (new_sales, old_sales)
        )
        table.update(["flight_id"], Change(upserts, deletes))
        index_change = Change(
            *[
                sales.select(*_DEPARTURE_SCHEMA.names).distinct()
                for sales in (upserts, deletes)
            ]
        )
        departure_index.update(
            ["flight_id"], index_change, change_id=str(table.version())
        )
    return diff


def _load_departure_index(table: PartitionedTable) -> PartitionedTable:
    """Load the index of departure times by flight, rebuilding it if out of sync with ``table``."""
    path = join_path(table.path, "departures")
    version = str(table.version())
    index = PartitionedTable(
        table.spark, path, _DEPARTURE_SCHEMA, by_id_block("flight_id")
    )
    if index.last_change() != version:
        index.create(
            table.read().select(*_DEPARTURE_SCHEMA.names).distinct(), change_id=version
        )
    return index


def _diff_bookings(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    def select_flight_struct(sales: DataFrame, alias: str) -> DataFrame:
        return deduplicate_bookings(sales).select(
            "booking_id", F.struct(*schemas.FLIGHT.names).alias(alias)
        )

    before, after = F.col("old"), F.col("new")
    change_type = F.when(before.isNull(), "insert").when(after.isNull(), "delete")
    return (
        select_flight_struct(old_sales, "old")
        .join(select_flight_struct(new_sales, "new"), "booking_id", "full")
        .where(~before.eqNullSafe(after))
        .select(
            "booking_id",
            F.coalesce(after, before)["flight_id"].alias("flight_id"),
            change_type.otherwise("update").alias("change_type"),
            before["price_baht"].alias("old_price_baht"),
            after["price_baht"].alias("new_price_baht"),
            before["departing_timestamp"].alias("old_departing_timestamp"),
            after["departing_timestamp"].alias("new_departing_timestamp"),
        )
    )
