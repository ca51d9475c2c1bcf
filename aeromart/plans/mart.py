"""Access to the raw tables in a folder and the base views that queries build on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aeromart.operators.sizing import repartition_for_aggregation
from aeromart.plans import cleaning
from aeromart.plans.fact import booking_with_flight, deduplicate_bookings
from aeromart.plans.wide import booking_wide
from aeromart.sources.tables import read_table


@dataclass(frozen=True)
class Mart:
    """Lazy views over the raw Parquet tables in ``data_dir``; nothing is read until it is used."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without cleaning it."""
        return read_table(self.spark, self.data_dir, name)

    def flights(self) -> DataFrame:
        """Return the valid flights."""
        return cleaning.clean_flights(self.raw("flights"))

    def airports(self) -> DataFrame:
        """Return the airport dimension."""
        return cleaning.clean_airports(self.raw("airports"))

    def countries(self) -> DataFrame:
        """Return the country dimension."""
        return cleaning.clean_countries(self.raw("countries"))

    def customers(self) -> DataFrame:
        """Return the customer dimension."""
        return self.raw("airline_customers")

    def sales(self) -> DataFrame:
        """Return the fact table, including duplicate bookings."""
        return booking_with_flight(self.flights(), self.raw("bookings"))

    def distinct_sales(self) -> DataFrame:
        """Return the deduplicated fact table. This is the only view that triggers an eager count."""
        bookings = deduplicate_bookings(
            repartition_for_aggregation(self.raw("bookings"), ["booking_id"])
        )
        return booking_with_flight(self.flights(), bookings)

    def wide(self) -> DataFrame:
        """Return the denormalized 25-column report."""
        return booking_wide(
            self.sales(), self.airports(), self.countries(), self.customers()
        )
