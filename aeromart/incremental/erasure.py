"""PII erasure for long-inactive customers.

IDs and countries are retained and no rows are deleted, so report totals are unaffected.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.clock import timestamp_ntz_literal
from aeromart.storage.files import join_path
from aeromart.storage.partitioned import by_id_block
from aeromart.storage.plain import ParquetTable
from aeromart.storage.scratch import materialize

DEFAULT_CUTOFF = datetime(2020, 1, 1)
PII_COLUMNS = ("first_name", "last_name", "email", "phone")


class CustomerRecords:
    """The customer table and its change log, stored under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        partitioning = by_id_block("customer_id")
        self.customers = ParquetTable(
            spark, join_path(base_path, "customers"), schemas.CUSTOMER, partitioning
        )
        self.updates = ParquetTable(
            spark,
            join_path(base_path, "updates"),
            schemas.CUSTOMER_UPDATE,
            partitioning,
        )

    def erase_inactive(
        self, bookings: DataFrame, cutoff: date | datetime = DEFAULT_CUTOFF
    ) -> DataFrame:
        """Null out ``PII_COLUMNS`` for customers with no booking or update since ``cutoff``.

        Only partitions that still contain PII to erase are rewritten. The rewrite is in place, so
        no file retains the values and a rerun is a no-op. Returns the union of both stored tables,
        with each row's ``source`` and ``erased`` flag.
        """
        cutoff_ts = timestamp_ntz_literal(cutoff)
        booked_ids = bookings.where(F.col("booking_timestamp") >= cutoff_ts).select(
            "customer_id"
        )
        updated_ids = (
            self.updates.read()
            .where(F.col("updated_at") >= cutoff_ts)
            .select("customer_id")
        )
        active_customers = (
            booked_ids.union(updated_ids).distinct().withColumn("erased", F.lit(False))
        )
        active_customers = materialize(active_customers, "active")

        def read_with_erased_flag(table: ParquetTable) -> DataFrame:
            return (
                table.read()
                .join(active_customers, "customer_id", "left")
                .fillna({"erased": True})
            )

        redacted_columns = {
            name: F.when(~F.col("erased"), F.col(name)) for name in PII_COLUMNS
        }
        for table in (self.customers, self.updates):
            rows_to_erase = read_with_erased_flag(table).where(
                F.col("erased") & F.coalesce(*PII_COLUMNS).isNotNull()
            )
            if partitions := [
                value
                for (value,) in rows_to_erase.select(table.partition)
                .distinct()
                .collect()
            ]:
                partition_rows = read_with_erased_flag(table).where(
                    F.col(table.partition).isin(partitions)
                )
                table.replace(partition_rows.withColumns(redacted_columns))

        customers = read_with_erased_flag(self.customers).withColumn(
            "source", F.lit("customer")
        )
        updates = read_with_erased_flag(self.updates).withColumn(
            "source", F.lit("update")
        )
        combined = updates.unionByName(customers, allowMissingColumns=True)
        return combined.select("source", *schemas.CUSTOMER_UPDATE.names, "erased")
