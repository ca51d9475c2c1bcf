"""Ingestion of customer CSV files with six optionally quoted fields per line."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.parsing import field_value, parse_integer, split_fields
from aeromart.ingest.quarantine import OK, with_status, store_and_quarantine
from aeromart.storage.files import join_path
from aeromart.storage.scratch import materialize
from aeromart.storage.warehouse import Warehouse

# Separate from the warehouse's customer table, because a delivery holds only a subset of customers.
DEFAULT_TABLE = "delivered_customer"

_COLUMNS = schemas.CUSTOMER.names
_HEADER = ",".join(_COLUMNS)


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse lines against the customer schema, skipping empty lines and valid headers.

    Type checks cannot detect swapped string columns, so a file with an unexpected header could
    silently load names as emails. Every line of such a file gets the ``status`` ``bad_header``.
    In other files, a line is ``malformed`` if it does not have exactly six fields or has a
    non-integer ID, and ``ok`` otherwise.
    """
    is_header = (F.col("line_no") == 1) & (F.col("line") == _HEADER)
    valid_files = (
        lines.where(is_header)
        .select("file_name", F.lit(True).alias("trusted"))
        .distinct()
    )
    data_lines = lines.where(~is_header & (F.col("line") != ""))
    data_lines = data_lines.join(
        materialize(valid_files, "trusted_files"), "file_name", "left"
    )

    split_df = data_lines.withColumn(
        "fields", split_fields(F.col("line"), len(_COLUMNS))
    ).withColumns(
        {name: field_value(F.get("fields", i)) for i, name in enumerate(_COLUMNS)}
    )
    typed_df = split_df.withColumn("typed_id", parse_integer(F.col("customer_id")))
    has_invalid_id = F.col("customer_id").isNotNull() & F.col("typed_id").isNull()
    status = (
        F.when(F.col("trusted").isNull(), "bad_header")
        .when(F.col("fields").isNull() | has_invalid_id, "malformed")
        .otherwise(OK)
    )
    values = {name: F.col(name) for name in _COLUMNS} | {
        "customer_id": F.col("typed_id")
    }
    return with_status(typed_df, status, values)


def ingest_customer_lines(
    lines: DataFrame, warehouse: Warehouse, output_dir: str, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Replace ``table`` with the good rows, and ``quarantine/customer_lines`` in ``folder``."""
    quarantine_path = join_path(output_dir, "quarantine", "customer_lines")
    parsed_df = parse_customer_lines(lines)
    return store_and_quarantine(
        parsed_df, partial(warehouse.replace, table), quarantine_path
    )
