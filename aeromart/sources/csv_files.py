"""Readers for CSV files with a header row.

Only empty fields are read as null, since ``NA`` is Namibia's country code. Quotes inside a field
are escaped by doubling, and backslashes are literal. ``multiline`` allows line breaks inside quoted
fields, but is off by default because finding record boundaries requires an extra pass.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from aeromart import schemas
from aeromart.sources.multiline import read_records
from aeromart.storage.datasets import CSV_DIALECT

# Validate each file's header against the schema and fail on the first malformed record.
# Column pruning is disabled because it stops the parser from checking each record's field count.
STRICT_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with an explicit schema, failing the job on a header mismatch or malformed record.

    Validation applies regardless of downstream projections and filters. Large files are split
    across tasks, even with ``multiline``; see :func:`read_records` for details.
    """
    if multiline:
        return read_records(spark, path, schema, separator=separator, traced=False)
    return _read_with_schema(_build_reader(spark, separator, False), path, schema)


def read_small_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read small files like :func:`read_csv` with ``multiline``, in one pass and one task per file."""
    return _read_with_schema(_build_reader(spark, ",", True), path, schema)


def _read_with_schema(
    reader: DataFrameReader, path: str, schema: StructType
) -> DataFrame:
    df = reader.options(**STRICT_OPTIONS).schema(schema).csv(path)
    # The parser skips records that fail a pushed-down filter without reporting their parse errors.
    # This always-true, non-deterministic filter blocks predicate pushdown.
    return df.where(F.spark_partition_id() >= 0)


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    types: Mapping[str, DataType] | None = None,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV using the header for column names; a blank header becomes ``_c<position>``.

    Columns are strings unless ``infer_types`` is set, which requires an extra pass over the files.
    In either case, ``types`` overrides the type of specific columns, e.g. to preserve the leading
    zero of a phone number. With ``multiline``, each file is read by a single task.
    """
    inferred_schema = (
        _build_reader(spark, separator, multiline)
        .csv(path, inferSchema=infer_types)
        .schema
    )
    types = types or {}
    if unknown_columns := set(types) - set(inferred_schema.names):
        raise ValueError(f"{path} has no column {', '.join(sorted(unknown_columns))}")

    fields = []
    for position, field in enumerate(inferred_schema):
        is_tz_aware = isinstance(field.dataType, TimestampType)
        data_type = types.get(
            field.name, schemas.TIMESTAMP if is_tz_aware else field.dataType
        )
        fields.append(
            StructField("" if field.name == f"_c{position}" else field.name, data_type)
        )
    df = _read_with_schema(
        _build_reader(spark, separator, multiline), path, StructType(fields)
    )
    return df.toDF(*inferred_schema.names)


def _build_reader(
    spark: SparkSession, separator: str, multiline: bool
) -> DataFrameReader:
    return spark.read.options(**CSV_DIALECT, sep=separator, multiLine=multiline)
