"""Parallel reader for arbitrarily large CSV files whose quoted values contain line breaks.

A reader that starts mid-file cannot distinguish a record from a quoted line that looks like one.
Quotes come in pairs, however, so a line starts inside a value if and only if an odd number of the
preceding lines have an odd quote count. Each file split counts such lines independently, and a
prefix sum over the earlier splits gives its offset. Only lines of multiline records are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aeromart import schemas
from aeromart.functions.parsing import field_value, split_fields
from aeromart.operators.columns import with_columns_no_pushdown
from aeromart.storage import files
from aeromart.storage.scratch import Workspace, settings

MAX_RECORD_BYTES = 64 * 1024 * 1024

_LINEAGE_COLUMNS = ["file_path", "first_line", "last_line"]
_MAX_PREVIEW_CHARS = 200


class MalformedFileError(ValueError):
    """The record starting on ``line`` of the file at ``path`` is invalid; ``fault`` says why."""

    def __init__(self, path: str, line: int, fault: str):
        super().__init__(f"{path}, line {line}: {fault}")
        self.path = path
        self.line = line
        self.fault = fault


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    separator: str = ",",
    pieces: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
    traced: bool = True,
) -> DataFrame:
    """Read and validate the CSV records at ``path``.

    If ``traced``, add the lineage columns ``file_path``, ``first_line`` and ``last_line``.

    Lines end at line feeds, and the header is line 1. A record's trailing carriage return is
    dropped and empty lines are skipped; both are preserved inside quotes. A field that contains a
    quote must be quoted. The input is read in about ``pieces`` splits, or with Spark's default
    splitting; a compressed file is a single split. Splitting affects neither rows nor errors.

    Validation is eager. :class:`MalformedFileError` reports the first incorrect header, unclosed
    quote, record that does not match ``schema``, or multiline record longer than
    ``max_record_bytes``, which two stray quotes can produce.
    """
    with Workspace(spark) as workspace:
        with settings(spark, _file_split_conf(spark, path, pieces)):
            lines = workspace.store(_read_lines_with_counts(spark, path), "lines")
        records = _assemble_records(
            _add_line_numbers(lines, workspace), max_record_bytes
        )
        parsed = workspace.store(_parse_records(records, schema, separator), "records")
        errors = parsed.where(F.col("_fault").isNotNull())
        if first_error := errors.agg(
            F.min(F.struct("file_path", "first_line", "_fault"))
        ).first()[0]:
            raise MalformedFileError(*first_error)
        data_rows = workspace.keep(parsed).where(F.col("first_line") > 1)
    value_columns = [F.col(f"_{i}").alias(name) for i, name in enumerate(schema.names)]
    return data_rows.select(*value_columns, *(_LINEAGE_COLUMNS if traced else []))


def _file_split_conf(
    spark: SparkSession, path: str, pieces: int | None
) -> dict[str, str]:
    if pieces is None:
        return {}
    if pieces < 1:
        raise ValueError("a file is read in at least one piece")
    split_bytes = max(math.ceil(files.size(spark, path) / pieces), 1)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.minPartitionNum": "1",
    }


def _read_lines_with_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its quote parity (``odd``) and per-task counts of preceding lines."""

    def exclusive_prefix_sum(flag_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in flag_batches:
            running_totals = np.cumsum(np.append(total, batch.to_numpy()))
            total = running_totals[-1]
            yield pa.array(running_totals[:-1], pa.int64())

    unquoted = F.replace("value", F.lit('"'))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.col("value").alias("text"),
        ((F.octet_length("value") - F.octet_length(unquoted)) % 2).alias("odd"),
        F.monotonically_increasing_id().alias("before"),
    )
    return lines.withColumn(
        "odd_before", F.arrow_udf(exclusive_prefix_sum, "long")("odd")
    )


def _add_line_numbers(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Add line numbers and rebase ``odd_before`` to count from the start of the file."""
    splits = lines.groupBy("file_path", "piece").agg(
        F.count("*").alias("lines"),
        F.sum("odd").alias("odd_lines"),
        F.min("before").alias("before"),
        F.min("odd_before").alias("odd_before"),
    )

    def compute_offset(count_col: str, start_col: str) -> Column:
        running_total = F.sum(count_col).over(
            Window.partitionBy("file_path").orderBy("piece")
        )
        return (running_total - F.col(count_col) - F.col(start_col)).alias(
            f"{start_col}_shift"
        )

    offsets = [
        compute_offset("lines", "before"),
        compute_offset("odd_lines", "odd_before"),
    ]
    splits = workspace.store(splits.select("file_path", "piece", *offsets), "pieces")
    return lines.join(splits, ["file_path", "piece"]).select(
        "file_path",
        (F.col("before") + F.col("before_shift") + 1).alias("line"),
        "text",
        "odd",
        (F.col("odd_before") + F.col("odd_before_shift")).alias("odd_before"),
    )


def _assemble_records(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Group lines into records, each with its lineage columns and either ``text`` or ``fault``.

    A multiline record spans from one line with an odd quote count to the next, so half of
    ``odd_before`` serves as its record ID.
    """
    is_single_line = (F.col("odd") == 0) & (F.col("odd_before") % 2 == 0)
    fragments = lines.where(~is_single_line).withColumn(
        "record", F.shiftright("odd_before", 1)
    )
    is_too_long = F.sum(F.octet_length("text") + 1) > max_bytes
    error = F.when(F.sum("odd") < 2, "a quote is not closed")
    line_ranges = fragments.groupBy("file_path", "record").agg(
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        error.when(is_too_long, f"a record is longer than {max_bytes} bytes").alias(
            "fault"
        ),
    )
    invalid_df = line_ranges.where(F.col("fault").isNotNull())

    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))
    multiline_df = (
        fragments.join(invalid_df, ["file_path", "record"], "left_anti")
        .groupBy("file_path", "record")
        .agg(F.min("line"), F.max("line"), F.array_join(sorted_lines["text"], "\n"))
    )
    valid_df = lines.where(is_single_line).select("file_path", "line", "line", "text")
    valid_df = valid_df.union(multiline_df.drop("record")).toDF(
        *_LINEAGE_COLUMNS, "text"
    )
    return valid_df.unionByName(invalid_df.drop("record"), allowMissingColumns=True)


def _parse_records(records: DataFrame, schema: StructType, separator: str) -> DataFrame:
    """Parse records into typed positional columns, with lineage and any error in ``_fault``."""
    text = F.col("text")
    is_header = F.col("first_line") == 1
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    records = records.withColumn("text", stripped).where(
        is_header | ~text.eqNullSafe("")
    )
    records = with_columns_no_pushdown(
        records, {"fields": split_fields(text, len(schema), separator)}
    )
    fields = [F.col("fields")[i] for i in range(len(schema))]
    typed_columns = {
        f"_{i}": _cast_field(fields[i], field, separator)
        for i, field in enumerate(schema)
    }

    header_names = F.array(
        *[F.lower(F.coalesce(field_value(field), F.lit(""))) for field in fields]
    )
    header_matches = header_names.eqNullSafe(
        F.lit([name.lower() for name in schema.names])
    )
    expected_header = separator.join(schema.names)
    error = F.when(
        is_header, F.when(~header_matches, f"the header is not {expected_header}")
    )
    error = error.when(
        F.col("fields").isNull(), f"not {len(schema)} well-formed fields"
    )
    for col_name, field, schema_field in zip(typed_columns, fields, schema):
        cast_failed = F.col(col_name).isNull() & ~field.isin("", '""')
        error = error.when(
            cast_failed,
            f"{schema_field.name} is no {schema_field.dataType.simpleString()}",
        )
    error = F.coalesce(
        "fault", F.concat(error, F.lit(": "), F.left(text, F.lit(_MAX_PREVIEW_CHARS)))
    )
    return with_columns_no_pushdown(records, typed_columns).select(
        *typed_columns, *_LINEAGE_COLUMNS, error.alias("_fault")
    )


def _cast_field(field: Column, schema_field: StructField, separator: str) -> Column:
    """Cast a field to its declared type. Non-strings use Spark's CSV parser; null on failure."""
    if schema_field.dataType == schemas.TEXT:
        return field_value(field)
    ddl_schema = f"value {schema_field.dataType.simpleString()}"
    return F.from_csv(field, ddl_schema, {"sep": separator, "escape": '"'})["value"]
