"""Helpers for applying Arrow array functions to Spark columns in slices of bounded size."""

import ctypes
import itertools
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")
Part = TypeVar("Part")

# Intermediate arrays are tens of times larger than their text; this keeps them near CPU cache size.
SLICE_SIZE = 1 << 18

# Parquet options for megabyte-sized rows; by default the writer buffers 100 rows at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary": "false",
}


def sanitize_text(column: str) -> Column:
    """Replace invalid UTF-8 sequences in a text column and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def spare_name(label: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` receives slices of the string or list column ``source`` and returns a mapping of
    column names to values. Only ``source`` is transferred from the JVM to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for start, stop in slice_bounds(value_sizes(batch), slice_size):
                columns = compute(batch[start:stop])
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()
                if slice_size > SLICE_SIZE:
                    release_memory()

    # Mark the UDF nondeterministic so that filtering on a result does not evaluate it twice.
    compute_udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    temp_column = spare_name("computed")
    return (
        df.withColumn(temp_column, compute_udf(source))
        .withColumns({field: F.col(temp_column)[field] for field in spark_schema.names})
        .drop(temp_column)
    )


def release_memory() -> None:
    """Return freed memory to the operating system.

    Arrow and NumPy use separate allocators, and each retains freed memory. Python workers are
    reused across stages, so a worker would otherwise grow to the sum of both allocators' peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_with_memory_release(batches: Iterator[Part]) -> Iterator[Part]:
    """Yield a task's batches, calling :func:`release_memory` before each and after the last."""
    for batch in batches:
        release_memory()
        yield batch
    release_memory()


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the length of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def slice_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row ranges whose sizes sum to at most ``max_size``.

    A row larger than ``max_size`` gets its own slice.
    """
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def iter_numbered_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slice a task's batches by the size of ``column``, with slice IDs unique across partitions."""
    slice_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in iter_with_memory_release(batches):
        for start, stop in slice_bounds(value_sizes(batch[column]), max_size):
            yield next(slice_ids), batch[start:stop]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_fixed_width_array(data: bytes, width: int) -> pa.Array:
    """Build a fixed-size binary array by splitting ``data`` into values of ``width`` bytes."""
    return pa.Array.from_buffers(
        pa.binary(width), len(data) // width, [None, pa.py_buffer(data)]
    )


def concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return to_list_array(lists.flatten(), sizes_to_offsets(value_sizes(lists))[offsets])


def broadcast_per_worker(
    spark: SparkSession, source: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that caches ``build(source)`` per worker process."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build
