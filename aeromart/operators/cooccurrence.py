"""Item co-occurrence counts: the product of a binary item-owner matrix with its transpose.

A self-join would produce a row for every item pair of every owner, which is millions of rows for
a single agency. Instead, the item-by-item matrix is split into square tiles. Each task accumulates
its owners into one in-memory tile at a time and emits the non-zero cells, so its output is bounded
by the tile size rather than by the number of items per owner.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_UPDATE = 1 << 22
_ROWS_PER_BATCH = 1 << 18


def count_cooccurrences(
    owner_items: DataFrame, num_items: int, tile: int = 4096
) -> DataFrame:
    """Count the shared ``owners`` of each co-occurring pair ``item_a`` < ``item_b``.

    ``owner_items`` must have distinct (``owner``, ``item``) rows, with items indexed from 0 to
    ``num_items`` - 1. Each task needs four bytes per cell of a ``tile`` by ``tile`` matrix.
    """
    tile = max(1, min(tile, num_items))
    strips = owner_items.groupBy(
        "owner", F.floor(F.col("item") / tile).alias("strip")
    ).agg(F.collect_list((F.col("item") % tile).cast("int")).alias("cells"))
    blocks = strips.where(F.size("cells") > 1).select(
        "owner", "strip", "strip", "cells", "cells"
    )
    blocks = blocks.toDF("owner", "row_strip", "column_strip", "rows", "columns")
    if num_items > tile:
        strip_pairs = strips.toDF("owner", "row_strip", "rows").join(
            strips.toDF("owner", "column_strip", "columns"), "owner"
        )
        blocks = blocks.unionByName(
            strip_pairs.where(F.col("row_strip") < F.col("column_strip"))
        )

    partial_counts = (
        blocks.drop("owner")
        .sortWithinPartitions("row_strip", "column_strip")
        .mapInArrow(
            partial(_accumulate_tiles, tile=tile),
            "item_a long, item_b long, owners long",
        )
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("owners").alias("owners")
    )


def _accumulate_tiles(
    batches: Iterator[pa.RecordBatch], tile: int
) -> Iterator[pa.RecordBatch]:
    current_key, counts = None, None
    for batch in batches:
        tile_keys = np.column_stack([batch["row_strip"], batch["column_strip"]])
        boundaries = np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(tile_keys)]):
            if tuple(tile_keys[start]) != current_key:
                if current_key:
                    yield from _emit_nonzero_cells(counts, current_key, tile)
                current_key = tuple(tile_keys[start])
                counts = np.zeros(tile * tile, np.uint32)
            _add_outer_products(
                counts, batch["rows"][start:end], batch["columns"][start:end], tile
            )
    if current_key:
        yield from _emit_nonzero_cells(counts, current_key, tile)


def _add_outer_products(
    counts: np.ndarray, rows: pa.Array, columns: pa.Array, tile: int
) -> None:
    """Increment ``counts`` for each owner's (row, column) pairs, batching owners by shape."""
    shapes = np.column_stack([rows.value_lengths(), columns.value_lengths()]).astype(
        np.int64
    )
    shape_keys = shapes[:, 0] * (tile + 1) + shapes[:, 1]
    sort_order = np.argsort(shape_keys)
    for owners in np.split(
        sort_order, np.flatnonzero(np.diff(shape_keys[sort_order])) + 1
    ):
        height, width = shapes[owners[0]]
        chunk_size = max(1, _CELLS_PER_UPDATE // (height * width))
        for start in range(0, len(owners), chunk_size):
            chunk = owners[start : start + chunk_size]
            row_indices = rows.take(chunk).flatten().to_numpy().reshape(-1, height, 1)
            col_indices = columns.take(chunk).flatten().to_numpy().reshape(-1, 1, width)
            np.add.at(
                counts,
                (row_indices.astype(np.int64) * tile + col_indices).ravel(),
                np.uint32(1),
            )


def _emit_nonzero_cells(
    counts: np.ndarray, tile_key: tuple, tile: int
) -> Iterator[pa.RecordBatch]:
    nonzero_cells = np.flatnonzero(counts)
    for start in range(0, len(nonzero_cells), _ROWS_PER_BATCH):
        cells = nonzero_cells[start : start + _ROWS_PER_BATCH]
        item_a = tile_key[0] * tile + cells // tile
        item_b = tile_key[1] * tile + cells % tile
        upper_mask = item_a < item_b
        owner_counts = counts[cells[upper_mask]].astype(np.int64)
        yield pa.record_batch(
            {
                "item_a": item_a[upper_mask],
                "item_b": item_b[upper_mask],
                "owners": owner_counts,
            }
        )
