"""Exact integer inner products using table lookups (the Method of Four Russians).

Each candidate vector is stored as two's complement bit planes, packed eight dimensions per byte.
For each group of eight dimensions, an anchor vector has a lookup table of all 256 subset sums of
its components. Each packed byte indexes that table to get its plane's partial sum. Planes are
combined by shift-and-add, most significant first, so no multiplication is needed.
"""

import numpy as np
import pyarrow as pa

from aeromart.llm import batches

GROUP_SIZE = 8

# Number of pairs scored per batch, chosen so that the scores fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 15


def to_padded_matrix(vectors: pa.Array, num_groups: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded to ``num_groups * GROUP_SIZE`` columns."""
    matrix = np.zeros((len(vectors), num_groups * GROUP_SIZE), np.int64)
    mask = np.arange(num_groups * GROUP_SIZE) < batches.value_sizes(vectors)[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def pack_planes(matrix: np.ndarray, num_planes: int) -> np.ndarray:
    """Pack bit planes into a byte array of shape ``(rows, planes, groups)``, sign plane first."""
    planes = ((matrix >> bit & 1).astype(bool) for bit in reversed(range(num_planes)))
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in planes], axis=1
    )


def subset_sums(anchors: np.ndarray, dtype: type[np.signedinteger]) -> np.ndarray:
    """Build subset-sum lookup tables indexed by group, component bitmask and anchor."""
    components = anchors.astype(dtype).T.reshape(-1, GROUP_SIZE, len(anchors))
    tables = np.zeros((len(components), 1 << GROUP_SIZE, len(anchors)), dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def inner_products(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Compute the inner product of each anchor (row) with each packed candidate (column).

    Intermediate sums wrap on overflow, so a result is exact whenever it fits the tables' dtype.
    """
    scores = np.zeros((len(packed), tables.shape[2]), tables.dtype)
    batch_size = max(_PAIRS_PER_BATCH // tables.shape[2], 1)
    for start in range(0, len(packed), batch_size):
        batch_scores = scores[start : start + batch_size]
        lookup_buffer = np.empty_like(batch_scores)
        for plane, groups in enumerate(
            packed[start : start + batch_size].transpose(1, 2, 0)
        ):
            batch_scores <<= 1
            accumulate = np.add if plane else np.subtract
            for table, indices in zip(tables, groups):
                accumulate(
                    batch_scores,
                    table.take(indices, 0, lookup_buffer, "clip"),
                    out=batch_scores,
                )
    return np.ascontiguousarray(scores.T)
