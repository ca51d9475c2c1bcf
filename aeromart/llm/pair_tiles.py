"""Count pairs of frequency ranks in square tiles, using direct addressing for dense tiles."""

from typing import NamedTuple

import numpy as np

from aeromart.llm import hashing

_TILE_SIDE_BITS = 7
_TILE_SIDE = 1 << _TILE_SIDE_BITS
_CELLS_PER_TILE = _TILE_SIDE * _TILE_SIDE
# Tiles with a row or column index at or beyond this limit are assumed to be sparse.
_BANDS = 256
# A tile is dense if it has at least one pair per this many cells. This bounds the count array size.
_CELLS_PER_PAIR = 8


class PairCounts(NamedTuple):
    """Distinct pairs and their ``counts``. ``numbers`` maps each input pair to its index here."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray


def count_pairs(left: np.ndarray, right: np.ndarray) -> PairCounts:
    """Count the rank pairs (``left[i]``, ``right[i]``), where rank 0 is the most frequent word.

    Pairs of frequent words are concentrated in a few tiles near the origin. Each cell of these
    dense tiles maps to a slot in one array, so they are counted without hashing or sorting. Pairs
    in all other tiles are counted by sorting their coordinates.
    """
    left, right = left.astype(np.int64), right.astype(np.int64)
    tile_rows, tile_cols = (
        np.minimum(ranks >> _TILE_SIDE_BITS, _BANDS) for ranks in (left, right)
    )
    tile_ids = tile_rows * (_BANDS + 1) + tile_cols
    tile_counts = np.bincount(tile_ids, minlength=(_BANDS + 1) ** 2).reshape(
        _BANDS + 1, -1
    )
    tile_counts[_BANDS], tile_counts[:, _BANDS] = 0, 0
    is_dense = tile_counts.ravel() * _CELLS_PER_PAIR >= _CELLS_PER_TILE

    in_dense = is_dense[tile_ids]
    dense_tile_indices = (np.cumsum(is_dense) - 1)[tile_ids[in_dense]]
    dense = _count_dense_tiles(
        left[in_dense], right[in_dense], dense_tile_indices, np.flatnonzero(is_dense)
    )
    sparse = _by_sorting(left[~in_dense], right[~in_dense])

    pair_indices = np.empty(len(tile_ids), np.int64)
    pair_indices[in_dense], pair_indices[~in_dense] = (
        dense.numbers,
        sparse.numbers + len(dense.counts),
    )
    return PairCounts(*map(np.concatenate, zip(dense[:3], sparse[:3])), pair_indices)


def _count_dense_tiles(
    left: np.ndarray, right: np.ndarray, places: np.ndarray, tile_ids: np.ndarray
) -> PairCounts:
    """Count pairs in one flat array of tiles. ``places`` is each pair's index into ``tile_ids``."""
    addresses = (places * _TILE_SIDE + (left & _TILE_SIDE - 1)) * _TILE_SIDE + (
        right & _TILE_SIDE - 1
    )
    cells = np.bincount(addresses, minlength=len(tile_ids) * _CELLS_PER_TILE)
    nonzero = np.flatnonzero(cells)
    counts = cells[nonzero]
    cells[nonzero] = np.arange(len(nonzero))
    tile_rows, tile_cols = (
        bands[nonzero >> 2 * _TILE_SIDE_BITS]
        for bands in np.divmod(tile_ids, _BANDS + 1)
    )
    return PairCounts(
        tile_rows * _TILE_SIDE + (nonzero >> _TILE_SIDE_BITS & _TILE_SIDE - 1),
        tile_cols * _TILE_SIDE + (nonzero & _TILE_SIDE - 1),
        counts,
        cells[addresses],
    )


def _by_sorting(left: np.ndarray, right: np.ndarray) -> PairCounts:
    packed_pairs = left << 32 | right
    order = np.argsort(packed_pairs)
    packed_pairs = packed_pairs[order]
    offsets = hashing.run_offsets(packed_pairs)
    distinct = packed_pairs[offsets[:-1]]
    pair_indices = np.empty(len(order), np.int64)
    pair_indices[order] = hashing.offsets_to_run_ids(offsets)
    return PairCounts(
        distinct >> 32, distinct & 0xFFFFFFFF, np.diff(offsets), pair_indices
    )
