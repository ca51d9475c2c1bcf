"""Compute exact Jaccard similarity within a tile by multiplying incidence matrices.

A tile is a bounded-size block of texts. Either its two sides (hosts and guests) are compared with
each other, or all of its texts (peers) are compared pairwise. The output has one row per linked
text, never one row per pair.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from aeromart.llm import batches
from aeromart.llm.hashing import mix64, offsets_to_run_ids, run_offsets
from aeromart.llm.union_find import find_roots

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

HOST, GUEST, PEER = range(3)
LINKS_SCHEMA = "key long, side int, root long, links long"

_COLUMNS_PER_CHUNK = 2048
# With this margin, rounding may defer a text to pairwise verification but never wrongly accepts it.
_TOLERANCE_FACTOR = 1 + 1e-9


def verify_tiles(
    rows: Iterator[pa.RecordBatch], shingler: Shingler, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Link similar texts within each tile.

    Input rows have ``tile``, ``side``, ``key``, ``copies`` and ``text``, sorted by the first two.
    Each linked row gets the ``root`` of its connected component within the tile, and ``links``, the
    total copies of its matches. A pair is skipped if both rows are in the same cluster (``party``)
    or were already compared: they share an ``earlier`` group that is not ``earlier_as_guest`` for
    both.
    """
    for tiles in _split_at_tile_boundaries(batches.iter_with_memory_release(rows)):
        keys, sides, copies = (
            tiles[name].to_numpy() for name in ("key", "side", "copies")
        )
        left, right = _find_new_links(tiles, shingler, threshold)
        links = sum(
            np.bincount(a, copies[b], len(keys))
            for a, b in ((left, right), (right, left))
        )
        roots = keys[find_roots(len(keys), left, right)]
        columns = {
            "key": keys,
            "side": sides,
            "root": roots,
            "links": links.astype(np.int64),
        }
        yield pa.record_batch(columns).filter(links > 0)


def match_cores(
    rows: Iterator[pa.RecordBatch], shingler: Shingler, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the guests that are guaranteed to be mutually similar, along with their anchors.

    Takes the same input as :func:`verify_tiles`. A tile's core is the set of shingles found in a
    majority of its hosts. A text's cost is the number of core shingles it lacks, plus ``threshold``
    times the number of non-core shingles it has. Two texts are similar if their costs sum to at
    most ``1 - threshold`` times the core size. All texts within half that bound are therefore
    mutually similar, even across tiles that have the same hosts.

    The anchor is the host whose ``key`` equals its ``party``, and is the ``root`` of the matches.
    If its own cost exceeds the half bound, its shingles are used as the core instead. ``links`` is
    always 1.
    """
    for tiles in _split_at_tile_boundaries(batches.iter_with_memory_release(rows)):
        keys, sides, roots = (
            tiles[name].to_numpy() for name in ("key", "side", "party")
        )
        bounds = run_offsets(tiles["tile"].to_numpy())
        is_host, is_anchor = sides == HOST, keys == roots
        is_near_core = _is_near_tile_core(
            *shingler(tiles["text"]), bounds, is_host, is_anchor, threshold
        )
        is_match = is_near_core & ~is_host
        tile_has_match = np.logical_or.reduceat(is_match, bounds[:-1])[
            offsets_to_run_ids(bounds)
        ]
        columns = {
            "key": keys,
            "side": sides,
            "root": roots,
            "links": np.ones_like(keys),
        }
        yield pa.record_batch(columns).filter(is_match | (is_anchor & tile_has_match))


def _is_near_tile_core(
    shingles: np.ndarray,
    offsets: np.ndarray,
    bounds: np.ndarray,
    is_host: np.ndarray,
    is_anchor: np.ndarray,
    threshold: float,
) -> np.ndarray:
    rows, starts = _build_inverted_index(shingles, offsets, bounds)
    row_tiles = offsets_to_run_ids(bounds)
    columns = offsets_to_run_ids(starts)
    column_tiles = row_tiles[rows[starts[:-1]]]
    sizes = np.bincount(rows, minlength=len(is_host))

    def is_near_core(is_voter: np.ndarray) -> np.ndarray:
        votes = np.bincount(columns, is_voter[rows])
        voters_per_tile = np.bincount(row_tiles, is_voter)
        in_core = 2 * votes > voters_per_tile[column_tiles]
        core_size = np.bincount(column_tiles, in_core, len(voters_per_tile))[row_tiles]
        overlap = np.bincount(rows, in_core[columns], len(sizes))
        cost = core_size - overlap + threshold * (sizes - overlap)
        return 2 * cost * _TOLERANCE_FACTOR <= (1 - threshold) * core_size

    near_majority_core = is_near_core(is_host)
    return np.where(
        near_majority_core[is_anchor][row_tiles],
        near_majority_core,
        is_near_core(is_anchor),
    )


def _split_at_tile_boundaries(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices of many small tiles or one large tile, never splitting a tile."""
    pending = []
    for batch in rows:
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        bounds = run_offsets(batch["tile"].to_numpy())[:-1]
        sizes = np.diff(
            batches.sizes_to_offsets(batches.value_sizes(batch["text"]))[bounds]
        )
        for start, stop in batches.slice_bounds(sizes, batches.SLICE_SIZE):
            yield batch[bounds[start] : bounds[stop]]
        pending = [batch[bounds[-1] :]] if len(batch) else []
    yield from pending


def _find_new_links(
    tiles: pa.RecordBatch, shingler: Shingler, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    sides = tiles["side"].to_numpy()
    cluster_ids = tiles["party"].to_numpy()
    bounds = run_offsets(tiles["tile"].to_numpy())
    shingles = _TileHashSets(*shingler(tiles["text"]), bounds, sides)
    earlier_groups, earlier_guest_groups = (
        _TileHashSets(*_flatten_and_hash(tiles[name]), bounds, sides)
        for name in ("earlier", "earlier_as_guest")
    )

    left = [np.empty(0, np.int64)]
    right = [np.empty(0, np.int64)]
    for tile in shingles.overlapping_tiles():
        hosts, guests = shingles.sides_of(tile)
        intersection = shingles.shared(tile)
        union = shingles.sizes[hosts, None] + shingles.sizes[guests] - intersection
        linked = (intersection / union >= threshold) & (
            cluster_ids[hosts, None] != cluster_ids[guests]
        )
        if linked.any():
            host_idx, guest_idx = np.nonzero(
                linked
                & (earlier_groups.shared(tile) == earlier_guest_groups.shared(tile))
            )
            left.append(host_idx + hosts.start)
            right.append(guest_idx + guests.start)
    left = np.concatenate(left)
    right = np.concatenate(right)
    return left[left < right], right[left < right]


def _flatten_and_hash(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    values = lists.flatten().to_numpy().view(np.uint64)
    return mix64(values), batches.sizes_to_offsets(batches.value_sizes(lists))


class _TileHashSets:
    """Per-row hash sets for a batch of tiles whose row offsets are given by ``bounds``."""

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        bounds: np.ndarray,
        sides: np.ndarray,
    ):
        self._rows, self._columns, self.sizes = _build_incidence_matrix(
            hashes, offsets, bounds, sides
        )
        self._bounds, self._column_starts = bounds, run_offsets(self._columns)
        column_tiles = offsets_to_run_ids(bounds)[self._rows[self._column_starts[:-1]]]
        self._tile_columns = np.searchsorted(column_tiles, range(len(bounds)))
        self._hosts = np.add.reduceat(sides != GUEST, bounds[:-1], dtype=np.int64)
        self._guests = np.add.reduceat(sides != HOST, bounds[:-1], dtype=np.int64)

    def overlapping_tiles(self) -> np.ndarray:
        """Return the indices of tiles in which at least one host and guest share a hash."""
        return np.flatnonzero(np.diff(self._tile_columns))

    def sides_of(self, tile: int) -> tuple[slice, slice]:
        """Return the row slices of a tile's hosts and guests. Peers count as both."""
        row_start, row_stop = self._bounds[tile : tile + 2]
        return slice(row_start, row_start + self._hosts[tile]), slice(
            row_stop - self._guests[tile], row_stop
        )

    def shared(self, tile: int) -> np.ndarray:
        """Return the host-by-guest matrix of intersection sizes for a tile."""
        hosts, guests = self.sides_of(tile)
        row_start, (column_start, column_stop) = (
            hosts.start,
            self._tile_columns[tile : tile + 2],
        )
        intersection = np.zeros((self._hosts[tile], self._guests[tile]))
        for start in range(column_start, column_stop, _COLUMNS_PER_CHUNK):
            stop = min(start + _COLUMNS_PER_CHUNK, column_stop)
            entries = slice(self._column_starts[start], self._column_starts[stop])
            matrix = np.zeros((guests.stop - row_start, stop - start), np.float32)
            matrix[self._rows[entries] - row_start, self._columns[entries] - start] = 1
            intersection += (
                matrix[: hosts.stop - row_start] @ matrix[guests.start - row_start :].T
            )
        return intersection


def _build_inverted_index(
    shingles: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated row indices (posting lists) of all columns, and their offsets.

    A column is a distinct shingle within a tile. Columns are numbered tile by tile.
    """
    rows = offsets_to_run_ids(offsets)
    if tile_bits := (len(bounds) - 2).bit_length():
        tile_ids = offsets_to_run_ids(offsets[bounds]).view(np.uint64)
        shingles = tile_ids << np.uint64(64 - tile_bits) | shingles >> np.uint64(
            tile_bits
        )
    order = np.argsort(shingles)
    entries = np.sort(
        offsets_to_run_ids(run_offsets(shingles[order])) << 32 | rows[order]
    )
    entries = entries[run_offsets(entries)[:-1]]
    return entries & 0xFFFFFFFF, run_offsets(entries >> 32)


def _build_incidence_matrix(
    shingles: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and column indices of shared shingles, in column order, and row set sizes."""
    rows, starts = _build_inverted_index(shingles, offsets, bounds)

    # Hosts sort before guests, so a column's first and last rows show whether both sides have it.
    first_row = rows[starts[:-1]]
    last_row = rows[starts[1:] - 1]
    is_shared = (
        (first_row < last_row) & (sides[first_row] != GUEST) & (sides[last_row] != HOST)
    )
    counts = np.diff(starts)
    columns = offsets_to_run_ids(batches.sizes_to_offsets(counts[is_shared]))
    return (
        rows[np.repeat(is_shared, counts)],
        columns,
        np.bincount(rows, minlength=len(sides)),
    )
