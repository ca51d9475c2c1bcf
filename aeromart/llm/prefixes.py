"""Prefix filtering: an inverted index of each text's rarest shingles that covers all similar pairs.

Shingles are ordered globally, rarest first. If the first shingle that two texts share comes late in
either text, too few remain for the pair to be similar. So only a prefix of each text is indexed,
and each entry has a ``reach``: the maximum size of a similar text first matched on that shingle
(Xiao, Wang, Lin and Yu, 2008). Texts generated from the same template differ in their rarest
shingles, so they never become candidates.

The index is never materialised as one row per entry. Texts are hash-partitioned into blocks; one
``census`` aggregation gives each block the global frequencies of its shingles, and a second gives
it summary statistics for each posting list.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm import batches, hashing
from aeromart.llm.census import RUNS_SCHEMA, Census
from aeromart.llm.tiles import Shingler
from aeromart.storage.scratch import Workspace

BLOCK_BYTES = 1 << 19

_HASH_BYTES = 8
_ENTRY_DTYPE = np.dtype(
    [(name, "<i8") for name in "shingle key party rank size reach".split()]
)
_NULL_SENTINEL = np.iinfo(np.int64).min
# With this tolerance, rounding may add a false candidate but never drops a true match.
_EPSILON = 1e-6


class _PostingListSummary(NamedTuple):
    """Statistics for a posting list, each aggregated as the maximum over its entries.

    A host is an entry with ``reach >= size``, which holds for the smaller text of a similar pair.
    """

    host_size_inverted: np.ndarray
    host_reach: np.ndarray
    party: np.ndarray
    party_inverted: np.ndarray
    rank: np.ndarray


def build_candidate_groups(
    texts: DataFrame,
    size: int,
    shingler: Shingler,
    threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the candidate group (``circle``), ``key`` and ``host`` flag of each group member.

    ``texts`` total about ``size`` bytes. Each has a unique hash ``key``, a cluster id (``party``)
    and that cluster's weight (``strength``). Any two texts from different clusters with a Jaccard
    similarity of at least ``threshold`` share a group in which at least one is a host. A group is
    the union of the posting lists with the same leader, a text from their highest-weight cluster.
    """
    frequency_census = Census.sized(
        texts.sparkSession, size, least=2, width=_HASH_BYTES
    )
    posting_census = Census(
        frequency_census.parts,
        least=2,
        width=_HASH_BYTES,
        marks=len(_PostingListSummary._fields),
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        shingle_sets = _build_shingle_sets(block, shingler)
        runs = frequency_census.runs(
            _get_block_id(block),
            _keys(shingle_sets.shingles),
            np.bincount(shingle_sets.numbers),
        )
        return pa.Table.from_batches([runs])

    def index_block(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        shingle_sets = _build_shingle_sets(block, shingler)
        frequencies = frequency_census.heard(_keys(shingle_sets.shingles), aggregates)[
            "total"
        ]
        entries = _build_prefix_entries(block, shingle_sets, frequencies, threshold)
        return pa.table(
            {"block": [_get_block_id(block)], "entries": [entries.tobytes()]}
        )

    def summarize_postings(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1]
            for batch in record_batches
            for row in range(len(batch))
        ):
            entries, keys, offsets = _unpack_block(block)
            maxima = np.maximum.reduceat(
                np.stack(_summarize_entries(entries), axis=1), offsets[:-1]
            )
            yield posting_census.runs(
                _get_block_id(block), keys, np.diff(offsets), maxima
            )

    def assign_groups(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        entries, keys, offsets = _unpack_block(block)
        posting_stats = np.repeat(
            posting_census.heard(keys, aggregates), np.diff(offsets)
        )
        is_shared = posting_stats["total"] > 0
        return _seats(
            entries[is_shared],
            _PostingListSummary(*posting_stats["marks"][is_shared].T),
        )

    blocks = texts.withColumn(
        "block", F.pmod("key", F.lit(math.ceil(size / BLOCK_BYTES)))
    )
    shingle_counts = frequency_census.add_up(
        blocks.groupBy("block").applyInArrow(count_shingles, RUNS_SCHEMA), workspace
    )
    index_df = shingle_counts.tell(blocks, index_block, "block long, entries binary")
    index_df = index_df.where(F.octet_length("entries") > 0)
    index_df = workspace.store(
        index_df, "prefixes", **batches.LARGE_ROW_PARQUET_OPTIONS
    )
    workspace.release(shingle_counts.stored)
    summaries = posting_census.add_up(
        index_df.mapInArrow(summarize_postings, RUNS_SCHEMA), workspace
    )
    return summaries.tell(
        index_df, assign_groups, "circle long, key long, host boolean"
    )


class _ShingleSets(NamedTuple):
    """A block's sorted distinct ``shingles``, with each text's indices into them in ``numbers``."""

    shingles: np.ndarray
    rows: np.ndarray
    numbers: np.ndarray


def _build_shingle_sets(block: pa.Table, shingler: Shingler) -> _ShingleSets:
    shingles, offsets = shingler(block["text"].combine_chunks())
    distinct, shingle_ids = np.unique(shingles, return_inverse=True)
    packed_pairs = np.sort(hashing.offsets_to_run_ids(offsets) << 32 | shingle_ids)
    packed_pairs = packed_pairs[hashing.run_offsets(packed_pairs)[:-1]]
    return _ShingleSets(distinct, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF)


def _build_prefix_entries(
    block: pa.Table,
    shingle_sets: _ShingleSets,
    frequencies: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Build a block's entries, sorted by shingle. Shingles unique to one text have frequency 0."""
    order = np.argsort(frequencies, kind="stable")
    frequency_ranks = np.empty_like(order)
    frequency_ranks[order] = np.arange(len(order))
    shingle_ids = order[
        np.sort(shingle_sets.rows << 32 | frequency_ranks[shingle_sets.numbers])
        & 0xFFFFFFFF
    ]

    offsets = hashing.run_offsets(shingle_sets.rows)
    sizes = np.diff(offsets)[shingle_sets.rows]
    remaining = offsets[shingle_sets.rows + 1] - np.arange(len(shingle_ids))
    max_match_size = np.floor(
        remaining * (1 + threshold) / threshold - sizes + _EPSILON
    )
    prefix_indices = np.flatnonzero(
        (frequencies[shingle_ids] > 0)
        & (max_match_size >= threshold * sizes - _EPSILON)
    )
    prefix_indices = prefix_indices[np.argsort(shingle_ids[prefix_indices])]

    rows = shingle_sets.rows[prefix_indices]
    entries = np.empty(len(prefix_indices), _ENTRY_DTYPE)
    keys, cluster_ids, cluster_weights = (
        block[name].to_numpy() for name in ("key", "party", "strength")
    )
    entries["shingle"] = shingle_sets.shingles[shingle_ids[prefix_indices]].view(
        np.int64
    )
    entries["key"], entries["party"] = keys[rows], cluster_ids[rows]
    entries["rank"] = _compute_leader_ranks(
        cluster_weights, np.bincount(rows, minlength=len(keys)), keys
    )[rows]
    entries["size"], entries["reach"] = (
        sizes[prefix_indices],
        max_match_size[prefix_indices],
    )
    return entries


def _compute_leader_ranks(
    cluster_weights: np.ndarray, entries: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Rank texts as posting list leaders by approximate cluster weight, then entry count, then key.

    Ties are harmless: texts of equal rank just lead the same candidate group.
    """
    log_weights = np.log2(cluster_weights).astype(np.int64)
    return log_weights << 57 | np.minimum(entries, 1023) << 47 | keys & (1 << 47) - 1


def _summarize_entries(entries: np.ndarray) -> _PostingListSummary:
    """Summarise each entry as a single-entry posting list."""
    is_host = entries["reach"] >= entries["size"]
    host_stats = [
        np.where(is_host, values, _NULL_SENTINEL)
        for values in (~entries["size"], entries["reach"])
    ]
    return _PostingListSummary(
        *host_stats, entries["party"], ~entries["party"], entries["rank"]
    )


def _seats(entries: np.ndarray, summaries: _PostingListSummary) -> pa.Table:
    """Assign groups to entries whose posting list has another cluster and size-compatible hosts."""
    size = entries["size"]
    max_match_size = entries["reach"]
    is_size_compatible = (max_match_size >= ~summaries.host_size_inverted) & (
        size <= summaries.host_reach
    )
    memberships = pa.table(
        {
            "circle": summaries.rank,
            "key": entries["key"],
            "host": max_match_size >= size,
        }
    )
    memberships = memberships.filter(
        is_size_compatible & (summaries.party != ~summaries.party_inverted)
    )
    memberships = memberships.group_by(["circle", "key"], use_threads=False).aggregate(
        [("host", "any")]
    )
    return memberships.rename_columns({"host_any": "host"})


def _unpack_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return a stored block's entries, its distinct shingles, and each shingle's entry offset."""
    entries = np.frombuffer(block["entries"][0].as_py(), _ENTRY_DTYPE)
    offsets = hashing.run_offsets(entries["shingle"])
    return entries, _keys(entries["shingle"][offsets[:-1]]), offsets


def _keys(shingles: np.ndarray) -> pa.Array:
    return batches.to_fixed_width_array(shingles.tobytes(), _HASH_BYTES)


def _get_block_id(block: pa.Table | pa.RecordBatch) -> int:
    return block["block"][0].as_py()
