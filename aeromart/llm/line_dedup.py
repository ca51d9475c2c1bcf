"""Corpus-wide removal of near-duplicate lines, keeping the first occurrence."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm import batches, hashing
from aeromart.llm.similarity import (
    LARGE_BUCKET_THRESHOLD,
    TEXTS_PER_SIDE,
    JaccardVerifier,
)
from aeromart.operators.joins import mask_partitioning
from aeromart.storage.scratch import Workspace, materialize, eager_shuffle_cleanup

# One entry per line and band. `shared` marks buckets already known to contain another line.
_ENTRY_DTYPE = np.dtype([("bucket", "<u8"), ("key", "<u8"), ("shared", "?")])
_ENTRIES_PER_TASK = 1_000_000
_MINHASH_SLICE_SIZE = 1 << 16


@dataclass(frozen=True)
class LshBandingConfig:
    """Similarity threshold and recall target for MinHash LSH banding.

    Each band has ``rows`` MinHashes. The number of bands is chosen so that a pair at exactly
    ``threshold`` collides in at least one band with probability ``recall``; more similar pairs have
    higher recall. In buckets with more than ``crowd`` distinct lines, as happens with templated
    text, lines are joined on their rarest shingles.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    rows: int = 5
    recall: float = 0.998
    crowd: int = LARGE_BUCKET_THRESHOLD
    texts_per_side: int = TEXTS_PER_SIDE

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of bands needed to reach the target recall."""
        return math.ceil(
            math.log(1 - self.recall) / math.log(1 - self.threshold**self.rows)
        )


def dedup_lines(
    docs: DataFrame, banding: LshBandingConfig = LshBandingConfig()
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and list their line numbers in ``removed_lines``.

    Lines are split on ``\\n`` and numbered from 0. Two lines match if the Jaccard similarity of
    their lowercased character shingles meets the threshold; a line shorter than one shingle is
    treated as a single shingle. Only the first line of each connected component is kept, ordered by
    ``doc_id`` and then line number, so duplicates within a document are removed too. Blank lines
    are always kept, and retained lines are not modified.

    Two more columns measure how much was removed, counting line terminators. ``removed_share`` is
    the fraction of the text that was removed. ``copied_share`` is the largest amount removed as
    duplicates of any single other document, as a fraction of the longer of the two texts. It is
    near 1 for a copy, and small for documents that only share boilerplate or quote each other.

    Every input row is returned. Null text stays null, and a text with all its lines removed becomes
    empty. Long texts and lines are not truncated. Null ids sort last, and ties are broken by a hash
    of the text. Rows with the same id and text are treated as one document and get the same result.
    Other columns are preserved, but any that share a name with an output column are overwritten.
    Empty input produces empty output.
    """
    temp_names = ("row", "numbers", "share", "copied", "lines")
    hash_col, numbers_col, share_col, copied_col, lines_col = map(
        batches.spare_name, temp_names
    )
    with Workspace(docs.sparkSession) as workspace, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        removed = _find_duplicate_lines(docs, banding, workspace).toDF(
            hash_col, numbers_col, share_col, copied_col
        )
        removed = materialize(removed, "removed")

    joined = docs.withColumn(hash_col, _row()).join(removed, hash_col, "left")
    joined = joined.withColumn(
        lines_col, F.when(F.col(numbers_col).isNotNull(), F.split("text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), numbers_col
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    output_columns = {
        "text": F.coalesce(deduped_text, "text"),
        "removed_lines": F.coalesce(numbers_col, F.array().cast("array<int>")),
        "removed_share": F.coalesce(share_col, F.lit(0.0)),
        "copied_share": F.coalesce(copied_col, F.lit(0.0)),
    }
    return joined.withColumns(output_columns).drop(
        hash_col, numbers_col, share_col, copied_col, lines_col
    )


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_duplicate_lines(
    docs: DataFrame, banding: LshBandingConfig, workspace: Workspace
) -> DataFrame:
    """Find the lines to remove from each document.

    Returns one row per affected document: its ``row`` hash, the sorted line numbers to remove, and
    the removed and copied fractions.
    """
    doc_text = batches.sanitize_text("text")
    document = F.struct(
        F.col("doc_id").isNull().alias("last"),
        "doc_id",
        _row().alias("row"),
        (F.length(doc_text) + 1).alias("length"),
    )
    lines = (
        docs.select(document.alias("document"), F.split(doc_text, "\n").alias("lines"))
        .select("document", F.posexplode("lines").alias("number", "text"))
        .where(F.btrim("text", F.lit(hashing.WHITE_SPACE.decode())) != "")
        .withColumns({"key": F.xxhash64("text"), "length": F.length("text") + 1})
    )
    occurrences = workspace.store(lines.drop("text"), "places")
    texts = lines.select("key", "text")
    shingler = partial(hashing.character_shingles, length=banding.shingle_chars)
    buckets = workspace.store(
        _find_shared_buckets(texts, occurrences.count(), banding), "buckets"
    )
    verifier = JaccardVerifier(
        workspace, shingler, banding.threshold, banding.texts_per_side, banding.crowd
    )

    position = F.struct("document.*", "number").alias("place")
    occurrences = occurrences.join(
        verifier.groups(texts, buckets), "key", "left"
    ).select(F.coalesce("root", "key").alias("root"), position, "length")
    clusters = occurrences.groupBy("root").agg(
        F.min("place").alias("first"), F.count("*").alias("lines")
    )
    clusters = mask_partitioning(clusters.where(F.col("lines") > 1), ["root"])
    return _aggregate_removed_lines(
        occurrences.join(clusters, "root").where(F.col("place") != F.col("first"))
    )


def _aggregate_removed_lines(duplicates: DataFrame) -> DataFrame:
    """Aggregate duplicate lines by document and source document, then roll up per document.

    ``place`` is the position of a duplicate line, and ``first`` is that of its first occurrence.
    """
    column_names = ["row", "number", "own", "source", "other", "length"]
    removed_lines = duplicates.select(
        "place.row",
        "place.number",
        "place.length",
        "first.row",
        "first.length",
        "length",
    )
    # Rows with the same id and text are one document, so count their lines only once.
    by_source = (
        removed_lines.toDF(*column_names)
        .distinct()
        .groupBy("row", "own", "source", "other")
    )
    by_source = by_source.agg(
        F.collect_list("number").alias("numbers"), F.sum("length").alias("lost")
    )
    copied_share = F.when(
        F.col("source") != F.col("row"), F.col("lost") / F.greatest("own", "other")
    )
    return by_source.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list("numbers"))),
        F.sum("lost") / F.max("own"),
        F.max(copied_share),
    )


def _find_shared_buckets(
    texts: DataFrame, num_lines: int, banding: LshBandingConfig
) -> DataFrame:
    """Return (``bucket``, ``key``) pairs for the LSH buckets that contain multiple distinct lines.

    Nearly all buckets contain a single line, so entries are shuffled as packed binary blocks rather
    than as rows. The number of partitions scales with the input to keep partition size bounded.
    """
    num_partitions = max(math.ceil(num_lines * banding.bands / _ENTRIES_PER_TASK), 1)

    def pack_entries(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_with_memory_release(record_batches):
            entries, partition_keys = _build_band_entries(batch, banding)
            partition_keys = (partition_keys % np.uint64(num_partitions)).astype(
                np.int32
            )
            order = np.argsort(partition_keys)
            entries, offsets = entries[order], hashing.run_offsets(
                partition_keys[order]
            )
            blocks = [block.tobytes() for block in np.split(entries, offsets[1:-1])]
            yield pa.record_batch(
                {"part": partition_keys[order][offsets[:-1]], "entries": blocks}
            )

    def find_collisions(blocks: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(blocks["entries"].to_pylist()), _ENTRY_DTYPE)
        entries = entries[np.argsort(entries["bucket"])]
        offsets = hashing.run_offsets(entries["bucket"])
        has_multiple_keys = np.not_equal(
            *[
                ufunc.reduceat(entries["key"], offsets[:-1])
                for ufunc in (np.minimum, np.maximum)
            ]
        )
        entries = entries[
            entries["shared"] | np.repeat(has_multiple_keys, np.diff(offsets))
        ]
        table = pa.table(
            {name: entries[name].astype(np.int64) for name in ("bucket", "key")}
        )
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    packed = texts.mapInArrow(pack_entries, "part int, entries binary")
    return packed.groupBy("part").applyInArrow(find_collisions, "bucket long, key long")


def _build_band_entries(
    batch: pa.RecordBatch, banding: LshBandingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band entries for a batch's distinct lines and the partition key of each entry.

    Only the first entry in a bucket needs to be co-located with entries from other batches. The
    rest are already known to collide, so they are partitioned by line key. This avoids skew by
    spreading a large bucket across all partitions.
    """
    keys, first_indices = np.unique(
        batch["key"].to_numpy().view(np.uint64), return_index=True
    )
    texts = batch["text"].take(first_indices)
    signatures = [
        hashing.minhash_signatures(
            *hashing.character_shingles(texts[start:stop], banding.shingle_chars),
            banding.bands * banding.rows,
        )
        for start, stop in batches.slice_bounds(
            batches.value_sizes(texts), _MINHASH_SLICE_SIZE
        )
    ]
    minhashes = np.concatenate(signatures).reshape(
        len(keys), banding.bands, banding.rows
    )
    buckets = np.arange(banding.bands, dtype=np.uint64) * hashing.HASH_STEP
    for row_index in range(banding.rows):
        buckets = hashing.mix64(buckets + minhashes[:, :, row_index])

    order = np.argsort(buckets, axis=None)
    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["bucket"], entries["key"] = (
        buckets.ravel()[order],
        keys[order // banding.bands],
    )
    same_as_previous = np.append(False, entries["bucket"][1:] == entries["bucket"][:-1])
    entries["shared"] = same_as_previous | np.roll(same_as_previous, -1)
    return entries, np.where(same_as_previous, entries["key"], entries["bucket"])
