"""Per-word log-odds ratios between toxic and clean text, with hierarchical Dirichlet smoothing.

A word's toxic rate is shrunk towards the rate of its 6-byte prefix, which is shrunk towards that of
its 4-byte prefix, and in turn towards the global rate (MacKay and Peto, 1995). Rare and unseen
words therefore back off to their stem, and words with an unseen stem score 0. Counts are stored in
a fixed-size table using feature hashing, so no word is dropped regardless of vocabulary size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aeromart.llm import batches, hashing

NUM_HASH_SLOTS = 1 << 21
STEM_BYTES = (4, 6)
# The weight of each prior, as a pseudo-count. Each distinct word counts once per document.
PRIOR_COUNT = 10

_NUM_STRIPES = 16


class Vocabulary(NamedTuple):
    """The distinct words of each text in a batch. Token i maps to entry ``entries[i]``.

    For each entry, ``owners`` holds the index of its text and ``slots`` holds one hash slot per
    level: each stem, then the full word. ``reaches`` is a mask of the levels that apply, which are
    those that cover more of the word than the previous level.
    """

    words: hashing.Spans
    entries: np.ndarray
    owners: np.ndarray
    slots: np.ndarray
    reaches: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Vocabulary":
        """Build a vocabulary by lowercasing ``texts`` and splitting on non-alphanumeric ASCII."""
        words = hashing.split(pc.utf8_lower(texts), hashing.PUNCTUATION)
        text_indices = words.owners()
        hashes = words.hashes()
        encoded = pa.array(
            hashes + hashing.mix64(text_indices.view(np.uint64))
        ).dictionary_encode()
        entries = encoded.indices.to_numpy()
        token_indices = np.empty(len(encoded.dictionary), np.int64)
        token_indices[entries] = np.arange(len(entries))
        distinct_words = words._replace(
            starts=words.starts[token_indices], ends=words.ends[token_indices]
        )
        level_hashes = np.stack(
            [*map(distinct_words.hashes, STEM_BYTES), hashes[token_indices]], axis=1
        )
        slots = hashing.mix64(
            level_hashes + np.arange(level_hashes.shape[1], dtype=np.uint64)
        ) % np.uint64(NUM_HASH_SLOTS)
        level_mask = (distinct_words.ends - distinct_words.starts)[:, None] > (
            0,
            *STEM_BYTES,
        )
        return cls(
            words,
            entries,
            text_indices[token_indices],
            slots.view(np.int64),
            level_mask,
        )


class WordCounts(NamedTuple):
    """Per-slot counts (``uses``) and word ``totals`` for clean (row 0) and toxic (row 1) text."""

    uses: np.ndarray
    totals: np.ndarray

    def log_odds(
        self, vocabulary: Vocabulary, training_label: int | None = None
    ) -> np.ndarray:
        """Return the log-odds ratio of each token between toxic and clean text.

        If the texts were counted as training examples, pass their label as ``training_label`` to
        get leave-one-out scores.
        """
        counts = self.uses[:, vocabulary.slots].astype(np.float64)
        if training_label is not None:
            counts[training_label] -= _own_text_counts(vocabulary)
        base_rate = (self.totals[1] + 1) / (self.totals.sum() + 2)
        toxic_rate = np.full(len(vocabulary.slots), base_rate)
        for clean, toxic, level_mask in zip(
            counts[0].T, counts[1].T, vocabulary.reaches.T
        ):
            posterior = (toxic + PRIOR_COUNT * toxic_rate) / (
                clean + toxic + PRIOR_COUNT
            )
            toxic_rate = np.where(level_mask, posterior, toxic_rate)
        return np.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)[
            vocabulary.entries
        ]


def _own_text_counts(vocabulary: Vocabulary) -> np.ndarray:
    """Return the count that each entry's own text contributed to each of the entry's slots."""
    text_slot_keys = vocabulary.owners[:, None] * NUM_HASH_SLOTS + vocabulary.slots
    codes = pa.array(text_slot_keys.ravel()).dictionary_encode().indices.to_numpy()
    return np.bincount(codes, vocabulary.reaches.ravel())[codes].reshape(
        text_slot_keys.shape
    )


def count_words(examples: DataFrame) -> WordCounts:
    """Count words in ``examples`` (``text``, ``toxic``) by summing per-partition count tables."""
    # The column after the last slot holds the totals.
    shape = (2, NUM_HASH_SLOTS + _NUM_STRIPES)

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, np.int32)
        for _, batch in batches.iter_numbered_slices(
            record_batches, "text", batches.SLICE_SIZE
        ):
            vocabulary = Vocabulary.of(batch["text"])
            labels = batch["toxic"].to_numpy()[vocabulary.owners]
            flat_indices = (labels[:, None] * shape[1] + vocabulary.slots)[
                vocabulary.reaches
            ]
            np.add.at(table.ravel(), flat_indices, np.int32(1))
            table[:, NUM_HASH_SLOTS] += np.bincount(labels, minlength=2)
        if table.any():
            stripes = [stripe.tobytes() for stripe in table.reshape(_NUM_STRIPES, -1)]
            yield pa.record_batch({"stripe": np.arange(_NUM_STRIPES), "uses": stripes})

    def sum_stripes(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in record_batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["uses"]):
                sums[stripe] = sums.get(stripe, 0) + np.frombuffer(
                    counts.as_buffer(), np.int32
                )
        for stripe, counts in sums.items():
            yield pa.record_batch({"stripe": [stripe], "uses": [counts.tobytes()]})

    schema = "stripe long, uses binary"
    table = np.zeros(shape, np.int32)
    partial_counts = examples.mapInArrow(count_partition, schema).repartition(
        _NUM_STRIPES, "stripe"
    )
    for stripe, counts in partial_counts.mapInArrow(sum_stripes, schema).collect():
        table.reshape(_NUM_STRIPES, -1)[stripe] = np.frombuffer(counts, np.int32)
    return WordCounts(
        table[:, :NUM_HASH_SLOTS], table[:, NUM_HASH_SLOTS].astype(np.int64)
    )
