"""Quality filters based on line and n-gram repetition within a text."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm import hashing
from aeromart.llm.batches import sizes_to_offsets, sanitize_text, with_computed_columns

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 5

# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al., 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a text must meet. Fractions are of its non-blank lines or its word characters."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_duplicate_lines: float = 0.30
    max_duplicate_line_chars: float = 0.20
    max_duplicate_ngram_chars: Mapping[int, float] = field(
        default_factory=NGRAM_LIMITS.copy
    )


def add_repetition_metrics(
    docs: DataFrame,
    thresholds: RepetitionThresholds = RepetitionThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each row, without a shuffle.

    Words are split on ASCII whitespace and lines on ``\\n``; both are compared exactly.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated five-word windows, including the first occurrence.
    - ``dup_line_share``, ``dup_line_char_share`` and ``dup_<n>gram_char_share``: the fraction of
      the text in lines or n-grams that occurred earlier in it. No character is counted twice.
    - ``base_failed``: too few words, or too many repeated words.
    - ``kept``: not ``base_failed``, and no fraction exceeds its threshold.

    A null or empty text gets 0 for every metric and is not kept. Texts are never truncated. Rows
    are evaluated independently, so duplicate rows get the same results. Other columns pass through,
    unless an output column of the same name replaces them. Empty input gives empty output.
    """
    limits = {
        "dup_line_share": thresholds.max_duplicate_lines,
        "dup_line_char_share": thresholds.max_duplicate_line_chars,
        **{
            _ngram_share_column(n): limit
            for n, limit in thresholds.max_duplicate_ngram_chars.items()
        },
    }
    schema = ", ".join(
        [f"{name} long" for name in _COUNT_COLUMNS] + [f"{n} double" for n in limits]
    )
    metrics_fn = partial(
        _compute_metrics,
        lengths=sorted({BASE_WINDOW, *thresholds.max_duplicate_ngram_chars}),
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    passes_filters = ~base_failed
    for name, limit in limits.items():
        passes_filters &= F.col(name) <= limit
    metrics_df = with_computed_columns(docs, sanitize_text(text), metrics_fn, schema)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def _ngram_share_column(length: int) -> str:
    return f"dup_{length}gram_char_share"


def _compute_metrics(texts: pa.Array, lengths: list[int]) -> dict[str, np.ndarray]:
    words = hashing.split(texts, hashing.WHITE_SPACE)
    lines = hashing.split(texts, b"\n")
    word_lengths = (
        words.ends - words.starts - _count_per_word(words, hashing.CONTINUATION_BYTES)
    )
    char_offsets = sizes_to_offsets(word_lengths)
    word_chars = np.diff(char_offsets[words.offsets])

    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_chars = char_offsets[end_word] - char_offsets[first_word]
    is_dup_line = np.zeros(len(line_chars), bool)
    is_dup_line[
        _find_duplicate_positions(
            _scope_hashes_by_text(lines.hashes(), lines.owners())
        )[1]
    ] = True
    n_dup_lines = hashing.run_sums(is_dup_line & (line_chars > 0), lines.offsets)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_chars,
        "n_symbols": hashing.run_sums(_count_per_word(words, SYMBOLS), words.offsets),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": _share(
            n_dup_lines, hashing.run_sums(line_chars > 0, lines.offsets)
        ),
        "dup_line_char_share": _share(
            hashing.run_sums(line_chars * is_dup_line, lines.offsets), word_chars
        ),
    }

    text_indices = words.owners()
    hashes = words.hashes()
    # An n-gram can only repeat if its prefix does, so each length prunes candidates for the next.
    starts = np.arange(len(hashes))
    for length in lengths:
        starts = starts[starts + length <= words.offsets[text_indices[starts] + 1]]
        ngram_hashes = hashing.rolling_hashes(hashes, length)[starts]
        all_dups, later_dups = _find_duplicate_positions(
            _scope_hashes_by_text(ngram_hashes, text_indices[starts])
        )
        covered = _covered_positions(starts[later_dups], length)
        metrics[_ngram_share_column(length)] = _share(
            np.bincount(text_indices[covered], word_lengths[covered], len(texts)),
            word_chars,
        )
        starts = starts[all_dups]
        if length == BASE_WINDOW:
            covered = _covered_positions(starts, length)
            metrics["n_repeat_words"] = np.bincount(
                text_indices[covered], minlength=len(texts)
            )
    return metrics


def _count_per_word(words: hashing.Spans, target_bytes: bytes) -> np.ndarray:
    positions = np.flatnonzero(hashing.byte_mask(words.data, target_bytes))
    word_indices = np.searchsorted(words.starts, positions, "right") - 1
    return np.bincount(word_indices, minlength=len(words.starts))


def _scope_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes + hashing.mix64(text_indices.view(np.uint64))


def _find_duplicate_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicate values, with and without their first occurrences."""
    sorted_hashes = np.sort(hashes)
    positions, group_ids = hashing.find_in_sorted(
        hashes, np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    return positions, np.delete(positions, np.unique(group_ids, return_index=True)[1])


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct positions covered by the windows. ``starts`` must be ascending."""
    window_offsets = np.arange(length)
    gaps = np.diff(starts, append=starts[-1:] + length)
    return (starts[:, None] + window_offsets)[window_offsets < gaps[:, None]]


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
