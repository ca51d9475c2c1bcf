"""Collocation mining: find phrases whose parts rarely occur separately.

The corpus is split into blocks, and each block is dictionary-encoded as a sequence of word indices.
``census`` supplies each block with the corpus-wide counts of its words, which are then re-encoded
as ranks by descending frequency. Adjacent ranks are counted with ``pair_tiles``. The frequent pairs
are ranked in turn to form the next sequence, in which two adjacent bigrams overlap to make a
trigram, and so on. A phrase is never more frequent than its parts, so this pruning misses nothing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm import batches, hashing
from aeromart.llm.census import KEYS_PER_PARTITION, RUNS_SCHEMA, Census
from aeromart.llm.pair_tiles import count_pairs
from aeromart.operators.ordered import sort_within_groups, total
from aeromart.storage.scratch import Workspace, materialize, eager_shuffle_cleanup

BLOCK_BYTES = 4 << 20
UNKNOWN_LANGUAGE = "und"

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SPACES = b" \t"
_SCORE_SCALE = 2_000_000

# Sentinel in a sequence for the end of a segment, or for a word or phrase too rare to extend.
_GAP_ID = -1
# A block's ``sequence`` holds indices into ``names``, its dictionary of words or phrase ids.
_BLOCK_SCHEMA = "block long, names binary, sequence binary, size long"
_ID_BYTES = 8


@dataclass(frozen=True)
class PhraseConfig:
    """Criteria for selecting phrases.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    dropped if a longer one that contains it accounts for at least ``nested_percent`` percent of its
    occurrences. The ``top`` phrases are kept per language, or all of them if ``top`` is None.
    """

    max_words: int = 4
    min_count: int = 30
    nested_percent: int = 80
    top: int | None = 2000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a phrase needs at least two words and one occurrence")


def mine_phrases(
    docs: DataFrame,
    config: PhraseConfig = PhraseConfig(),
    block_bytes: int = BLOCK_BYTES,
    keys_per_part: int = KEYS_PER_PARTITION,
) -> DataFrame:
    """Return the collocations of each language in ``docs`` (``text``, ``lang``), with exact counts.

    Text is ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, and tokenized on
    spaces and tabs. A phrase never spans segments, but its occurrences may overlap. Each output row
    has ``lang``, a 1-based ``rank``, the ``phrase``, its count ``a``, and the language's total word
    count ``n``. Splitting a phrase in two gives parts with counts ``l`` and ``r``, and ``score`` is
    their Dice coefficient in millionths, rounded down. The lowest-scoring split is used, with ties
    going to the first. Phrases are ranked by descending score, descending count, then ascending
    phrase.

    Null or empty text has no words, and a null language becomes ``und``. Texts and words are never
    truncated, and duplicate rows are counted each time. Other columns, including ids, are ignored.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        blocks = workspace.store(
            _build_word_blocks(docs, block_bytes),
            "words",
            **batches.LARGE_ROW_PARQUET_OPTIONS,
        )
        lang_totals = (
            blocks.select(F.inline("languages"))
            .groupBy("lang")
            .agg(F.sum("n").alias("n"))
        )
        lang_totals, ngram_dfs = workspace.store(lang_totals, "languages"), []
        for ngram_size in range(1, config.max_words + 1):
            max_keys = blocks.agg(F.sum("size")).first()[0] or 0
            key_width = 2 * _ID_BYTES if ngram_dfs else None
            level = _NgramLevel(
                Census.sized(
                    spark, max_keys, config.min_count, key_width, keys_per_part
                )
            )
            totals = level.census.add_up(
                blocks.mapInArrow(level.runs, RUNS_SCHEMA), workspace
            )
            decoded_df = (
                _decode_frequent_phrases(totals.frequent, ngram_dfs[-1])
                if ngram_dfs
                else _decode_frequent_words(totals.frequent)
            )
            ngram_dfs.append(workspace.store(decoded_df, "frequent"))
            if ngram_size < config.max_words:
                ranked_blocks = totals.tell(blocks, level.ranked, _BLOCK_SCHEMA)
                ranked_blocks = workspace.store(
                    ranked_blocks, "ranks", **batches.LARGE_ROW_PARQUET_OPTIONS
                )
                workspace.release(blocks, totals.stored)
                blocks = ranked_blocks

        frequent_df = reduce(DataFrame.union, ngram_dfs).drop("id")
        scored_df = workspace.store(_scored(frequent_df, config), "scored")
        result = _with_rank(scored_df, config.top).join(lang_totals, "lang")
        columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        return materialize(result.select(columns), "phrases")


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Encode documents as blocks whose ``names`` hold one ``<hex lang> <word>`` entry per line."""

    def encode_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, rows in batches.iter_numbered_slices(
            record_batches, "text", block_bytes
        ):
            spans = hashing.split(
                pc.ascii_lower(rows["text"]), _SEGMENT_DELIMITERS + _SPACES
            )
            if len(spans.starts):
                yield _encode_word_block(
                    block_id, spans, rows["lang"].dictionary_encode()
                )

    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts_df = docs.select(lang, batches.sanitize_text("text").alias("text"))
    return texts_df.mapInArrow(
        encode_blocks,
        f"{_BLOCK_SCHEMA}, languages array<struct<lang: string, n: long>>",
    )


def _encode_word_block(
    block_id: int, spans: hashing.Spans, langs: pa.DictionaryArray
) -> pa.RecordBatch:
    words = spans.values().dictionary_encode()
    lang_indices = langs.indices.to_numpy().astype(np.int64)[spans.owners()]
    lang_word_keys = pa.array(
        lang_indices << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    distinct_keys = lang_word_keys.dictionary.to_numpy()
    languages = langs.dictionary.to_pylist()
    prefixes = pa.array([lang.encode().hex().encode() for lang in languages])
    vocabulary = pc.binary_join_element_wise(
        prefixes.take(distinct_keys >> 32),
        words.dictionary.take(distinct_keys & 0xFFFFFFFF),
        b" ",
    )

    segment_ends = np.flatnonzero(hashing.byte_mask(spans.data, _SEGMENT_DELIMITERS))
    gap_positions = np.union1d(
        np.searchsorted(spans.starts, segment_ends), spans.offsets
    )
    sequence = np.insert(lang_word_keys.indices.to_numpy(), gap_positions, _GAP_ID)
    word_counts = np.bincount(lang_indices, minlength=len(languages)).tolist()
    row = _block_row(
        block_id, b"\n".join(vocabulary.to_pylist()), sequence, len(vocabulary)
    )
    row["languages"] = [
        {"lang": lang, "n": n} for lang, n in zip(languages, word_counts)
    ]
    return pa.RecordBatch.from_pylist([row])


def _block_row(
    block_id: int, vocabulary: bytes, sequence: np.ndarray, max_keys: int
) -> dict:
    """Build a block row. ``max_keys`` is an upper bound on the distinct keys it will produce."""
    sequence = sequence.astype("<i4").tobytes()
    return {
        "block": block_id,
        "names": vocabulary,
        "sequence": sequence,
        "size": max_keys,
    }


class _BlockCounts(NamedTuple):
    """A block's distinct ``keys``, their ``counts``, and the key starting at each position."""

    keys: pa.Array
    counts: np.ndarray
    sequence: np.ndarray


@dataclass(frozen=True)
class _NgramLevel:
    """Executor-side processing for n-grams of one length. A key width of None means unigrams."""

    census: Census

    def runs(self, block_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in block_batches:
            for i in range(len(batch)):
                (block,) = batch[i : i + 1].to_pylist()
                block_counts = self._tally(block)
                yield self.census.runs(
                    block["block"], block_counts.keys, block_counts.counts
                )

    def ranked(self, blocks: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Re-encode the block as a sequence of frequent n-grams, ranked by descending frequency."""
        (block,) = blocks.to_pylist()
        block_counts = self._tally(block)
        key_stats = self.census.heard(block_counts.keys, global_counts)
        ids, totals = key_stats["id"], key_stats["total"]
        frequent_indices = np.flatnonzero(totals)
        frequent_indices = frequent_indices[np.argsort(-totals[frequent_indices])]
        # Add a trailing entry so that a gap, which indexes as -1, stays a gap.
        ranks = np.full(len(ids) + 1, _GAP_ID, np.int32)
        ranks[frequent_indices] = np.arange(len(frequent_indices))
        sequence = ranks[block_counts.sequence]

        # Only runs of two or more can be extended. Keep one gap after each as a separator.
        starts = _pair_starts(sequence)
        keep_mask = np.zeros(len(sequence), bool)
        keep_mask[starts] = keep_mask[starts + 1] = keep_mask[starts + 2] = True
        vocabulary = ids[frequent_indices].astype("<i8").tobytes()
        row = _block_row(block["block"], vocabulary, sequence[keep_mask], len(starts))
        return pa.Table.from_pylist([row])

    def _tally(self, block: dict) -> _BlockCounts:
        sequence = np.frombuffer(block["sequence"], "<i4")
        if self.census.width is None:
            words = pc.split_pattern(pa.array([block["names"]]), b"\n").flatten()
            return _BlockCounts(words, np.bincount(sequence - _GAP_ID)[1:], sequence)
        starts = _pair_starts(sequence)
        ids = np.frombuffer(block["names"], np.int64)
        pairs = count_pairs(sequence[starts], sequence[starts + 1])
        keys = np.stack([ids[pairs.left], ids[pairs.right]], axis=1).tobytes()
        pair_indices = np.full(len(sequence), _GAP_ID, np.int32)
        pair_indices[starts] = pairs.numbers
        return _BlockCounts(
            batches.to_fixed_width_array(keys, self.census.width),
            pairs.counts,
            pair_indices,
        )


def _pair_starts(sequence: np.ndarray) -> np.ndarray:
    is_token = sequence != _GAP_ID
    return np.flatnonzero(is_token[:-1] & is_token[1:])


def _decode_frequent_words(frequent_df: DataFrame) -> DataFrame:
    """Return the ``id``, ``lang``, ``words`` and count ``a`` of each frequent word."""
    lang, word = (
        F.split_part(F.col("key").cast("string"), F.lit(" "), F.lit(n)) for n in (1, 2)
    )
    return frequent_df.select(
        "id",
        F.unhex(lang).cast("string").alias("lang"),
        F.array(word).alias("words"),
        F.col("total").alias("a"),
    )


def _decode_frequent_phrases(
    frequent_df: DataFrame, prev_level_df: DataFrame
) -> DataFrame:
    """Decode keys that hold the ids of two overlapping n-grams from ``prev_level_df``.

    The result has the same schema as :func:`_decode_frequent_words`.
    """
    heads_df = prev_level_df.select(F.col("id").alias("head"), "lang", "words")
    tails_df = prev_level_df.select(
        F.col("id").alias("tail"), F.slice("words", -1, 1).alias("last")
    )
    pairs_df = frequent_df.withColumns(
        {"head": _extract_id_from_key(0), "tail": _extract_id_from_key(1)}
    )
    return (
        pairs_df.join(heads_df, "head")
        .join(tails_df, "tail")
        .select(
            "id",
            "lang",
            F.concat("words", "last").alias("words"),
            F.col("total").alias("a"),
        )
    )


def _extract_id_from_key(idx: int) -> Column:
    """Extract the id at position ``idx`` from the binary ``key`` column.

    Ids are little-endian because Arrow's hash tables degenerate on leading zero bytes.
    """
    byte_positions = range((idx + 1) * _ID_BYTES, idx * _ID_BYTES, -1)
    hex_digits = F.hex(
        F.concat(*[F.substring("key", position, 1) for position in byte_positions])
    )
    return F.conv(hex_digits, 16, 10).cast("long")


def _scored(frequent_df: DataFrame, config: PhraseConfig) -> DataFrame:
    """Drop candidates subsumed by a longer one and score the rest by their lowest-scoring split."""
    num_words = F.size("words")
    candidates_df = frequent_df.where(num_words > 1)
    subphrases_df = (
        candidates_df.where(num_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), num_words - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), num_words - F.col("length") + 1))
        )
        .groupBy(
            "lang", F.slice("words", F.col("start"), F.col("length")).alias("words")
        )
        .agg(F.max("a").alias("longer"))
    )
    is_nested = _to_decimal("longer") * 100 >= _to_decimal("a") * config.nested_percent
    non_nested_df = candidates_df.join(subphrases_df, ["lang", "words"], "left").where(
        ~is_nested.eqNullSafe(True)
    )

    split_point = F.col("cut")
    splits_df = non_nested_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    ).withColumns(
        {
            "first": F.slice("words", 1, split_point),
            "rest": F.slice("words", split_point + 1, num_words),
        }
    )
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        splits_df = splits_df.join(
            frequent_df.toDF("lang", part_col, count_col), ["lang", part_col]
        )
    score = F.call_function(
        "div", _to_decimal("a") * _SCORE_SCALE, _to_decimal("l") + _to_decimal("r")
    )
    min_score_df = splits_df.groupBy(
        "lang", F.array_join("words", " ").alias("phrase"), "a"
    ).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    return min_score_df.select("lang", "phrase", "a", "weakest.*").drop("cut")


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(20, 0)")


def _with_rank(scored_df: DataFrame, top_n: int | None) -> DataFrame:
    """Add each phrase's ``rank`` within its language and keep the ``top_n``, if given.

    The sort is range-partitioned, so no single task has to sort a whole language.
    """
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    ranked_df = (
        sort_within_groups(scored_df, ["lang"], order_by)
        .with_running(before=total(F.lit(1)))
        .rows
    )
    ranked_df = ranked_df.withColumn("rank", F.col("before") + 1)
    return ranked_df if top_n is None else ranked_df.where(F.col("rank") <= top_n)
