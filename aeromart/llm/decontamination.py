"""Detect and remove benchmark text in training documents using only built-in Spark functions.

Only the 8-byte hashes of the benchmark's windows (word n-grams) are broadcast. Each document is
tokenized once and its windows are looked up map-side, so only those with a matching hash are
shuffled for word-by-word verification. An item shorter than a window is checked only at positions
where its first word occurs.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import spare_name
from aeromart.llm.hashing import PUNCTUATION
from aeromart.storage.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because
# Java's regex engine tests single characters in one step, but tests ranges sequentially.
_SEPARATORS = "".join(rf"\x{code:02X}" for code in PUNCTUATION)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_AND_SEPARATOR_PATTERN = f"{_WORD_PATTERN}[{_SEPARATORS}]*"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Annotate ``docs`` (``doc_id``, ``text``) with their overlap with ``benchmark`` items.

    The benchmark has ``item_id`` and ``text``. Texts are compared word by word, with only A to Z
    lowercased. A window is ``window_size`` consecutive words of an item, or all of a shorter item.
    If there are more than ``broadcast_hashes`` windows, they are hashed into buckets of about that
    size and the corpus is scanned once per bucket. The added columns are:

    - ``n_words``, and ``hit_words``: the sorted, 1-based positions of the words in any match.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings.
    - ``contaminated``: whether there is any match.

    A null or empty text has no words, in either table. An item with a null id can match but is not
    listed. Texts are never truncated. A document's result depends only on its text, so null ids and
    duplicate rows are allowed. Existing columns with the same names are replaced. An empty
    benchmark matches nothing, and empty ``docs`` produce empty output.
    """
    matches_df = _match_documents(
        docs, benchmark, window_size, broadcast_hashes, every_document=True
    )
    temp_names = [spare_name(name) for name in matches_df.columns]
    match_id, match_digest, n_words, hit_words, item_ids = map(F.col, temp_names)
    # Compute the digest before the join so the text is shuffled only if it is needed downstream.
    digest_col = spare_name("digest")
    join_condition = F.col("doc_id").eqNullSafe(match_id) & (
        F.col(digest_col) == match_digest
    )
    joined_df = docs.withColumn(digest_col, F.xxhash64("text")).join(
        matches_df.toDF(*temp_names), join_condition
    )
    result_columns = {
        "n_words": n_words,
        "hit_words": hit_words,
        "item_ids": item_ids,
        "contaminated": F.size(hit_words) > 0,
    }
    return joined_df.withColumns(result_columns).drop(digest_col, *temp_names)


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that :func:`find_contamination` does not flag."""
    id_col = spare_name("doc_id")
    digest_col = spare_name("digest")
    matches_df = _match_documents(
        docs, benchmark, window_size, broadcast_hashes, every_document=False
    )
    # Materialize first so Spark can broadcast a small result and avoid shuffling the texts.
    matches_df = materialize(
        matches_df.select("doc_id", "digest").toDF(id_col, digest_col), "contaminated"
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(id_col))
    return docs.join(
        matches_df, same_id & (F.xxhash64("text") == F.col(digest_col)), "left_anti"
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Run :func:`find_contamination` and remove the matched words from ``text``.

    The separators after each matched word are removed with it. The rest of the text is preserved
    exactly, and a null text stays null.
    """
    annotated_df = find_contamination(docs, benchmark, **options)
    words_col = spare_name("words")
    annotated_df = annotated_df.withColumn(
        words_col,
        F.when(
            F.col("contaminated"),
            F.regexp_extract_all("text", F.lit(_WORD_AND_SEPARATOR_PATTERN), 0),
        ),
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(1), F.size(words_col)), "hit_words"
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(
            F.transform(
                clean_positions, lambda position: F.element_at(words_col, position)
            ),
            "",
        ),
    )
    return annotated_df.withColumn("text", F.coalesce(clean_text, "text")).drop(
        words_col
    )


def _tokenize_words() -> Column:
    text = F.coalesce("text", F.lit(""))
    # For ASCII-only text, lower() gives the same result as translate() and is much faster.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words")


def _benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Return each distinct ``window`` with the ``items`` that contain it and its ``hash``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), _tokenize_words()
    ).where(F.size("words") > 0)
    last_start = F.greatest(F.size("words") - length + 1, F.lit(1))
    return (
        items_df.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("words", F.col("start"), length).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _match_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    broadcast_hashes: int,
    every_document: bool,
) -> DataFrame:
    """Return each document's id, text digest, word count, matched word positions and item ids.

    Only documents with a match are returned, unless ``every_document`` is set.
    """
    windows_df, num_windows = materialize_with_metric(
        _benchmark_windows(benchmark, window_size), "windows", F.count("*")
    )
    if (num_passes := math.ceil(num_windows / broadcast_hashes)) <= 1:
        candidates_df = _find_candidate_matches(
            docs, windows_df, window_size, every_document
        )
    else:
        # Run the jobs sequentially so that only one bucket of hashes is in use at a time.
        buckets = [
            windows_df.where(F.pmod("hash", F.lit(num_passes)) == i)
            for i in range(num_passes)
        ]
        scans = [
            _find_candidate_matches(
                docs, bucket, window_size, every_document and bucket is buckets[0]
            )
            for bucket in buckets
        ]
        candidates_df = reduce(
            DataFrame.union, [materialize(scan, "suspects") for scan in scans]
        )

    # Use >= and <= because Spark would add an equality predicate to the join key.
    is_exact_match = (F.col("seen") >= F.col("window")) & (
        F.col("seen") <= F.col("window")
    )
    join_condition = (F.col("key") == F.col("hash")) & is_exact_match
    matches_df = candidates_df.join(
        windows_df, join_condition, "left" if every_document else "inner"
    )
    end = (F.col("start") + F.size("window") - 1).alias("end")
    spans = F.collect_set(F.when(F.col("window").isNotNull(), F.struct("start", end)))
    positions = F.transform(spans, lambda span: F.sequence(span["start"], span["end"]))
    return matches_df.groupBy("doc_id", "digest", "n_words").agg(
        _distinct_values(positions).alias("words"),
        _distinct_values(F.collect_set("items")).alias("items"),
    )


def _find_candidate_matches(
    docs: DataFrame, windows_df: DataFrame, window_size: int, every_document: bool
) -> DataFrame:
    """Return the n-grams (``seen``) whose hash (``key``) matches a window, with their ``start``.

    If ``every_document`` is set, also emit a row for each document's first word, match or not.
    """
    positions_df = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), _tokenize_words()
    )
    positions_df = positions_df.select(
        "*", F.posexplode_outer("words").alias("index", "word")
    )
    positions_df = _explode_window_lengths(
        positions_df, windows_df.where(F.size("window") < window_size), window_size
    )

    start = F.coalesce("index", F.lit(0)) + 1
    ngram = F.slice("words", start, F.col("length"))
    is_candidate = F.col("hash").isNotNull()
    hashes_df = F.broadcast(windows_df.select("hash"))
    joined_df = positions_df.join(hashes_df, F.xxhash64(ngram) == F.col("hash"), "left")
    is_first = (start == 1) & (F.col("length") == window_size)
    return joined_df.where(
        is_candidate | is_first if every_document else is_candidate
    ).select(
        "doc_id",
        "digest",
        F.size("words").cast("long").alias("n_words"),
        start.alias("start"),
        F.when(is_candidate, ngram).alias("seen"),
        F.coalesce("hash", F.xxhash64("doc_id", "digest")).alias("key"),
    )


def _explode_window_lengths(
    positions_df: DataFrame, short_windows_df: DataFrame, window_size: int
) -> DataFrame:
    """Emit one row per n-gram ``length`` to check at each ``word``.

    The lengths are ``window_size`` and those of the shorter items that start with that word.
    """
    if short_windows_df.isEmpty():
        return positions_df.withColumn("length", F.lit(window_size))
    lengths = F.array_append(F.collect_set(F.size("window")), window_size).alias(
        "lengths"
    )
    first_words_df = short_windows_df.groupBy(
        F.xxhash64(F.get("window", 0)).alias("opener")
    ).agg(lengths)
    positions_df = positions_df.join(
        F.broadcast(first_words_df), F.xxhash64("word") == F.col("opener"), "left"
    )
    return positions_df.withColumn(
        "length", F.explode(F.coalesce("lengths", F.array(F.lit(window_size))))
    )


def _distinct_values(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
