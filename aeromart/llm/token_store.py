"""Store training token ids as ORC, in document order.

A store is a directory with two tables. ``tokens`` has one row per document, range-partitioned into
shards by ``doc_id``. ORC compresses the ids with integer run-length encoding and splits each shard
into stripes that tasks read in parallel. A row index and Bloom filters on ``doc_id`` let lookups
skip unrelated data. ``shards`` holds the global token offset of each shard.
"""

import json
import os
import string
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeromart.llm import batches, chunks
from aeromart.llm.hashing import WHITE_SPACE, byte_mask
from aeromart.storage.files import join_path
from aeromart.storage.scratch import eager_shuffle_cleanup

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long"

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_VISIBLE_ASCII = _ALPHANUMERIC + string.punctuation.encode()
_CLAUSE_DELIMITERS = b",.;:!?"
# The tokenizers library allocates a large object per chunk; a few hundred fit in the CPU cache.
_CHUNKS_PER_CALL = 256


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    stripe_bytes: int = 32 * 1024 * 1024,
    index_stride: int = 1000,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) into a new store, appending ``eos_id`` to each.

    ``tokenizer_file`` is a definition for the tokenizers library and is read only on the driver.
    No special tokens are added, and texts are never truncated or padded.

    A null or empty text is stored as just ``eos_id``. Null document ids sort first. Rows with the
    same id, including exact duplicates, are all kept and ordered by text hash. Other columns are
    ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = batches.broadcast_per_worker(
        spark, Path(tokenizer_file).read_text("utf-8"), text_encoder
    )

    def encode_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in shard:
            sizes = batches.value_sizes(batch["text"])
            for start, stop in batches.slice_bounds(sizes, chunks.SLICE_SIZE):
                rows = batch[start:stop]
                ids = get_encoder()(rows["text"])
                end_offsets = np.cumsum(batches.value_sizes(ids))
                offsets = batches.sizes_to_offsets(batches.value_sizes(ids) + 1)
                ids_with_eos = batches.to_list_array(
                    np.insert(ids.flatten().to_numpy(), end_offsets, eos_id), offsets
                )
                columns = {
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                passthrough = {name: rows[name] for name in ("doc_id", "shard")}
                yield pa.record_batch({**passthrough, **columns, "ids": ids_with_eos})
                tokens_written += offsets[-1]

    # Salt with the source partition id so that even heavily duplicated rows can span shards.
    texts = docs.select(
        F.col("doc_id").cast("long"), batches.sanitize_text("text").alias("text")
    )
    sorted_docs = (
        texts.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", F.spark_partition_id().alias("shard"), "text")
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    with eager_shuffle_cleanup(spark):
        sorted_docs.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(
            **orc_options
        ).orc(join_path(path, "tokens"))

    # One row per shard, so the window is small. This table is written last and completes the store.
    totals = (
        _read_token_table(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
    )
    start = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    totals.select("shard", start.alias("shard_start")).write.orc(
        join_path(path, "shards")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``ids``, ``n_tokens`` and ``start``, its global token offset.

    Filters on ``doc_id`` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(join_path(path, "shards"))
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    tokens = _read_token_table(spark, path).join(F.broadcast(shards), "shard")
    return tokens.select("doc_id", start, "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""

    def compute_checksums(ids: pa.Array) -> dict[str, list[int]]:
        values = ids.flatten().to_numpy().astype("<u4")
        bounds = pairwise(batches.sizes_to_offsets(batches.value_sizes(ids)))
        return {"ids_crc32": [zlib.crc32(values[start:stop]) for start, stop in bounds]}

    return batches.with_computed_columns(
        tokens, F.col("ids"), compute_checksums, "ids_crc32 long"
    )


def text_encoder(definition: str) -> chunks.ChunkEncoder:
    """Build a batch encoder whose ids exactly match those from tokenizing each text separately."""
    # Spark gives a task one core; the library would otherwise start a thread for every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(unique_chunks: pa.Array) -> pa.ListArray:
        parts = [chunks.to_token_id_array([])]
        for start in range(0, len(unique_chunks), _CHUNKS_PER_CALL):
            texts = unique_chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            parts.append(
                chunks.to_token_id_array([encoding.ids for encoding in encodings])
            )
        return pa.concat_arrays(parts)

    if _supports_byte_level_splits(json.loads(definition)):
        return chunks.ChunkEncoder(_find_byte_level_splits, encode)
    return chunks.ChunkEncoder(lambda data: np.zeros(len(data), bool), encode)


def _supports_byte_level_splits(definition: dict) -> bool:
    """Return whether :func:`_find_byte_level_splits` is safe for this tokenizer.

    Unsupported tokenizers receive whole texts.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(WHITE_SPACE + _CLAUSE_DELIMITERS)
            for token in definition["added_tokens"]
        )
    )


def _find_byte_level_splits(data: bytes) -> np.ndarray:
    """Return a mask of positions where the ByteLevel regex starts a new word in any context."""
    is_split = np.zeros(len(data), bool)
    is_split[1:] = (
        byte_mask(data, _VISIBLE_ASCII)[:-1] & byte_mask(data, WHITE_SPACE)[1:]
    )
    is_split[1:] |= (
        byte_mask(data, _ALPHANUMERIC)[:-1] & byte_mask(data, _CLAUSE_DELIMITERS)[1:]
    )
    # U+00C0 to U+07FF (UTF-8 lead bytes 0xC3 to 0xDF) contains no whitespace either, so it is also
    # safe to split before a space that follows one of those characters.
    byte_values = np.frombuffer(data, np.uint8)
    is_split[2:] |= (
        (byte_values[:-2] >= 0xC3)
        & (byte_values[:-2] <= 0xDF)
        & (byte_values[2:] == ord(" "))
    )
    return is_split


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(join_path(path, "tokens"))
