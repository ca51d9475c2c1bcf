"""Exact corpus-wide key counts, returned to every block that contains the key.

Each block pre-aggregates its own keys, then hash-partitions the distinct keys into packed runs
rather than rows, so even the most frequent key is shuffled only once per block. Each partition sums
its runs and emits a response for each run. Counts are never broadcast or collected to the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm import batches, hashing
from aeromart.storage.scratch import Workspace

KEYS_PER_PARTITION = 1 << 21
RUNS_SCHEMA = (
    "part int, block long, first long, keys binary, counts binary, marks binary"
)

_KEY_TERMINATOR = b"\n"
_SUMS_SCHEMA = "block long, answers binary, id long, key binary, total long"


class KeyTotals(NamedTuple):
    """The ``id``, ``key`` and ``total`` of each frequent key, plus the per-block responses."""

    stored: DataFrame

    @property
    def frequent(self) -> DataFrame:
        """Return one row per key that meets the minimum count."""
        return self.stored.where(F.col("id").isNotNull()).select("id", "key", "total")

    def tell(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup ``df`` with the responses by ``block`` and apply ``func`` to each group.

        ``func`` receives the block's rows and its responses, which ``Census.heard`` decodes.
        """
        responses_df = self.stored.where(F.col("block").isNotNull()).select(
            "block", "answers"
        )
        cogrouped = df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, responses: func(rows, responses), schema
        )


@dataclass(frozen=True)
class Census:
    """A distributed count of keys that are ``width`` bytes long, or else contain no line feed.

    A key is frequent if its total is at least ``least``, and each frequent key gets a unique id.
    Blocks may also attach ``marks`` integers to each key and get back the maximum of each.
    """

    parts: int
    least: int
    width: int | None = None
    marks: int = 0

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        max_keys: int,
        least: int,
        width: int | None = None,
        keys_per_partition: int = KEYS_PER_PARTITION,
    ) -> "Census":
        """Create a census with enough partitions for all cores and for ``max_keys`` sent keys."""
        num_partitions = max(
            math.ceil(max_keys / keys_per_partition),
            spark.sparkContext.defaultParallelism,
        )
        return cls(num_partitions, least, width)

    def runs(
        self,
        block_id: int,
        keys: pa.Array,
        counts: np.ndarray,
        marks: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Pack a block's distinct keys and counts into ``RUNS_SCHEMA`` rows. Runs on executors."""
        order, partition_ids = self._dealing(keys)
        offsets = hashing.run_offsets(partition_ids)
        partitioned_keys = batches.to_list_array(
            keys.take(order).cast(pa.binary()), offsets
        )
        counts = counts[order].astype("<u4")
        marks = marks[order].astype("<i8").ravel() if self.marks else np.empty(0, "<i8")
        columns = {
            "part": partition_ids[offsets[:-1]].astype(np.int32),
            "block": np.full(len(partitioned_keys), block_id),
            "first": offsets[:-1],
            "keys": pc.binary_join(
                partitioned_keys, b"" if self.width else _KEY_TERMINATOR
            ),
            "counts": batches.to_binary_array(counts, offsets),
            "marks": batches.to_binary_array(marks, offsets * self.marks),
        }
        return pa.record_batch(columns)

    def add_up(self, runs_df: DataFrame, workspace: Workspace) -> KeyTotals:
        """Aggregate the runs of all blocks and store the totals in ``workspace``."""
        totals_df = runs_df.groupBy("part").applyInArrow(
            lambda partition: self._sums(partition), _SUMS_SCHEMA
        )
        return KeyTotals(
            workspace.store(totals_df, "totals", **batches.LARGE_ROW_PARQUET_OPTIONS)
        )

    def heard(self, keys: pa.Array, responses: pa.Table) -> np.ndarray:
        """Decode the ``id``, ``total`` and ``marks`` of each key a block sent. Runs on executors.

        All three are 0 for a key that is not frequent.
        """
        records = np.frombuffer(
            b"".join(responses["answers"].to_pylist()), self._answer
        )
        key_stats = np.zeros(len(keys), self._answer)
        key_stats[self._dealing(keys)[0][records["place"]]] = records
        return key_stats

    @property
    def _answer(self) -> np.dtype:
        marks_field = ("marks", "<i8", (self.marks,))
        return np.dtype(
            [("place", "<u4"), ("id", "<i8"), ("total", "<i8"), marks_field]
        )

    def _dealing(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash-partition the keys, returning their sort order and the sorted partition ids."""
        data, offsets = hashing.to_utf8_buffer(keys)
        if self.width:
            hashes = np.zeros(len(keys), np.uint64)
            for column in np.frombuffer(data, "<u8").reshape(-1, self.width // 8).T:
                hashes = hashing.mix64(hashes + column)
        else:
            hashes = hashing.Spans(
                data, offsets, offsets[:-1], offsets[1:], offsets
            ).hashes()
        partition_ids = (hashes % np.uint64(self.parts)).astype(
            np.min_scalar_type(self.parts)
        )
        order = np.argsort(partition_ids, kind="stable")
        return order, partition_ids[order]

    def _sums(self, runs: pa.Table) -> pa.Table:
        packed_keys = runs["keys"].combine_chunks()
        if self.width:
            keys = batches.to_fixed_width_array(
                hashing.to_utf8_buffer(packed_keys)[0], self.width
            )
        else:
            keys = pc.split_pattern(packed_keys, _KEY_TERMINATOR).flatten()
        counts, run_offsets = _unpack_runs(runs["counts"], "<u4")
        marks = _unpack_runs(runs["marks"], "<i8")[0].reshape(len(counts), self.marks)

        encoded = keys.dictionary_encode()
        key_indices = encoded.indices.to_numpy()
        totals = np.bincount(key_indices, counts).astype(np.int64)
        is_frequent = totals >= self.least
        ids = (np.cumsum(is_frequent) - 1) * self.parts + runs["part"][0].as_py()

        frequent_positions = np.flatnonzero(is_frequent[key_indices])
        offsets = np.searchsorted(frequent_positions, run_offsets)
        records = np.empty(len(frequent_positions), self._answer)
        shifts = np.repeat(
            runs["first"].to_numpy() - run_offsets[:-1], np.diff(offsets)
        )
        records["place"] = frequent_positions + shifts
        records["id"], records["total"] = (
            ids[key_indices[frequent_positions]],
            totals[key_indices[frequent_positions]],
        )
        for column, mark_values in enumerate(marks.T):
            max_marks = np.full(len(totals), mark_values.min())
            np.maximum.at(max_marks, key_indices, mark_values)
            records["marks"][:, column] = max_marks[key_indices[frequent_positions]]
        responses = pa.table(
            {
                "block": runs["block"],
                "answers": batches.to_binary_array(records, offsets),
            }
        )
        key_columns = {
            "id": ids,
            "key": encoded.dictionary.cast(pa.binary()),
            "total": totals,
        }
        tables = [
            responses.filter(np.diff(offsets) > 0),
            pa.table(key_columns).filter(is_frequent),
        ]
        return pa.concat_tables(tables, promote_options="default")


def _unpack_runs(runs: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed binary runs into a flat numeric array and the offset of each run."""
    data, byte_offsets = hashing.to_utf8_buffer(runs.combine_chunks())
    return np.frombuffer(data, dtype), byte_offsets // np.dtype(dtype).itemsize
