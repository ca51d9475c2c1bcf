"""Hard negative mining: find rows with a different label that score close to a true positive.

Every anchor is scored exactly against every row using the lookup tables in ``bit_planes``. Anchors
and candidates are both hash-partitioned by id into shards of bounded size, and each pair of shards
is scored as one tile. This avoids broadcasts and skew from a dominant label, and only the top-k
rows of each tile are shuffled downstream.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm import batches, bit_planes, hashing
from aeromart.operators.ranking import top_per_group
from aeromart.storage.scratch import (
    Workspace,
    materialize,
    get_max_shuffle_partitions,
    eager_shuffle_cleanup,
)

SHARD_BYTES = 8 << 20

_TILE_KEY = ("across", "down")
_ANCHORS_PER_BATCH = 64
# Per-row memory overhead in a tile, excluding the vector: mostly scores for one batch of anchors.
_ROW_BYTES = 64


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria for each anchor's positives and negatives.

    ``positives`` is the number of top-scoring other rows to select with the anchor's label. For
    each positive, ``negatives`` is the number of top-scoring rows to select with a different label
    and a score from ``low_percent`` to ``high_percent`` of that positive's score. Each vector
    component x is quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: float = 256

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for the negatives of a positive with this score."""
        return (
            -(-self.low_percent * positive_score // 100),
            self.high_percent * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Mine training triplets from ``embeddings`` (``vec_id``, ``embedding``, integer ``label``).

    For each row matching ``is_anchor`` and each of its positives, the negatives are returned as
    ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products of the quantized vectors. Rows are ranked by
    descending score, with ties broken by ascending id. A positive that scores below 0 has an empty
    score range and produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the smallest by label and vector. Vectors may have any length;
    shorter ones, including empty ones, are zero-padded. Other columns are ignored, and empty input
    produces empty output. Raises ``OverflowError`` if scores might not fit in 64 bits.
    """
    spark = embeddings.sparkSession
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        vectors = workspace.store(
            _prepare_embeddings(embeddings, is_anchor, config.scale), "vectors"
        )
        grid = _Grid.fitted(vectors, shard_bytes)
        candidates = workspace.store(grid.packed(vectors), "planes")
        anchors = vectors.where("is_anchor").select("vec_id", "label", "vector")

        positives = _top_k_per_anchor(
            grid.positives(anchors, candidates, config), [], config.positives
        )
        positives_by_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(F.struct(F.col("row_id").alias("id"), "score")).alias(
                "positives"
            )
        )
        anchors = workspace.store(
            anchors.join(positives_by_anchor, "vec_id"), "anchors"
        )
        group_keys = ["positive_id", "positive_score"]
        triplets = _top_k_per_anchor(
            grid.negatives(anchors, candidates, config), group_keys, config.negatives
        ).select(
            "anchor_id",
            "positive_id",
            F.col("position").alias("rank"),
            F.col("row_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        return materialize(triplets, "hard_negatives")


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Return ``vec_id``, ``label``, quantized ``vector`` and ``is_anchor`` for each valid id."""
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    record = F.struct(
        F.col("label").cast("long").alias("label"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid_df = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    records = valid_df.select(F.col("vec_id").cast("long"), record.alias("row"))
    return (
        records.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _top_k_per_anchor(scored_df: DataFrame, group_keys: list[str], k: int) -> DataFrame:
    return top_per_group(
        scored_df, ["anchor_id", *group_keys], [F.desc("score"), "row_id"], k
    )


@dataclass(frozen=True)
class _Grid:
    """The bit-plane layout of the vectors and the shard counts for anchors and candidates."""

    groups: int
    planes: int
    score_type: type[np.signedinteger]
    anchor_shards: int
    row_shards: int

    @classmethod
    def fitted(cls, vectors: DataFrame, shard_bytes: int) -> "_Grid":
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        stats = vectors.agg(
            F.count("*"),
            F.count_if("is_anchor"),
            F.max(F.size("vector")),
            F.max(
                F.greatest(F.array_max("vector"), F.bitwise_not(F.array_min("vector")))
            ),
            F.sqrt(
                F.max(squared_norm) * F.max(F.when(F.col("is_anchor"), squared_norm))
            ),
        ).first()
        num_rows, num_anchors, num_dims, max_magnitude, score_bound = (
            value or 0 for value in stats
        )
        # Scores are bounded by the product of the norms. Reserve one bit for rounding error.
        if score_bound >= 2**62:
            raise OverflowError("the scaled vectors are too long for scores of 64 bits")

        groups = max(-(-num_dims // bit_planes.GROUP_SIZE), 1)
        planes = max_magnitude.bit_length() + 1
        anchor_bytes = num_anchors * (8 * bit_planes.GROUP_SIZE * groups + _ROW_BYTES)
        anchor_shards = max(math.ceil(anchor_bytes / shard_bytes), 1)
        row_shards = max(
            math.ceil(num_rows * (groups * planes + _ROW_BYTES) / shard_bytes),
            math.ceil(
                2 * vectors.sparkSession.sparkContext.defaultParallelism / anchor_shards
            ),
        )
        score_type = np.int32 if score_bound < 2**30 else np.int64
        return cls(groups, planes, score_type, anchor_shards, row_shards)

    def packed(self, df: DataFrame) -> DataFrame:
        """Pack each vector into bit planes, returning ``vec_id``, ``label`` and ``planes``."""

        def pack_vectors(vectors: pa.Array) -> dict[str, list[bytes]]:
            packed = bit_planes.pack_planes(
                bit_planes.to_padded_matrix(vectors, self.groups), self.planes
            )
            return {"planes": [row.tobytes() for row in packed]}

        width = bit_planes.GROUP_SIZE * self.groups
        padded_vector = F.concat(
            "vector", F.array_repeat(F.lit(0), width - F.size("vector"))
        )
        packed_df = batches.with_computed_columns(
            df, padded_vector, pack_vectors, "planes binary"
        )
        return packed_df.select("vec_id", "label", "planes")

    def positives(
        self, anchors: DataFrame, candidates: DataFrame, config: MiningConfig
    ) -> DataFrame:
        """Return each tile's top-k other rows with the anchor's label (``row_id``, ``score``)."""

        def select_positives(
            anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray
        ) -> list:
            same_label = np.flatnonzero(
                (labels == anchor["label"]) & (ids != anchor["vec_id"])
            )
            return _top_k_by_score(
                ids[same_label], scores[same_label], config.positives
            )

        return self._scored(
            anchors, candidates, select_positives, ["row_id", "score"], own_labels=True
        )

    def negatives(
        self, anchors: DataFrame, candidates: DataFrame, config: MiningConfig
    ) -> DataFrame:
        """Return each tile's top-k rows with a different label in each positive's score range."""

        def select_negatives(
            anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray
        ) -> list:
            score_ranges = [
                config.window(positive["score"]) for positive in anchor["positives"]
            ]
            eligible = np.flatnonzero(
                (scores >= min(score_ranges)[0]) & (labels != anchor["label"])
            )
            ids = ids[eligible]
            scores = scores[eligible]
            results = []
            for positive, (min_score, max_score) in zip(
                anchor["positives"], score_ranges
            ):
                in_range = np.flatnonzero((scores >= min_score) & (scores <= max_score))
                top_k = _top_k_by_score(
                    ids[in_range], scores[in_range], config.negatives
                )
                results += [(positive["id"], positive["score"], *row) for row in top_k]
            return results

        columns = ["positive_id", "positive_score", "row_id", "score"]
        return self._scored(
            anchors, candidates, select_negatives, columns, own_labels=False
        )

    def _scored(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        select_fn: Callable[..., list[tuple]],
        columns: list[str],
        own_labels: bool,
    ) -> DataFrame:
        """Score each tile and return ``anchor_id`` plus the rows ``select_fn`` selects per anchor.

        Both sides of a tile are sorted by label, so with ``own_labels`` each batch of anchors is
        scored against only a contiguous slice of the candidates.
        """
        output_columns = ["anchor_id", *columns]

        def score_tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("label")
            ids, labels = (candidates[name].to_numpy() for name in ("vec_id", "label"))
            packed = np.frombuffer(
                hashing.to_utf8_buffer(candidates["planes"].combine_chunks())[0], "u1"
            )
            packed = packed.reshape(len(ids), self.planes, self.groups)
            results = []
            for batch in filter(
                len, anchors.sort_by("label").to_batches(_ANCHORS_PER_BATCH)
            ):
                min_label = batch["label"][0].as_py()
                max_label = batch["label"][-1].as_py()
                candidate_slice = slice(
                    labels.searchsorted(min_label),
                    labels.searchsorted(max_label, "right"),
                )
                candidate_slice = candidate_slice if own_labels else slice(None)
                matrix = bit_planes.to_padded_matrix(batch["vector"], self.groups)
                lookup_tables = bit_planes.subset_sums(matrix, self.score_type)
                scores = bit_planes.inner_products(
                    lookup_tables, packed[candidate_slice]
                )
                for anchor, anchor_scores in zip(
                    batch.drop_columns("vector").to_pylist(), scores
                ):
                    selected = select_fn(
                        anchor,
                        ids[candidate_slice],
                        labels[candidate_slice],
                        anchor_scores,
                    )
                    results += [(anchor["vec_id"], *values) for values in selected]
            return pa.table(
                list(np.array(results, np.int64).reshape(-1, len(output_columns)).T),
                output_columns,
            )

        num_partitions = min(
            self.anchor_shards * self.row_shards,
            get_max_shuffle_partitions(anchors.sparkSession),
        )
        left = _replicate_across_shards(
            anchors, "across", self.anchor_shards, "down", self.row_shards
        )
        right = _replicate_across_shards(
            candidates, "down", self.row_shards, "across", self.anchor_shards
        )
        left, right = (
            side.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            score_tile, ", ".join(f"{n} long" for n in output_columns)
        )


def _replicate_across_shards(
    df: DataFrame,
    shard_col: str,
    num_shards: int,
    other_shard_col: str,
    num_other_shards: int,
) -> DataFrame:
    """Assign each row to a shard by id hash and replicate it for every shard of the other side."""
    sharded = df.withColumn(
        shard_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    return sharded.withColumn(
        other_shard_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_shards - 1)))
    )


def _top_k_by_score(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` (id, score) pairs, ordered by descending score and then ascending id."""
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_indices = np.lexsort((ids, ~scores))[:k]
    return list(zip(ids[top_indices].tolist(), scores[top_indices].tolist()))
