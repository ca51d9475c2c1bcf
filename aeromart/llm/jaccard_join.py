"""Self-join documents on the Jaccard similarity of their word n-grams using an LSH forest.

Each tree of the forest (Bawa, Condie and Ganesan, 2005) labels a text with a string of MinHash
digits, and the sorted labels form a prefix trie. Texts under the same node are candidate pairs.
The matched prefix is shortened one digit at a time until the target recall is reached. All
candidates are then verified exactly, so there are no false positives.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.llm import hashing
from aeromart.llm.batches import spare_name, sanitize_text, with_computed_columns
from aeromart.llm.similarity import (
    LARGE_BUCKET_THRESHOLD,
    TEXTS_PER_SIDE,
    JaccardVerifier,
)
from aeromart.operators.joins import mask_partitioning
from aeromart.storage.scratch import Workspace, materialize, eager_shuffle_cleanup

_DIGIT_BYTES = 2
_MAX_DEPTH = 12


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and recall targets for the LSH forest.

    A pair at exactly ``threshold`` becomes a candidate with probability ``recall``; more similar
    pairs have higher recall. Prefix shortening stops early only if dropping another digit would
    put more than ``crowd`` texts in a bucket, as happens with boilerplate. Even then, recall is at
    least ``crowded_recall``. Texts in buckets that are still oversized are joined on their rarest
    shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 24
    recall: float = 0.99999
    crowded_recall: float = 0.999
    crowd: int = LARGE_BUCKET_THRESHOLD
    texts_per_side: int = TEXTS_PER_SIDE

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.crowded_recall <= self.recall:
            raise ValueError(
                "the threshold must be in (0, 1], and crowded_recall in (0, recall]"
            )
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares ``depth`` digits in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depths(self) -> list[int]:
        """The prefix lengths to try, in descending order, starting with the full label length."""
        depths = [_MAX_DEPTH]
        while self.recall_at(depths[-1]) < self.recall:
            meets_min_recall = self.recall_at(depths[-1]) >= self.crowded_recall
            depths = [*(depths if meets_min_recall else []), depths[-1] - 1]
        return depths


def jaccard_join(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) by Jaccard similarity.

    Returns ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row. Two rows
    match if the similarity of their shingle sets meets the threshold. Text is lowercased and split
    on whitespace. Each cluster is a connected component of matching rows, and ``class_id`` is its
    smallest id. ``n_links`` counts the other rows that a row matches, including exact duplicates.

    A text shorter than one shingle is treated as a single shingle, so null, empty and blank texts
    all match each other. Long texts are not truncated. Repeated rows count as exact duplicates.
    ``class_id`` is null only if every id in the cluster is null. Other columns are ignored, and
    empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        doc_keys, texts, buckets, verifier = _generate_candidates(
            docs, forest, workspace
        )
        components = workspace.store(
            verifier.groups_with_links(texts, buckets), "groups"
        )
        duplicate_counts = doc_keys.groupBy("key").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        key_stats = workspace.store(_with_roots(duplicate_counts, components), "keys")
        clusters = key_stats.groupBy("root").agg(
            F.min("first").alias("class_id"), F.sum("copies").alias("class_size")
        )
        n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        key_stats = key_stats.join(mask_partitioning(clusters, ["root"]), "root")
        result = doc_keys.join(key_stats, "key").select(
            "doc_id", "class_id", "class_size", n_links
        )
        return materialize(result, "jaccard_join")


def without_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id per :func:`jaccard_join` cluster.

    Null ids sort last. Ties are broken by a hash of the text, and then arbitrarily. Retained rows
    are returned unchanged with all their columns, regardless of column names.
    """
    with Workspace(docs.sparkSession) as workspace, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        doc_keys, texts, buckets, verifier = _generate_candidates(
            docs, forest, workspace
        )
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
        first_hash = F.min_by(F.xxhash64("doc_id", "key"), sort_key).alias("row")
        clusters = (
            _with_roots(doc_keys, verifier.groups(texts, buckets))
            .groupBy("root")
            .agg(first_hash)
        )
        hash_col = spare_name("row")
        canonical_hashes = materialize(
            clusters.select(F.col("row").alias(hash_col)), "kept"
        )
    hashed_docs = docs.withColumn(
        hash_col, F.xxhash64("doc_id", F.xxhash64(sanitize_text("text")))
    )
    return (
        hashed_docs.dropDuplicates([hash_col])
        .join(canonical_hashes, hash_col)
        .drop(hash_col)
    )


def _generate_candidates(
    docs: DataFrame, forest: LshForestConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame, JaccardVerifier]:
    """Return each row's id and ``key``, the texts by key, their LSH buckets and a verifier."""
    shingler = partial(hashing.word_shingles, length=forest.shingle_words)
    num_hashes = forest.trees * forest.depths[0]

    def compute_signatures(texts: pa.Array) -> dict[str, list[bytes]]:
        minhashes = hashing.minhash_signatures(*shingler(texts), num_hashes)
        return {
            "labels": [
                row.tobytes()
                for row in hashing.mix64(minhashes.astype("<u8")).astype("<u2")
            ]
        }

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    signatures = with_computed_columns(
        texts, F.col("text"), compute_signatures, "labels binary"
    ).drop("text")
    signatures = workspace.store(signatures, "signatures")
    distinct_signatures = signatures.groupBy("key").agg(
        F.first("labels").alias("labels")
    )
    buckets = workspace.store(_assign_buckets(distinct_signatures, forest), "nodes")
    verifier = JaccardVerifier(
        workspace, shingler, forest.threshold, forest.texts_per_side, forest.crowd
    )
    return (
        signatures.select("doc_id", "key"),
        texts.select("key", "text"),
        buckets,
        verifier,
    )


def _assign_buckets(signatures: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Assign each text to one trie node (``bucket``) per tree, dropping singleton buckets."""
    label_length, *prefix_lengths = [depth * _DIGIT_BYTES for depth in forest.depths]
    exploded = signatures.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    )
    label = F.substr("labels", F.col("tree") * label_length + 1, F.lit(label_length))
    entries = exploded.select("key", "tree", label.alias("label"))

    # Pre-aggregate equal labels so that many near-duplicates reach the window sort as a few rows.
    leaves = entries.groupBy("tree", "label").agg(F.count("*").alias("texts"))
    shortest_prefix = F.substring("label", 1, min([label_length, *prefix_lengths]))
    node, node_size = F.col("label"), F.col("texts")
    for length in prefix_lengths:
        prefix = F.substring("label", 1, length)
        subtree_window = (
            Window.partitionBy("tree", shortest_prefix)
            .orderBy(prefix)
            .rangeBetween(0, 0)
        )
        subtree_size = F.sum("texts").over(subtree_window)
        node = F.when(subtree_size <= forest.crowd, prefix).otherwise(node)
        node_size = F.when(subtree_size <= forest.crowd, subtree_size).otherwise(
            node_size
        )
    nodes = leaves.withColumns({"bucket": F.xxhash64("tree", node), "size": node_size})
    shared_nodes = mask_partitioning(nodes.where(F.col("size") > 1), ["tree", "label"])
    return entries.join(shared_nodes, ["tree", "label"]).select("bucket", "key")


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )
