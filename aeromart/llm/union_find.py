"""Connected components of 64-bit keys: union-find within each task, merged across tasks by Spark."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.hashing import mix64
from aeromart.storage.scratch import Workspace

LINKS_PER_TASK = 100_000


def find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node in ``range(size)``, return the smallest node in its connected component."""
    parents = np.arange(size)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def find_connected_sets(
    edges: DataFrame, workspace: Workspace, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node in the ``key``-``root`` edges to one ``root`` shared by its whole component.

    Edges are partitioned by a hash of both endpoints, so high-degree nodes cause no skew, and each
    task runs union-find on its partition. A key assigned different roots by several tasks creates
    edges between those roots, and this smaller edge set is the input to the next iteration. Roots
    are chosen with a new hash seed in each iteration, so even a path graph shrinks by a constant
    factor. The result is backed by tables in ``workspace``.
    """
    edges = edges.where(F.col("key") != F.col("root")).select("key", "root")
    edges = workspace.store(edges, "links")
    levels = []
    while True:
        n_tasks = max(-(-edges.count() // links_per_task), 1)
        partitioned = edges.withColumn(
            "task", F.pmod(F.xxhash64("key", "root"), F.lit(n_tasks))
        )
        roots = partitioned.groupBy("task").applyInArrow(
            _make_union_fn(len(levels)), "key long, root long"
        )
        roots = workspace.store(roots, "roots")
        workspace.release(edges)
        if n_tasks == 1:
            break
        parents = roots.groupBy("key").agg(F.min("root").alias("parent"))
        parents = workspace.store(parents, "parents")
        conflicting_roots = roots.join(parents, "key").where(
            F.col("root") != F.col("parent")
        )
        edges = conflicting_roots.select(
            F.col("parent").alias("key"), "root"
        ).distinct()
        edges = workspace.store(edges, "links")
        workspace.release(roots)
        levels.append(parents)

    for parents in reversed(levels):
        parent_roots = roots.toDF("parent", "root")
        resolved = parents.join(parent_roots, "parent", "left")
        roots = resolved.select("key", F.coalesce("root", "parent").alias("root"))
    return workspace.store(roots, "roots") if levels else roots


def _make_union_fn(seed: int) -> Callable[[pa.Table], pa.Table]:
    def find_local_roots(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges["key"].to_numpy(), edges["root"].to_numpy()])
        priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, node_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        keys = endpoints[first_indices]
        return pa.table(
            {"key": keys, "root": keys[find_roots(len(keys), *np.split(node_ids, 2))]}
        )

    return find_local_roots
