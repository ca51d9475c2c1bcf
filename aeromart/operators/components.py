"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.joins import mask_partitioning
from aeromart.storage.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s ``component`` and its ``size``, given undirected edges ``a``-``b``.

    A component is identified by its smallest node. Each iteration reseeds the hash and merges
    every node into the nearby node with the lowest hash. The graph shrinks by a constant factor
    each time, so even a chain of n nodes takes about log n iterations, each cheaper than the last.
    A high-degree node's neighbours are aggregated, never collected, and merge in one iteration.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(edges.select("a", "b"), "edges")
        merge_maps = []
        while not merge_maps or edges.count():
            merge_maps.append(
                workspace.store(
                    _find_merge_targets(edges, seed=len(merge_maps)), "merges"
                )
            )
            edges = workspace.supersede(
                edges, _contract_edges(edges, merge_maps[-1]), "edges"
            )

        labels = merge_maps.pop()
        for merge_map in reversed(merge_maps):
            final_labels = labels.select(
                F.col("node").alias("target"), F.col("target").alias("final")
            )
            labels = merge_map.join(final_labels, "target", "left").select(
                "node", F.coalesce("final", "target").alias("target")
            )
        labels = materialize(labels, "labels")
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(materialize(components, "components"), "target").drop("target")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within two hops."""
    min_hash_node = F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("target")
    symmetric_edges = edges.union(edges.select("b", "a"))
    neighbours = symmetric_edges.select(
        F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("offer")
    )
    one_hop_targets = mask_partitioning(
        neighbours.groupBy("node").agg(min_hash_node).toDF("b", "offer"), ["b"]
    )
    return (
        symmetric_edges.join(one_hop_targets, "b")
        .groupBy(F.col("a").alias("node"))
        .agg(min_hash_node)
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = [
        F.least("new_a", "new_b").alias("a"),
        F.greatest("new_a", "new_b").alias("b"),
    ]
    return edges.where(F.col("new_a") != F.col("new_b")).select(*endpoints).distinct()
