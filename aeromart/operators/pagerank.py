"""Weighted PageRank with a guaranteed error bound for every node."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.storage.scratch import Workspace

_ITERATIONS_PER_CHECKPOINT = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s ``score`` from edges with ``source``, ``target`` and ``weight``.

    Scores sum to 1, and a dangling node distributes its score among all nodes. Scores are
    proportional to the solution of ``mass = 1 + damping * inflow(mass)``, which needs no global
    sum per iteration. If an iteration changes no mass by more than e, every mass has a relative
    error of at most e; iteration stops once this bound puts every score within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    with Workspace(edges.sparkSession) as workspace:
        transitions = workspace.store(_build_transitions(edges, damping), "links")
        return _iterate_until_converged(transitions, damping, tolerance, workspace)


def _iterate_until_converged(
    transitions: DataFrame, damping: float, tolerance: float, workspace: Workspace
) -> DataFrame:
    masses = transitions.where("own").select(
        F.col("source").alias("node"), F.lit(1 / (1 - damping)).alias("mass")
    )
    masses = masses.withColumn("previous", F.col("mass"))
    convergence_stats = F.struct(
        F.max(F.abs(F.col("mass") - F.col("previous"))), F.sum("mass")
    )
    extrapolate = True
    prev_delta = math.inf
    checkpoint = masses
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            masses = _propagate_mass(masses, transitions)
        masses = checkpoint = workspace.supersede(checkpoint, masses, "masses")
        delta, total_mass = checkpoint.agg(convergence_stats).collect()[0][0]
        if delta is None or 2 * delta <= tolerance * (1 - delta):
            score = F.col("mass") / F.lit(total_mass).cast("double")
            return workspace.keep(checkpoint).select("node", score.alias("score"))

        # Power extrapolation (Haveliwala et al., 2003) cancels the slowest errors, which decay by
        # exactly the damping factor per step. Long cycles defeat it; fall back to plain iteration.
        extrapolate = (
            extrapolate and delta < prev_delta * damping**_ITERATIONS_PER_CHECKPOINT
        )
        prev_delta = delta
        if extrapolate:
            extrapolated_mass = (
                F.col("mass") - damping**2 * F.col("before_previous")
            ) / (1 - damping**2)
            masses = masses.withColumn("mass", extrapolated_mass)


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability, plus a zero-weight self-loop per node.

    The self-loops keep every node in the result and carry its previous masses forward.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    share = damping * F.col("weight") / F.col("outflow")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", share.alias("share"), F.lit(False).alias("own")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return transitions.union(nodes.select("node", "node", F.lit(0.0), F.lit(True)))


def _propagate_mass(masses: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = masses.withColumnRenamed("node", "source").join(
        transitions, "source"
    )
    return contributions.groupBy(F.expr("target AS node")).agg(
        F.expr("1 + sum(mass * share) AS mass"),
        F.expr("max(if(own, mass, NULL)) AS previous"),
        F.expr("max(if(own, previous, NULL)) AS before_previous"),
    )
