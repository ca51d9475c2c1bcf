"""Single-source shortest paths by Bellman-Ford relaxation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.storage.scratch import Workspace


def shortest_path_costs(
    initial_costs: DataFrame,
    edges: DataFrame,
    extend: Callable[[DataFrame], DataFrame],
    prune: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the minimum costs to every reachable ``node``, over paths of any length.

    ``initial_costs`` has ``node`` and one or more cost columns, each minimised independently.
    ``edges`` is read on every iteration and has ``source`` plus any columns ``extend`` needs.
    ``extend`` receives edges joined to their source's costs and returns candidate costs with the
    columns of ``initial_costs``. Only nodes that improved in one iteration are expanded in the next.

    ``prune(edges, costs)`` may drop edges that can no longer improve any cost. It runs after
    iterations 2, 4, 8 and so on, so that rewriting the edges never dominates the runtime.
    """
    cost_cols = [name for name in initial_costs.columns if name != "node"]
    # The flag is non-null for existing rows and null for new candidates.
    is_existing = F.col("improved").isNotNull()
    new_costs = F.struct(*[F.min(name) for name in cost_cols])
    prev_costs = F.struct(
        *[F.min(F.when(is_existing, F.col(name))) for name in cost_cols]
    )

    with Workspace(initial_costs.sparkSession) as workspace:
        best_costs = workspace.store(
            initial_costs.withColumn("improved", F.lit(True)), "costs"
        )
        iteration, next_prune_iteration = 0, 2
        while best_costs.where("improved").count():
            if prune and iteration == next_prune_iteration:
                edges = workspace.supersede(edges, prune(edges, best_costs), "edges")
                next_prune_iteration *= 2
            frontier = best_costs.where("improved").withColumnRenamed("node", "source")
            candidates = extend(edges.join(frontier, "source"))
            all_costs = best_costs.unionByName(candidates, allowMissingColumns=True)
            updated_costs = all_costs.groupBy("node").agg(
                *[F.min(name).alias(name) for name in cost_cols],
                (new_costs != prev_costs).alias("improved")
            )
            best_costs = workspace.supersede(best_costs, updated_costs, "costs")
            iteration += 1
        return workspace.keep(best_costs).drop("improved")
