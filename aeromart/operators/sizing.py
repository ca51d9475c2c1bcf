"""Choose the number of shuffle partitions from the row count.

Spark sizes tasks by compressed input bytes. Narrow rows take ten times as much space in a sort or
hash table, so a normally sized task would hold millions of them. These functions count the rows
first, which is cheap for stored data; materialize inputs that are expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeromart.storage.scratch import get_max_shuffle_partitions

ROWS_PER_TASK = 500_000

# Spark's maximum number of buckets per table.
_MAX_TASKS = 100_000


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Return the partition count needed to meet ``ROWS_PER_TASK``, or None if one per core suffices.

    The result is never below the session's shuffle partition count, which may have been tuned
    for wide rows.
    """
    spark = rows.sparkSession
    required = -(-rows.count() // ROWS_PER_TASK)
    configured = get_max_shuffle_partitions(spark)
    if required <= min(spark.sparkContext.defaultParallelism, configured):
        return None
    return min(max(required, configured), _MAX_TASKS)


def repartition_for_aggregation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows``, if needed, for an aggregation on nearly unique ``keys``.

    Otherwise partial aggregation would buffer each task's entire input without reducing it.
    """
    num_partitions = estimate_num_partitions(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows
