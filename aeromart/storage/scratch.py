"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor and cuts lineage. Unlike a checkpointed RDD it also has a
true size, so Spark broadcasts it only when it really is small.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.storage.datasets import write_parquet
from aeromart.storage.files import ManagedFolder, make_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aeromart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    folder.remove_at_exit()
    return folder.path


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder for the job."""
    return str(output_dir) if output_dir else create_scratch_folder(spark, job_name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back, so they are computed only once."""
    return write_parquet(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the aggregate ``metric`` over the stored rows."""
    materialized_df = materialize(rows, label)
    return materialized_df, materialized_df.agg(metric).collect()[0][0]


def get_max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count of a shuffle that does not specify its own."""
    return max(
        int(spark.conf.get(setting) or 0) for setting in _SHUFFLE_PARTITION_SETTINGS
    )


def materialize_partitions(
    rows: DataFrame, label: str, bucket_col: str, num_buckets: int | None = None
) -> DataFrame:
    """Like :func:`materialize`, but add a ``bucket_col`` that increases with the partition ID.

    Bucketing preserves the partitioning and exposes it to Spark, so a window or aggregation by
    ``bucket_col`` needs no shuffle. The job fails if the rows span more than ``num_buckets``
    partitions, which defaults to :func:`get_max_shuffle_partitions`.
    """
    spark = rows.sparkSession
    table_name = make_unique_name(label)
    num_buckets = num_buckets or get_max_shuffle_partitions(spark)
    # Find one key that hashes to each bucket. This many candidates is enough to cover them all.
    candidates = spark.range(0, 64 * num_buckets, 1, 1).groupBy(
        F.pmod(F.hash("id"), F.lit(num_buckets))
    )
    bucket_keys = sorted(
        candidates.agg(F.min("id").alias("id")).toArrow()["id"].to_pylist()
    )
    bucket_key = F.get(
        F.from_json(F.lit(str(bucket_keys)), "array<long>"), F.spark_partition_id()
    )
    overflow_error = F.raise_error(
        f"the rows lie in more than {num_buckets} partitions"
    )
    writer = rows.withColumn(
        bucket_col, F.coalesce(bucket_key, overflow_error)
    ).write.bucketBy(num_buckets, bucket_col)
    # Bucketing metadata requires a catalog table. The plan retains it after the table is dropped.
    writer.saveAsTable(table_name, "parquet", path=create_scratch_folder(spark, label))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the block exits; for long-running jobs."""
    with Workspace(rows.sparkSession) as workspace:
        yield workspace.store(rows, label)


class Workspace:
    """Context manager that holds a multi-step job's intermediate tables and deletes them on exit.

    The job's result may depend only on tables retained with :meth:`keep`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._held: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*[table for table, _ in self._held])

    def store(self, rows: DataFrame, label: str, **options: str) -> DataFrame:
        """Materialize ``rows`` and read them back. ``options`` are passed to the Parquet writer."""
        folder = ManagedFolder(self._spark, get_shared_folder(self._spark), label)
        try:
            table = write_parquet(rows, folder.path, **options)
        except BaseException:
            folder.remove()
            raise
        self._held.append((table, folder))
        return table

    def supersede(self, previous: DataFrame, rows: DataFrame, label: str) -> DataFrame:
        """Materialize the next iteration of a loop, then release the previous one."""
        table = self.store(rows, label)
        self.release(previous)
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a stored table beyond the ``with`` block, until the application exits."""
        for tracked, folder in self._held:
            if tracked is table:
                folder.remove_at_exit()
        self._held = [
            (tracked, folder) for tracked, folder in self._held if tracked is not table
        ]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. No later step may read them."""
        entries, self._held = self._held, []
        for table, folder in entries:
            if any(table is released for released in tables):
                folder.remove()
            else:
                self._held.append((table, folder))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration within the block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each action's shuffle files as soon as the action finishes.

    Otherwise they remain until garbage collection, and a job needs disk for all its steps at once.
    """
    return settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})
