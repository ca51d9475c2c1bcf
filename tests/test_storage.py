"""Tests for table storage across job failures and reruns."""

import gzip
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.storage import files, scratch
from aeromart.storage.warehouse import Warehouse
from tests.support import create_df, collect_sorted

ROW_SCHEMA = schemas.record(
    key=schemas.INTEGER, part=schemas.TEXT, value=schemas.INTEGER
)
INITIAL_ROWS = [(1, "a", 10), (2, "a", 20), (3, "b", 30), (4, "c", 40)]


class SimulatedFailure(Exception):
    pass


def test_read_json_state_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    (tmp_path / "torn.json").write_text('{"id": ')
    assert files.read_json_state(spark, str(tmp_path / "torn.json")) is None
    assert files.read_json_state(spark, str(tmp_path / "absent.json")) is None


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_overwrites_catalog_table(spark, tmp_path, file_format):
    warehouse = Warehouse(
        spark, files.make_unique_name("test"), str(tmp_path / "it's"), file_format
    )
    spark.range(2).write.saveAsTable(f"{warehouse.database}.t")
    for num_rows in (3, 1, 0, 2):
        assert (
            warehouse.replace(
                "t", spark.range(num_rows), source=f"load {num_rows}"
            ).count()
            == num_rows
        )
        assert warehouse.source_of("t") == f"load {num_rows}"
    doubled_df = warehouse.replace(
        "t", warehouse.table("t").union(warehouse.table("t"))
    )
    assert (doubled_df.count(), warehouse.source_of("t")) == (4, None)
    assert (
        collect_sorted(
            warehouse.replace("t", create_df(spark, INITIAL_ROWS, ROW_SCHEMA))
        )
        == INITIAL_ROWS
    )


def test_writer_options_apply_to_files_and_table_without_affecting_later_writes(
    spark, tmp_path
):
    warehouse = Warehouse(spark, files.make_unique_name("test"), str(tmp_path))
    df = create_df(spark, [(1, ' a;"b"\nc ', None)], ROW_SCHEMA).coalesce(1)
    csv_options = {
        "compression": "gzip",
        "header": "true",
        "sep": ";",
        "multiLine": "true",
    }

    def verify_and_get_data_file(table_name):
        assert collect_sorted(warehouse.table(table_name)) == collect_sorted(df)
        (path,) = warehouse.table(table_name).inputFiles()
        return urlparse(path).path

    warehouse.replace("t", df, file_format="csv", options=csv_options | {"escape": '"'})
    with gzip.open(verify_and_get_data_file("t"), "rt") as csv_file:
        assert csv_file.read() == 'key;part;value\n1;" a;""b""\nc ";\n'
    warehouse.replace("t", df, options={"compression": "zstd"})
    assert verify_and_get_data_file("t").endswith(".zstd.parquet")
    for table_name in ("other", "t"):
        warehouse.replace(table_name, df)
        df.write.insertInto(
            f"{warehouse.database}.{warehouse.live_version(table_name)}", True
        )
        assert verify_and_get_data_file(table_name).endswith(".snappy.parquet")


CSV_WRITE_ARGS = {
    "file_format": "csv",
    "options": {"header": "true", "sep": ";", "compression": "gzip"},
}
PARQUET_WRITE_ARGS = {"options": {"compression": "zstd"}}


def test_replace_and_rollback_are_atomic_on_failure_at_any_step(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, files.make_unique_name("test"), str(tmp_path))
    old_df, new_df = (
        create_df(spark, rows, ROW_SCHEMA) for rows in (INITIAL_ROWS[:1], INITIAL_ROWS)
    )
    for _ in range(3):
        warehouse.replace("t", old_df, **PARQUET_WRITE_ARGS)

    def inject_failures(job):
        """Fail the job before each catalog call in turn, yielding the table's rows each time."""
        for fail_at in count():
            call_counter = count()

            def wrap_with_failure(func):
                def call_or_fail(*args, **kwargs):
                    if next(call_counter) == fail_at:
                        raise SimulatedFailure
                    return func(*args, **kwargs)

                return call_or_fail

            with monkeypatch.context() as patch:
                patch.setattr(spark, "sql", wrap_with_failure(spark.sql))
                patch.setattr(
                    spark.catalog,
                    "createTable",
                    wrap_with_failure(spark.catalog.createTable),
                )
                try:
                    return job()
                except SimulatedFailure:
                    pass
            yield collect_sorted(spark.newSession().table(f"{warehouse.database}.t"))

    snapshots = list(
        inject_failures(lambda: warehouse.replace("t", new_df, **CSV_WRITE_ARGS))
    )
    assert len(snapshots) > 5 and all(
        snapshot == INITIAL_ROWS[:1] for snapshot in snapshots
    )
    assert all(
        snapshot == INITIAL_ROWS
        for snapshot in inject_failures(lambda: warehouse.roll_back("t"))
    )
    assert collect_sorted(warehouse.table("t")) == INITIAL_ROWS[:1]
    assert len(spark.catalog.listTables(warehouse.database)) <= 4


def test_table_stays_visible_to_readers_during_format_change(spark, tmp_path):
    warehouse = Warehouse(spark, files.make_unique_name("test"), str(tmp_path))
    warehouse.replace("t", spark.range(1), **PARQUET_WRITE_ARGS)
    versions = [
        warehouse.live_version("t"),
        warehouse.prepare("t", spark.range(2), **CSV_WRITE_ARGS),
    ]
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(
            lambda: [warehouse.publish("t", version) for version in versions * 15]
        )
        while not publish_future.done():
            assert warehouse.has("t")
    assert [df.count() for df in publish_future.result()[-2:]] == [1, 2]


def test_failed_load_preserves_rollback_version(spark, tmp_path):
    warehouse = Warehouse(spark, files.make_unique_name("test"), str(tmp_path))
    with pytest.raises(LookupError):
        warehouse.roll_back("t")
    for num_rows, write_args in [(1, {}), (2, CSV_WRITE_ARGS), (3, PARQUET_WRITE_ARGS)]:
        warehouse.replace("t", spark.range(num_rows), f"load {num_rows}", **write_args)
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(
            "t", spark.range(1).withColumn("id", F.raise_error("stop").cast("long"))
        )
    assert warehouse.table("t").count() == 3
    assert (collect_sorted(warehouse.roll_back("t")), warehouse.source_of("t")) == (
        [(0,), (1,)],
        "load 2",
    )
    with pytest.raises(LookupError):
        warehouse.roll_back("t")


def test_scratch_tables_use_shared_folder_and_are_cleaned_up(spark):
    with scratch.materialized(spark.range(3), "test") as materialized_df:
        table_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert materialized_df.count() == 3
        assert table_dir.parent == Path(urlparse(scratch.get_shared_folder(spark)).path)
    assert not table_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
