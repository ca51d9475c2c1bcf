"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart.session import SPARK_CONF
from aeromart.sources.tables import RAW_SCHEMAS
from aeromart.specs import load_specs

# Tests run thousands of tiny jobs, for which the optimising JIT compiler only adds overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Force small inputs through the large-data code paths: joins shuffle, groups are split into ranges,
# and shuffles start with more partitions than the default and are not coalesced by AQE.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


def get_data_folder(name: str) -> Path:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def start_session(scratch_dir: Path, **conf_overrides: str) -> SparkSession:
    """Start a local SparkSession in a DST-observing time zone to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[8]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config(map=SPARK_CONF)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config(map=conf_overrides)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    new_session = spark.newSession()
    for key, value in conf_overrides.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def computed_together(
    queries: Mapping[str, Callable[[], DataFrame]],
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Yield a future per query. Queries run concurrently because small jobs are mostly idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(lambda q=query: q().toArrow())
            for name, query in queries.items()
        }


def get_selected_param_values(
    request: pytest.FixtureRequest, param_name: str
) -> list[str]:
    """Return a parameter's distinct values across the selected tests in the requesting module."""
    tests = [item for item in request.session.items if item.module is request.module]
    values = [
        test.callspec.params.get(param_name)
        for test in tests
        if hasattr(test, "callspec")
    ]
    return list(dict.fromkeys(filter(None, values)))


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically by value, using floats only as tiebreakers."""

    def sort_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the raw tables in ``data_dir``."""
    return pa.table(connect_duckdb(data_dir).sql(sql))


def get_expected_rows(data_dir: str | Path, spec_name: str) -> list[tuple]:
    """Run the named SQL spec and return its sorted rows."""
    return collect_sorted(run_sql(data_dir, load_specs()[spec_name]))


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``folder`` without newline translation."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def list_data_files(folder: str | Path) -> set[str]:
    """List the Parquet files under ``folder``, excluding hidden paths that readers ignore."""
    relative_paths = [
        path.relative_to(folder) for path in Path(folder).rglob("*.parquet")
    ]
    return {
        str(path)
        for path in relative_paths
        if not any(part[0] in "._" for part in path.parts)
    }


@contextmanager
def files_read(
    monkeypatch: pytest.MonkeyPatch, folder: str | Path
) -> Iterator[set[str]]:
    """Track the Parquet files under ``folder`` that are opened for reading within the context."""
    read_paths = set()
    original_read = DataFrameReader.parquet

    def read_and_track(reader: DataFrameReader, *paths: str) -> DataFrame:
        df = original_read(reader, *paths)
        input_paths = [unquote(urlparse(uri).path) for uri in df.inputFiles()]
        read_paths.update(path for path in input_paths if path.startswith(str(folder)))
        return df

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", read_and_track)
        yield read_paths


def count_parquet_rows(paths: Iterable[str]) -> int:
    """Count the rows in the given Parquet files, skipping files that no longer exist."""
    return sum(
        pq.read_metadata(path).num_rows for path in paths if os.path.exists(path)
    )


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted([find_root(a), find_root(b)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def compute_exact_pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute the exact PageRank of each node in a weighted graph by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_sorted(actual), collect_sorted(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, within floating-point tolerance."""
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
