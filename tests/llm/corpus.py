"""Synthetic data and helpers shared by the corpus operator tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.specs import load_specs
from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key root row tile side bucket party label words start length number score ids kept "
    "passages n_words removed_lines contaminated window hash items odd.name".split()
)


def generate_text(seed: int, num_words: int, per_line: int = 0) -> str:
    """Generate a text of random words. Texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=6))
        for _ in range(num_words)
    ]
    step = per_line or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**5):05}"
    return " ".join(words)


VERY_LONG_TEXT = generate_text(900, 60_000, per_line=400)

# Nulls, empty and very long texts, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (None, generate_text(901, 30)),
    (None, None),
    (4, generate_text(902, 30, per_line=10)),
    (4, generate_text(902, 30, per_line=10)),
    (4, generate_text(903, 30)),
    (5, VERY_LONG_TEXT),
    (6, "x" * 70_000),
    (7, "Ünï İ ΣΑΣ 𠂋𠀋 \x00    a  b <|endoftext|> it's #1 & <b>\n\nend\n"),
    (-(2**63), "one"),
    (2**63 - 1, "One"),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with ``CONFLICTING_COLUMNS`` added."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return create_df(spark, rows, schema).coalesce(3).select("*", *extra_columns)


def preserves_extra_columns(result: DataFrame, replaced: tuple[str, ...] = ()) -> bool:
    """Check that every extra column not in ``replaced`` appears exactly once and is unchanged."""
    names = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    values = result.select(*[f"`{name}`" for name in names]).distinct().collect()
    return values == [("extra",) * len(names)] and len(set(result.columns)) == len(
        result.columns
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def run_spec(spec_name: str, **tables: DataFrame) -> pa.Table:
    """Run one of the package's SQL specs in DuckDB against the given tables."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return pa.table(connection.sql(load_specs()[spec_name]))
