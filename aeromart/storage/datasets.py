"""Writers that fully overwrite Parquet and CSV datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_DIALECT = {"header": True, "escape": '"'}

# By default, Spark's CSV writer trims whitespace and truncates timestamps to milliseconds.
LOSSLESS_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "emptyValue": "",
}


def write_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV dataset at ``path``. Every file has a header."""
    writer = rows.write.mode("overwrite").options(**CSV_DIALECT, **LOSSLESS_CSV_OPTIONS)
    writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by).csv(
        path
    )


def write_csv_indexed(rows: DataFrame, path: str, index_col: str) -> None:
    """Like :func:`write_csv`, but write ``index_col`` first, with an empty column name."""
    other_columns = [rows[name] for name in rows.columns if name != index_col]
    write_csv(rows.select(F.col(index_col).alias(""), *other_columns), path)
