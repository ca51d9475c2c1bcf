"""A plain partitioned Parquet table, for jobs that must not leave superseded files behind."""

import secrets
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeromart import schemas
from aeromart.operators.columns import empty_dataframe
from aeromart.storage import files
from aeromart.storage.datasets import write_parquet
from aeromart.storage.partitioned import Partitioning

# Holds state files and staged changes. Parquet readers skip it because of the leading underscore.
_CHANGES_FOLDER = "_changes"
_KEY_BYTES = 32


class ParquetTable:
    """A table that any Parquet reader can read. It supports only one writer at a time.

    Overwriting a partition in place is not atomic, and the new rows are derived from the rows they
    replace. They are therefore staged first, and a state file marks the change as pending. Any job
    that finds a pending change completes it before doing anything else.

    A crashed job leaves its staged rows behind, so their string columns are encrypted with a key
    stored only in the state file. Completing the change clears that state, making them unreadable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition = partitioning.name
        self._label = partitioning.label
        self._layout = schemas.record(schema, **{partitioning.name: schemas.TEXT})

    def create_if_missing(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` unless it exists. Never overwrites unrelated data."""
        is_created = self._note("created")
        if not files.exists(self.spark, self._own()) and files.size(
            self.spark, self.path
        ):
            raise FileExistsError(f"{self.path} holds something other than this table")
        if not is_created:
            self._set_note("created", False)
            self._write(self._labelled(rows), [self.partition], 0)
            self._set_note("created", True)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without a shuffle. Each task writes a file per partition it touches."""
        self.recover()
        self._labelled(rows).write.mode("append").partitionBy(self.partition).parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Return all rows, including the partition column."""
        self.recover()
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self._layout)
        return self.spark.read.schema(self._layout).parquet(self.path)

    def replace(
        self, rows: DataFrame, together: Sequence[str] = (), rows_per_file: int = 0
    ) -> None:
        """Overwrite the partitions present in ``rows``, which must include the partition column.

        ``together`` lists extra columns to repartition by, so that rows with equal values are
        written by one task. ``rows_per_file`` limits the rows in each file; 0 means no limit.
        """
        staging = files.ManagedFolder(self.spark, self._own(), "rows")
        key = secrets.token_hex(_KEY_BYTES)
        rows = rows.select(*self._layout.names, *together)
        write_parquet(self._with_text(rows, F.aes_encrypt, key), staging.path)
        write_options = {"together": list(together), "rows_per_file": rows_per_file}
        self._set_note("pending", {"rows": staging.name, "key": key, **write_options})
        self.recover()
        staging.remove()

    def recover(self) -> None:
        """Complete the pending partition overwrite, if any, such as one that was interrupted."""
        if pending := self._note("pending"):
            encrypted_df = self.spark.read.parquet(self._own(pending["rows"]))
            rows = self._with_text(encrypted_df, _decrypt_column, pending["key"])
            self._write(
                rows, [self.partition, *pending["together"]], pending["rows_per_file"]
            )
            self._set_note("pending", None)

    def _with_text(
        self, rows: DataFrame, cipher: Callable[[Column, Column], Column], key: str
    ) -> DataFrame:
        """Apply ``cipher`` to each string column. The key is passed as data, so plans omit it."""
        key_col = self.spark.createDataFrame(
            pa.table({"key": [bytes.fromhex(key)]})
        ).scalar()
        string_columns = [
            field.name for field in self.schema if field.dataType == schemas.TEXT
        ]
        return rows.withColumns(
            {name: cipher(F.col(name), key_col) for name in string_columns}
        )

    def _write(self, rows: DataFrame, together: list[str], rows_per_file: int) -> None:
        rows = (
            rows.repartition(*together)
            if together[1:]
            else rows.hint("rebalance", *together)
        )
        writer = rows.select(*self._layout.names).write.mode("overwrite")
        writer = writer.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
        )
        writer.partitionBy(self.partition).parquet(self.path)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self._label)

    def _own(self, *parts: str) -> str:
        return files.join_path(self.path, _CHANGES_FOLDER, *parts)

    def _note(self, name: str) -> Any:
        return files.read_json_state(self.spark, self._own(f"{name}.json"))

    def _set_note(self, name: str, value: Any) -> None:
        files.write_json_state(self.spark, self._own(f"{name}.json"), value)


def _decrypt_column(sealed: Column, key: Column) -> Column:
    return F.aes_decrypt(sealed, key).cast("string")
