"""Staged refresh: stage a delivery as six Parquet datasets, then load four of them as tables.

This writes more data than the direct refresh, but no table changes until every input has been
read successfully, and an interrupted run can be resumed.
"""

import json
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeromart.operators.sizing import repartition_for_aggregation
from aeromart.plans.delivery import INPUT_NAMES, Delivery
from aeromart.plans.fact import booking_with_flight, sum_columns
from aeromart.plans.refresh import FACT_TABLE, TABLES
from aeromart.plans.steps import run_together
from aeromart.storage import files
from aeromart.storage.datasets import write_parquet
from aeromart.storage.warehouse import Warehouse, quote_identifier

KEY_COLUMNS = {
    "flight": "flight_id",
    "booking": "booking_id",
    "airport": "airport_code",
    "country": "iso_code_2_digits",
    "customer": "customer_id",
    FACT_TABLE: "booking_id",
}


class StagingArea:
    """Manages the staged datasets for one delivery under ``folder``.

    Each step ends by writing a receipt: a completion marker with the fingerprints of its input and
    output files. A step is complete only while both still match, so partially written datasets
    and those built from an older delivery are detected. With ``resume``, completed steps are
    skipped. Each step returns True if it ran and False if it was skipped.
    """

    def __init__(self, delivery: Delivery, folder: str, *, resume: bool = False):
        if not folder:
            raise ValueError("the staging folder is required")
        self.spark = delivery.spark
        self.delivery = delivery
        self.folder = str(folder)
        self.resume = resume
        self._written: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of a staged dataset."""
        return files.join_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        """Read a staged dataset."""
        reader = self.spark.read
        if name in self._written:
            reader = reader.schema(self._written[name])
        return reader.parquet(self.path(name))

    def stage_input(self, name: str) -> bool:
        """Clean one input and overwrite its staged dataset."""
        delivery = self.delivery
        input_state = [
            files.compute_fingerprint(self.spark, delivery.path(name)),
            name in delivery.multiline,
        ]
        if name == "flight":
            input_state.append(dict(delivery.bands))
        return self._stage(name, input_state, partial(delivery.clean, name))

    def stage_inputs(self) -> dict[str, bool]:
        """Stage all five inputs concurrently."""
        self.delivery.require(*INPUT_NAMES)
        return run_together(
            self.spark, {n: partial(self.stage_input, n) for n in INPUT_NAMES}
        )

    def stage_fact(self) -> bool:
        """Join the staged bookings to the staged flights and overwrite the staged fact dataset."""
        input_state = [self._finished("flight"), self._finished("booking")]
        return self._stage(
            FACT_TABLE,
            input_state,
            lambda: booking_with_flight(self.read("flight"), self.read("booking")),
        )

    def load(self, warehouse: Warehouse, name: str) -> bool:
        """Overwrite a table with its staged dataset, which must be complete."""
        fingerprint = self._finished(name)
        if self.resume and warehouse.source_of(name) == fingerprint:
            return False
        warehouse.replace(name, self.read(name), source=fingerprint)
        return True

    def _stage(
        self, name: str, input_state: list, build_df: Callable[[], DataFrame]
    ) -> bool:
        def build_receipt() -> dict:
            output_fingerprint = files.compute_fingerprint(self.spark, self.path(name))
            return {"read": json.dumps(input_state), "written": output_fingerprint}

        if (
            self.resume
            and files.read_json_state(self.spark, self._receipt_path(name))
            == build_receipt()
        ):
            return False
        self._written[name] = write_parquet(build_df(), self.path(name)).schema
        files.write_json_state(self.spark, self._receipt_path(name), build_receipt())
        return True

    def _finished(self, name: str) -> str:
        """Return a staged dataset's fingerprint, raising if it is incomplete or was modified."""
        receipt = files.read_json_state(self.spark, self._receipt_path(name))
        if not receipt or receipt["written"] != files.compute_fingerprint(
            self.spark, self.path(name)
        ):
            raise RuntimeError(f"{self.path(name)} has not been staged completely")
        return receipt["written"]

    def _receipt_path(self, name: str) -> str:
        return files.join_path(self.folder, "_receipts", f"{name}.json")


def refresh_staged(staging: StagingArea, warehouse: Warehouse) -> dict[str, bool]:
    """Stage all datasets, then load the four tables. Return whether each step ran."""
    stage_results = {**staging.stage_inputs(), FACT_TABLE: staging.stage_fact()}
    load_steps = {
        f"load {name}": partial(staging.load, warehouse, name) for name in TABLES
    }
    step_results = {f"stage {name}": ran for name, ran in stage_results.items()}
    return step_results | run_together(staging.spark, load_steps)


def audit_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row, distinct key and null cell counts for each of the four tables."""
    return _audit_outputs(
        {("table", name): warehouse.table(name) for name in TABLES}
    ).drop("layer")


def audit_refresh(staging: StagingArea, warehouse: Warehouse) -> DataFrame:
    """Like :func:`audit_tables`, but for all ten outputs, with a ``layer`` of staged or table."""
    staged_outputs = {("staged", name): staging.read(name) for name in KEY_COLUMNS}
    return _audit_outputs(
        staged_outputs | {("table", name): warehouse.table(name) for name in TABLES}
    )


def _audit_outputs(outputs: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Audit all outputs in a single aggregation over each row's key and null count."""
    spark = next(iter(outputs.values())).sparkSession
    # Add an uncounted placeholder row per output so that empty outputs are still reported.
    dfs = [spark.range(0, len(outputs), 1, 1).selectExpr("int(id) AS output")]
    for index, ((_, name), df) in enumerate(outputs.items()):
        null_count_sql = " + ".join(
            f"int({quote_identifier(column)} IS NULL)" for column in df.columns
        )
        key_alias = "code" if dict(df.dtypes)[KEY_COLUMNS[name]] == "string" else "id"
        dfs.append(
            df.selectExpr(
                f"{index} AS output",
                f"{KEY_COLUMNS[name]} AS {key_alias}",
                f"{null_count_sql} AS nulls",
            )
        )
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    group_keys = ["output", "id", "code"]
    key_counts = (
        repartition_for_aggregation(union_df, group_keys)
        .groupBy(*group_keys)
        .agg(F.count("nulls").alias("row_count"), F.sum("nulls").alias("null_cells"))
    )
    layer_col, dataset_col = (
        F.get(F.lit(list(labels)), "output") for labels in zip(*outputs)
    )
    return key_counts.groupBy(
        layer_col.alias("layer"), dataset_col.alias("dataset")
    ).agg(
        *sum_columns("row_count"),
        F.count_if(F.col("id").isNotNull() | F.col("code").isNotNull()).alias(
            "key_count"
        ),
        *sum_columns("null_cells"),
    )
