"""Versioned catalog tables with atomic replacement and rollback."""

import atexit
import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aeromart.storage.datasets import LOSSLESS_CSV_OPTIONS
from aeromart.storage.files import join_path, make_deterministic_name, make_unique_name
from aeromart.storage.scratch import resolve_output_folder

_SOURCE_PROPERTY = "aeromart.source"
_PREVIOUS_PROPERTY = "aeromart.previous"

# Each table rotates through three folders, holding its live, previous and staged versions.
_VERSION_SLOTS = ("x", "y", "z")
_VERSION_NAME_PATTERN = re.compile(r"\w+__(?P<slot>[xyz])_[0-9a-f]{32}")


class Warehouse:
    """A database in the session's catalog, created if it does not exist.

    ``saveAsTable`` drops a table before computing the new rows, and a catalog cannot change a
    table's format or options atomically either. Each load therefore creates a new versioned table,
    and readers query a view of the live version. Altering that view is a single catalog operation,
    so readers see one complete version no matter where a job fails.

    The previous version is retained for :meth:`roll_back`, and a load never modifies it, so allow
    storage for three times a table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        file_format: str = "parquet",
    ):
        if not database:
            raise ValueError("the name of the target database is required")
        self.spark = spark
        self.database = database
        self.file_format = file_format
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
        if location:
            spark.sql(f"{create_sql} LOCATION :location", {"location": str(location)})
        else:
            spark.sql(create_sql)
        self.location = self._describe_database()["Location"]

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Warehouse":
        """Return a database specific to the job and its output folder, stored in that folder.

        Without ``output_dir``, it uses a scratch folder; both are removed on application exit.
        """
        location = join_path(
            resolve_output_folder(spark, output_dir, job_name), "tables"
        )
        warehouse = cls(spark, make_deterministic_name(job_name, location), location)
        if not output_dir:
            atexit.register(warehouse._forget)
        return warehouse

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self.spark.table(self._qualified(name))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        source: str | None = None,
        file_format: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace the table and read it back.

        ``source`` is a free-form label for the data's origin, returned by :meth:`source_of`.
        ``options``, such as compression or a CSV dialect, are passed to the writer and saved in the
        table definition, so the table can be read by name alone. They apply only to this load.
        """
        return self.publish(
            name, self.prepare(name, rows, source, file_format, options)
        )

    def prepare(
        self,
        name: str,
        rows: DataFrame,
        source: str | None = None,
        file_format: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> str:
        """Stage a new version without exposing it to readers; the first phase of :meth:`replace`.

        Returns the version's name, which can be used to read and validate it until the next load.
        """
        file_format = file_format or self.file_format
        options = {
            **(LOSSLESS_CSV_OPTIONS if file_format == "csv" else {}),
            **(options or {}),
        }
        if "path" in map(str.lower, options):
            raise ValueError("the warehouse chooses where a table's files lie")
        live_version = self.live_version(name)
        slot = self._vacated_slot(
            name, [live_version, self._property(live_version, _PREVIOUS_PROPERTY)]
        )
        version = make_unique_name(f"{name}__{slot}")
        folder = join_path(self.location, f"{name}.{slot}")
        rows.write.mode("overwrite").format(file_format).options(**options).save(folder)

        table = self._qualified(version)
        self.spark.catalog.createTable(
            table, folder, file_format, rows.schema, **options
        )
        if source or live_version:
            properties_sql = (
                f"'{_SOURCE_PROPERTY}' = :source, '{_PREVIOUS_PROPERTY}' = :live"
            )
            params = {"source": source or "", "live": live_version or ""}
            self.spark.sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ({properties_sql})", params
            )
        return version

    def publish(self, name: str, version: str) -> DataFrame:
        """Point the view at ``version`` and return its rows; the second phase of :meth:`replace`.

        A regular table of the same name, created elsewhere, is first renamed as a backup. Only this
        one-time migration takes two steps; if it is interrupted, publishing again completes it.
        """
        view = self._qualified(name)
        table_type = self._describe(name).get("type")
        if table_type not in (None, "VIEW"):
            backup_table = self._qualified(make_unique_name(f"{name}__before"))
            self.spark.sql(f"ALTER TABLE {view} RENAME TO {backup_table}")
        # CREATE OR REPLACE would drop the view first.
        command = "ALTER" if table_type == "VIEW" else "CREATE"
        self.spark.sql(
            f"{command} VIEW {view} AS SELECT * FROM {self._qualified(version)}"
        )
        return self.table(name)

    def roll_back(self, name: str) -> DataFrame:
        """Republish the previous version, with its original format and options."""
        previous_version = self._property(self.live_version(name), _PREVIOUS_PROPERTY)
        if not previous_version or not self.has(previous_version):
            raise LookupError(f"no earlier version of {name} is kept")
        return self.publish(name, previous_version)

    def live_version(self, name: str) -> str | None:
        """Return the name of the currently published version, if any."""
        match = _VERSION_NAME_PATTERN.search(self._describe(name).get("view_text", ""))
        return match and match[0]

    def source_of(self, name: str) -> str | None:
        """Return the ``source`` label of the live version, if any."""
        return self._property(self.live_version(name), _SOURCE_PROPERTY)

    def _vacated_slot(self, name: str, retained_versions: list[str | None]) -> str:
        """Return a slot unused by ``retained_versions``, dropping its stale catalog tables."""
        used_slots = {
            _VERSION_NAME_PATTERN.fullmatch(version)["slot"]
            for version in retained_versions
            if version
        }
        slot = next(slot for slot in _VERSION_SLOTS if slot not in used_slots)
        show_sql = f"SHOW TABLES IN {quote_identifier(self.database)} LIKE :pattern"
        for row in self.spark.sql(show_sql, {"pattern": f"{name}__{slot}_*"}).collect():
            if _VERSION_NAME_PATTERN.fullmatch(row.tableName):
                self.spark.sql(f"DROP TABLE {self._qualified(row.tableName)}")
        return slot

    def _property(self, version: str | None, key: str) -> str | None:
        properties = (
            self._describe(version).get("table_properties", {}) if version else {}
        )
        return properties.get(key) or None

    def _describe(self, name: str) -> dict:
        if not self.has(name):
            return {}
        describe_sql = f"DESCRIBE TABLE EXTENDED {self._qualified(name)} AS JSON"
        return json.loads(self.spark.sql(describe_sql).first()[0])

    def _forget(self) -> None:
        """Drop a scratch database from a persistent catalog, which would outlive its folder."""
        is_running = self.spark.sparkContext._jsc is not None
        if (
            is_running
            and self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {quote_identifier(self.database)} CASCADE"
            )

    def _describe_database(self) -> dict[str, str]:
        return dict(
            self.spark.sql(
                f"DESCRIBE DATABASE {quote_identifier(self.database)}"
            ).collect()
        )

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"


def quote_identifier(identifier: str) -> str:
    """Quote a SQL identifier with backticks, escaping any that it contains."""
    return "`" + identifier.replace("`", "``") + "`"
