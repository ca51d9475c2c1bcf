"""Utilities for any file system that Spark can access: local, HDFS or an object store."""

import hashlib
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``, or 0 if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def is_small_input(spark: SparkSession, path: str) -> bool:
    """Return whether a scan of ``path`` would have fewer tasks than there are cores."""
    return size(spark, path) < spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES


def matching(spark: SparkSession, pattern: str) -> set[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return {status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()}


def write_json_state(spark: SparkSession, path: str, state: Any) -> None:
    """Write a small JSON state file that records a job's progress."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(state), "utf-8"))
    finally:
        stream.close()


def read_json_state(spark: SparkSession, path: str) -> Any:
    """Read the value written by :func:`write_json_state`; return None if missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def compute_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the paths, sizes and modification times of the data files at ``path``.

    The result changes whenever a file is added, removed or rewritten, and is None if ``path`` is
    missing. No file is opened.
    """
    if not exists(spark, path):
        return None
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return listing.selectExpr(digest_expr).collect()[0][0]


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = make_unique_name(prefix)
        self.path = join_path(parent, self.name)
        self._system, self._target = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._target)

    def remove(self) -> None:
        """Delete the folder now."""
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._target)


def make_unique_name(prefix: str) -> str:
    """Return ``prefix`` followed by a random UUID."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_deterministic_name(prefix: str, path: str) -> str:
    """Return ``prefix`` followed by a hash of ``path`` that is stable across runs."""
    return f"{prefix}_{hashlib.sha256(str(path).encode()).hexdigest()[:16]}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return Hadoop's ``FileSystem`` and ``Path`` objects, for which PySpark has no public API."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
