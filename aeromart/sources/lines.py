"""Read text files with line numbers, for loads that must report every rejected line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.storage.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as rows of ``file_name``, one-based ``line_no`` and ``line``.

    Large files are still split across tasks. Each task numbers the lines in its own block, and
    those numbers are then offset by the line counts of the preceding blocks.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    lines = materialize(lines, "lines")

    file_window = Window.partitionBy("file_path").orderBy("block")
    preceding_line_count = F.sum("size").over(file_window) - F.col("size")
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("size"), F.min("position").alias("first"))
        .select(
            "file_path",
            "block",
            (preceding_line_count + 1 - F.col("first")).alias("shift"),
        )
    )
    return lines.join(
        materialize(block_offsets, "blocks"), ["file_path", "block"]
    ).select("file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line")
