"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Adaptive query execution splits joins skewed by a hot key, such as an agency's customer id.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorting bookings: use a shuffled hash join when runtime statistics show that the other
    # side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "aeromart") -> SparkSession:
    """Get or create a SparkSession, leaving master and resource settings to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()
