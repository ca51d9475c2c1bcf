"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.plans.fact import filter_known_customers, sales_aggregates
from aeromart.storage.scratch import materialize_with_metric

_CELLS_PER_STDDEV = 8
_TRAINING_PARTITIONS = 4


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each customer's bookings, revenue, recency and ``segment`` (0 is the lowest spend).

    The standardised features are binned into a fine grid, and k-means runs on the cells, weighted
    by customer count. One aggregation thus replaces repeated passes over the customers, and the
    result does not depend on the input partitioning.
    """
    last_day = F.max(F.unix_date(F.col("booking_timestamp").cast("date"))).alias(
        "last_day"
    )
    totals = (
        filter_known_customers(sales)
        .groupBy("customer_id")
        .agg(*sales_aggregates(), last_day)
    )

    log_revenue = F.log1p(F.greatest("revenue", F.lit(0)))
    raw_features = [log_revenue, F.log1p("bookings"), -F.col("last_day").cast("double")]
    feature_stats = F.array(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in raw_features]
    )
    totals, (latest_day, feature_stats) = materialize_with_metric(
        totals, "customer_totals", F.struct(F.max("last_day"), feature_stats)
    )

    segment = F.lit(0)
    if latest_day is not None:
        features = [
            _standardise(value, *stats)
            for value, stats in zip(raw_features, feature_stats)
        ]
        segment = _nearest_centroid(
            features, _fit_centroids(totals, features, num_segments, seed)
        )
    recency = F.lit(latest_day).cast("int") - F.col("last_day")
    return totals.select(
        "customer_id",
        "bookings",
        "revenue",
        recency.alias("days_since_last"),
        segment.alias("segment"),
    )


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    """Return the z-score, rounding both statistics so summation order does not affect it."""
    mean, stddev = round(mean, 6), round(stddev, 6)
    return (value - mean) / stddev if stddev else F.lit(0.0)


def _fit_centroids(
    df: DataFrame, features: list[Column], num_clusters: int, seed: int
) -> list[list[float]]:
    binned_features = [
        F.rint(value * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for value in features
    ]
    grid = (
        df.groupBy(F.array(*binned_features).alias("cell"))
        .count()
        .repartition(_TRAINING_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(F.col("cell")).alias("features"), "count")
        .persist()
    )
    try:
        if grid.count() <= num_clusters:
            centroids = [row.features.toArray() for row in grid.collect()]
        else:
            kmeans = KMeans(
                k=num_clusters, weightCol="count", seed=seed, maxIter=30, tol=0.01
            )
            centroids = kmeans.fit(grid).clusterCenters()
    finally:
        grid.unpersist()
    return sorted(centroid.round(6).tolist() for centroid in centroids)


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
