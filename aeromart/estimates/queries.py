"""Approximate queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.estimates import sampling, sketches
from aeromart.plans.mart import Mart


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per departure airport and year, with totals."""
    return sketches.estimate_distinct_customers(Mart(spark, data_dir).sales())


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of booking lead time."""
    return sketches.estimate_lead_time_quantiles(Mart(spark, data_dir).sales())


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a large share of all bookings, such as travel agencies."""
    return sketches.find_frequent_customers(Mart(spark, data_dir).raw("bookings"))


def booking_sample_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of 200 sales per departure year and class."""
    return sampling.stratified_sample(Mart(spark, data_dir).distinct_sales())
