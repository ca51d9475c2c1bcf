"""Entry points that run the models on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.clock import timestamp_ntz_literal
from aeromart.models import anomalies, demand, fares, recommendations, repeat, segments
from aeromart.plans.mart import Mart


def fare_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Train a fare model on flights before the cutoff and predict fares for later flights."""
    return fares.predict_later_fares(Mart(spark, data_dir).flights(), cutoff)


def seat_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast seat demand per class for the twelve months starting at the cutoff."""
    return demand.forecast_seats(Mart(spark, data_dir).sales(), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Mart(spark, data_dir).sales())


def destination_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Recommend five new destinations per customer, based on sales before the cutoff."""
    sales = Mart(spark, data_dir).distinct_sales()
    training_sales = sales.where(
        F.col("booking_timestamp") < timestamp_ntz_literal(cutoff)
    )
    return recommendations.recommend_destinations(training_sales)


def repeat_booking_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each customer's probability of booking again within a year of the cutoff."""
    return repeat.predict_repeat_probabilities(Mart(spark, data_dir).sales(), cutoff)


def booking_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bookings by how unusual their timing, quantity, fare and customer are."""
    mart = Mart(spark, data_dir)
    return anomalies.score_bookings(
        mart.raw("flights"), mart.raw("bookings"), mart.customers()
    )
