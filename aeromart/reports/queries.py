"""Dashboard reports that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.mart import Mart
from aeromart.reports import customers, revenue, traffic


def monthly_revenue_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, seats and revenue by departure month and class, with year-over-year revenue."""
    return revenue.monthly_sales_by_class(Mart(spark, data_dir).sales())


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with rolling seven-day and year-to-date revenue."""
    return revenue.daily_trend(Mart(spark, data_dir).sales())


def revenue_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by departure country, city and airport, with a grand total."""
    return revenue.geography_rollup(Mart(spark, data_dir).wide())


def country_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly domestic and international traffic and revenue by country pair."""
    return revenue.sales_by_country_pair(Mart(spark, data_dir).wide())


def customer_country_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seats by customer country and class, plus seats departing from that country."""
    return revenue.class_mix_by_country(Mart(spark, data_dir).wide())


def top_routes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue for each departure year."""
    return revenue.top_routes(Mart(spark, data_dir).sales())


def route_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per seat-kilometre for each route."""
    mart = Mart(spark, data_dir)
    return revenue.yield_by_route(mart.sales(), mart.raw("airports"))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly outbound and inbound flights and seats for each airport."""
    mart = Mart(spark, data_dir)
    return traffic.traffic_by_airport(mart.flights(), mart.sales())


def departure_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights, seats and revenue by departure weekday and hour."""
    mart = Mart(spark, data_dir)
    return traffic.traffic_by_weekday_and_hour(mart.flights(), mart.sales())


def flight_seats_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals for every valid flight, including flights with no sales."""
    mart = Mart(spark, data_dir)
    return traffic.sales_by_flight(mart.flights(), mart.sales())


def flight_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load factor of each flight and its route, and flag oversold flights."""
    mart = Mart(spark, data_dir)
    return traffic.load_factors(
        mart.flights(), mart.distinct_sales(), mart.raw("flight_capacity")
    )


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seats sold by class and days before departure."""
    return traffic.sales_curve(Mart(spark, data_dir).sales())


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime bookings, revenue, recency and most frequent destination."""
    mart = Mart(spark, data_dir)
    return customers.lifetime_value(mart.sales(), mart.customers())


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, with their cumulative share of the total."""
    return customers.revenue_concentration(Mart(spark, data_dir).sales())


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue in each country, with contact details."""
    mart = Mart(spark, data_dir)
    return customers.best_per_country(mart.sales(), mart.customers())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first booking month."""
    return customers.cohort_retention(Mart(spark, data_dir).sales())


def destination_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return destination pairs booked by the same customers, for cross-selling."""
    return customers.destination_pair_lift(Mart(spark, data_dir).sales())


def customer_base_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and churned customers."""
    return customers.customer_base_movements(Mart(spark, data_dir).sales())
