"""Revenue reports by time period and geography.

All window functions here run on rows that are already aggregated by date or dimension code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import month_index, month_start
from aeromart.functions.geo import great_circle_km, parse_coordinates
from aeromart.operators.joins import mask_partitioning
from aeromart.operators.ranking import top_per_group
from aeromart.plans.cleaning import FARE_BANDS, ROUTE_KEYS
from aeromart.plans.fact import (
    departure_year,
    revenue,
    sales_aggregates,
    seats,
    sum_columns,
)
from aeromart.storage.scratch import materialize

_GEOGRAPHY_COLUMNS = ["dep_country_code", "dep_city_name", "departure_airport"]


def monthly_sales_by_class(sales: DataFrame) -> DataFrame:
    """Aggregate sales by departure month and class, with a year-over-year revenue comparison."""
    month = month_start(F.col("departing_timestamp")).alias("departure_month")
    monthly = sales.groupBy(month, "flight_class").agg(
        *sales_aggregates(), F.count_distinct("customer_id").alias("customers")
    )
    class_window = Window.partitionBy("flight_class").orderBy(
        month_index(F.col("departure_month"))
    )
    prior_year_revenue = F.sum("revenue").over(class_window.rangeBetween(-12, -12))
    return monthly.select(
        "departure_month",
        "flight_class",
        "bookings",
        "customers",
        "seats",
        "revenue",
        prior_year_revenue.alias("revenue_year_before"),
    ).withColumn("year_ratio", F.try_divide("revenue", "revenue_year_before"))


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled sales by booking date, with rolling seven-day and year-to-date revenue."""
    booking_date = F.col("booking_date")
    daily = sales.groupBy(F.col("booking_timestamp").cast("date").alias("booking_date"))
    daily = materialize(daily.agg(*sales_aggregates()), "daily_sales")

    date_range = daily.agg(
        F.min(booking_date).alias("first"), F.max(booking_date).alias("last")
    )
    date_spine = date_range.select(
        F.explode(F.sequence("first", "last")).alias("booking_date")
    )
    window_end_date = F.explode(
        F.sequence(booking_date, F.date_add(booking_date, 6))
    ).alias("booking_date")
    rolling_7d = daily.select(window_end_date, "revenue").groupBy(booking_date)
    rolling_7d = rolling_7d.agg(F.sum("revenue").alias("revenue_7_days"))
    series = date_spine.join(daily, "booking_date", "left").join(
        rolling_7d, "booking_date", "left"
    )
    ytd_window = Window.partitionBy(F.year(booking_date)).orderBy(booking_date)
    return series.fillna(0).withColumn(
        "revenue_year_to_date", F.sum("revenue").over(ytd_window)
    )


def geography_rollup(wide_sales: DataFrame) -> DataFrame:
    """Roll up sales by departure airport, city, country and grand total, labelled by ``level``."""
    wide_sales = mask_partitioning(wide_sales, ["customer_id"])
    per_customer = wide_sales.groupBy(*_GEOGRAPHY_COLUMNS, "customer_id").agg(
        *sales_aggregates()
    )
    level = (
        F.when(F.grouping("dep_country_code") == 1, "total")
        .when(F.grouping("dep_city_name") == 1, "country")
        .when(F.grouping("departure_airport") == 1, "city")
        .otherwise("airport")
    )
    rolled_up = per_customer.rollup(*_GEOGRAPHY_COLUMNS).agg(
        level.alias("level"),
        *sum_columns("bookings", "seats", "revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    placeholder_total = wide_sales.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total").alias("level")
    )
    grouped = rolled_up.unionByName(
        placeholder_total, allowMissingColumns=True
    ).groupBy("level", *_GEOGRAPHY_COLUMNS)
    return grouped.agg(*sum_columns("bookings", "customers", "seats", "revenue"))


def sales_by_country_pair(wide_sales: DataFrame) -> DataFrame:
    """Aggregate yearly sales by country pair, with each pair's share of origin country revenue."""
    pairs = wide_sales.groupBy(
        departure_year(), "dep_country_code", "des_country_code"
    ).agg(
        (F.col("dep_country_code") == F.col("des_country_code")).alias("domestic"),
        *sales_aggregates(),
    )
    origin_revenue = F.sum("revenue").over(
        Window.partitionBy("departure_year", "dep_country_code")
    )
    return pairs.withColumn("origin_share", F.try_divide("revenue", origin_revenue))


def class_mix_by_country(wide_sales: DataFrame) -> DataFrame:
    """Aggregate seats by customer country and class, plus seats departing from that country."""

    def sum_seats_if(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, seats()).otherwise(0)).alias(name)

    wide_sales = mask_partitioning(wide_sales, ["customer_id", "cus_country_code"])
    return wide_sales.groupBy("cus_country_code").agg(
        F.count_distinct("customer_id").alias("customers"),
        *[
            sum_seats_if(F.col("flight_class") == name, f"{name.lower()}_seats")
            for name in FARE_BANDS
        ],
        sum_seats_if(
            F.col("dep_country_code") == F.col("cus_country_code"),
            "home_departure_seats",
        ),
        F.sum(revenue()).alias("revenue"),
    )


def top_routes(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` routes by revenue for each departure year."""
    sales = mask_partitioning(sales, ["flight_id"])
    routes = sales.groupBy(departure_year(), *ROUTE_KEYS).agg(
        F.count_distinct("flight_id").alias("flights"), *sales_aggregates()
    )
    ranked = top_per_group(
        routes, ["departure_year"], [F.desc("revenue"), *ROUTE_KEYS], limit
    )
    return ranked.select(
        "departure_year", "position", *ROUTE_KEYS, "flights", "seats", "revenue"
    )


def yield_by_route(sales: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Compute revenue per seat-kilometre by route; null if either airport has no coordinates.

    If an airport has several valid coordinates, the lexicographically smallest value is used.
    """
    geocoded_airports = raw_airports.where(
        parse_coordinates(F.col("coordinates")).isNotNull()
    )
    locations = geocoded_airports.groupBy("airport_code").agg(
        parse_coordinates(F.min("coordinates"))
    )
    routes = sales.groupBy(*ROUTE_KEYS).agg(*sales_aggregates())
    for join_key, location_col in zip(ROUTE_KEYS, ["origin", "target"]):
        routes = routes.join(locations.toDF(join_key, location_col), join_key, "left")
    distance = great_circle_km(F.col("origin"), F.col("target")).alias("distance_km")
    return routes.select(*ROUTE_KEYS, "seats", "revenue", distance).withColumn(
        "baht_per_seat_km",
        F.try_divide("revenue", F.col("seats") * F.col("distance_km")),
    )
