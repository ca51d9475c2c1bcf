"""Customer value and behaviour reports.

Sales are always aggregated per customer first, so a high-volume customer such as an agency does
not skew later stages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import month_index, month_start
from aeromart.operators.cooccurrence import count_cooccurrences
from aeromart.operators.joins import join_dimension
from aeromart.operators.ordered import with_row_number, sort_within_groups, total
from aeromart.operators.ranking import top_per_group
from aeromart.plans.fact import (
    filter_known_customers,
    revenue,
    sales_aggregates,
    sum_columns,
)
from aeromart.storage.scratch import materialize, materialize_with_metric


def lifetime_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's totals, first and last booking, recency and most frequent destination.

    Recency is measured from the latest sale overall, including sales to unknown customers.
    """
    per_destination = sales.groupBy("customer_id", "destination_airport").agg(
        *sales_aggregates(),
        F.min("booking_timestamp").alias("first_booking"),
        F.max("booking_timestamp").alias("last_booking"),
    )
    top_destination = F.min(F.struct(-F.col("bookings"), "destination_airport"))[
        "destination_airport"
    ]
    per_customer = per_destination.groupBy("customer_id").agg(
        *sum_columns("bookings", "seats", "revenue"),
        F.min("first_booking").alias("first_booking"),
        F.max("last_booking").alias("last_booking"),
        top_destination.alias("top_destination"),
    )
    last_date = F.col("last_booking").cast("date")
    per_customer, as_of_day = materialize_with_metric(
        per_customer, "customer_values", F.max(F.unix_date(last_date))
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("bookings", "seats", "revenue")
        ],
        "first_booking",
        "last_booking",
        (F.lit(as_of_day).cast("int") - F.unix_date(last_date)).alias(
            "days_since_last"
        ),
        "top_destination",
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers by revenue, with cumulative revenue and cumulative share of the total."""
    per_customer, total_revenue = materialize_with_metric(
        _revenue_per_customer(sales), "revenues", F.sum("revenue")
    )
    ranked = sort_within_groups(
        per_customer, [], [F.desc("revenue"), "customer_id"]
    ).with_running(ahead=total(F.lit(1)), earned_ahead=total(F.col("revenue")))
    cumulative_revenue = F.col("earned_ahead") + F.col("revenue")
    return ranked.rows.select(
        "customer_id",
        "revenue",
        (F.col("ahead") + 1).alias("position"),
        cumulative_revenue.alias("cumulative_revenue"),
        F.try_divide(cumulative_revenue, F.lit(total_revenue).cast("bigint")).alias(
            "cumulative_share"
        ),
    )


def best_per_country(
    sales: DataFrame, customers: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` customers by revenue in each country; ties share a rank."""
    customer_revenue = customers.join(_revenue_per_customer(sales), "customer_id")
    top_customers = top_per_group(
        customer_revenue, ["country_code"], [F.desc("revenue")], limit, ties=True
    )
    return top_customers.select(
        "country_code",
        "position",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "revenue",
    )


def active_months(sales: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` per customer and booking ``month``."""
    month = month_start(F.col("booking_timestamp")).alias("month")
    return (
        filter_known_customers(sales)
        .groupBy("customer_id", month)
        .agg(F.sum(revenue()).alias("revenue"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first booking month."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_age = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    cohort_activity = (
        active_months(sales)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), *sum_columns("revenue"))
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def customer_base_movements(sales: DataFrame, churn_months: int = 13) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month.

    A customer stays in ``customer_base`` for ``churn_months`` months, including the booking month.
    If they have not booked again by the end of the following month, they count as ``lapsed`` in
    that month. The result has one row for each month, up to the last sale, in which the base is
    non-empty or a customer lapses.
    """
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    months_since_prev = month_index(month) - month_index(
        F.lag(month).over(customer_window)
    )
    months_until_next = month_index(F.lead(month).over(customer_window)) - month_index(
        month
    )
    status = (
        F.when(months_since_prev.isNull(), "new")
        .when(months_since_prev > churn_months, "won_back")
        .otherwise("kept")
    )
    periods = active_months(sales).select(
        month,
        status.alias("kind"),
        F.least(months_until_next, F.lit(churn_months + 1)).alias("length"),
    )
    periods = materialize(periods.groupBy(month, "kind", "length").count(), "spells")

    def count_customers_if(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)

    age = F.col("age")
    metrics = [
        *[
            count_customers_if((age == 0) & (F.col("kind") == kind), kind)
            for kind in ("new", "kept", "won_back")
        ],
        count_customers_if(age == churn_months, "lapsed"),
        count_customers_if(age < churn_months, "customer_base"),
    ]
    return (
        periods.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .groupBy(F.add_months(month, age).alias("month"))
        .agg(*metrics)
        .where(month <= periods.agg(F.max(month)).scalar())
    )


def destination_pair_lift(sales: DataFrame, min_customers: int = 3) -> DataFrame:
    """Compute lift for destination pairs with at least ``min_customers`` customers in common.

    A lift above 1 means the pair shares more customers than expected by chance.
    """
    visits = (
        filter_known_customers(sales)
        .select("customer_id", "destination_airport")
        .distinct()
    )
    visits = materialize(visits.toDF("owner", "airport"), "visits")
    total_customers = visits.agg(F.count_distinct("owner")).scalar()

    # Prune airports below the minimum support, since they cannot be part of a qualifying pair.
    airports = visits.groupBy("airport").count().where(F.col("count") >= min_customers)
    airports = with_row_number(airports, ["airport"], "item").select(
        "item", "airport", "count"
    )
    airports, num_airports = materialize_with_metric(airports, "airports", F.count("*"))

    pairs = count_cooccurrences(
        join_dimension(visits, airports, "airport").select("owner", "item"),
        num_airports,
    )
    pairs = pairs.where(F.col("owners") >= min_customers)
    for side in "ab":
        airport_lookup = airports.toDF(
            f"item_{side}", f"airport_{side}", f"customers_{side}"
        )
        pairs = pairs.join(airport_lookup, f"item_{side}")
    shared_customers = F.col("owners").cast("double")
    lift = (
        shared_customers
        * total_customers
        / (F.col("customers_a").cast("double") * F.col("customers_b"))
    )
    return pairs.select(
        "airport_a",
        "airport_b",
        F.col("owners").alias("customers_both"),
        "customers_a",
        "customers_b",
        lift.alias("lift"),
    )


def _revenue_per_customer(sales: DataFrame) -> DataFrame:
    return (
        filter_known_customers(sales)
        .groupBy("customer_id")
        .agg(F.sum(revenue()).alias("revenue"))
    )
