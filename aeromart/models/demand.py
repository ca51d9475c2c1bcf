"""Monthly seat demand forecasts by flight class."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aeromart.functions.clock import month_index
from aeromart.plans.cleaning import FARE_BANDS
from aeromart.plans.fact import seats, sum_columns
from aeromart.storage.scratch import materialize_with_metric

# Pseudo-count of on-trend seats that shrinks each month's seasonal factor towards 1.
_SEASON_PRIOR_SEATS = 25

# A slope fitted to fewer months than this would confound seasonality with trend.
_MIN_MONTHS_FOR_TREND = 24


def forecast_seats(
    sales: DataFrame, start: date, months: int = 12, half_life_years: float = 4
) -> DataFrame:
    """Return ``forecast_seats`` and ``actual_seats`` for each class and month from ``start`` on.

    The forecast is a linear trend per class, multiplied by a monthly seasonal factor shared by all
    classes. Both are fitted on all departures before ``start``, with yearly weights that decay
    exponentially with a half-life of ``half_life_years``.
    """
    first_month = F.lit(start.replace(day=1))
    step = F.col("step")
    training_seats = F.col("known")
    series = _build_monthly_series(sales, first_month, months)

    # Exclude months before a class's first sale, which carry no information about its trend.
    class_window = Window.partitionBy("flight_class")
    first_sale_step = F.min(F.when(F.col("actual_seats") != 0, step)).over(class_window)
    weight = F.pow(0.5, F.floor((-1 - step) / 12) / half_life_years)
    series = series.withColumn(
        "known", F.when(step.between(first_sale_step, -1), F.col("actual_seats"))
    )
    series = series.withColumn("weight", F.when(training_seats.isNotNull(), weight))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            _weighted_sum(value, class_window), _weighted_sum(F.lit(1), class_window)
        )

    step_variance = weighted_mean(step * step.cast("double")) - weighted_mean(step) ** 2
    slope = F.try_divide(
        weighted_mean(step * training_seats)
        - weighted_mean(step) * weighted_mean(training_seats),
        step_variance,
    )
    slope = F.when(
        F.count(training_seats).over(class_window) >= _MIN_MONTHS_FOR_TREND, slope
    ).otherwise(0)
    series = series.withColumn(
        "trend",
        _clip_at_zero(
            weighted_mean(training_seats) + slope * (step - weighted_mean(step))
        ),
    )

    season_window = Window.partitionBy(F.pmod(step, F.lit(12)))
    observed, expected = (
        F.coalesce(_weighted_sum(value, season_window), F.lit(0.0))
        + _SEASON_PRIOR_SEATS
        for value in (training_seats, F.col("trend"))
    )
    # Round off floating-point noise, which depends on summation order.
    forecast = F.round(_clip_at_zero(F.col("trend") * observed / expected), 2)
    return (
        series.withColumn("forecast_seats", forecast)
        .where(step >= 0)
        .select(
            "flight_class",
            F.add_months(first_month, step).alias("departure_month"),
            "actual_seats",
            "forecast_seats",
        )
    )


def _build_monthly_series(
    sales: DataFrame, first_month: Column, months: int
) -> DataFrame:
    """Build a gap-filled monthly series per class; ``step`` is the offset from ``first_month``."""
    step = month_index(F.col("departing_timestamp")) - month_index(first_month)
    monthly_seats = sales.where(step < months).groupBy(
        "flight_class", step.alias("step")
    )
    monthly_seats = monthly_seats.agg(F.sum(seats()).alias("actual_seats"))
    monthly_seats, min_step = materialize_with_metric(
        monthly_seats, "monthly_seats", F.min("step")
    )
    calendar = sales.sparkSession.range(min(min_step or 0, 0), months, 1, 1).select(
        F.explode(F.lit(list(FARE_BANDS))).alias("flight_class"),
        F.col("id").cast("int").alias("step"),
    )
    combined = monthly_seats.unionByName(calendar, allowMissingColumns=True)
    return combined.groupBy("flight_class", "step").agg(*sum_columns("actual_seats"))


def _weighted_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(F.col("weight") * value).over(window)


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))
