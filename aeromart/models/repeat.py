"""Model of the probability that a customer books again within a year."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.plans.fact import filter_known_customers
from aeromart.storage.scratch import materialize

_LOOKBACK_DAYS = (90, 365, 730)


def predict_repeat_probabilities(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing customer's ``probability`` of booking within a year of ``cutoff``.

    Only customers with a sale before the cutoff are scored. A logistic regression is trained on a
    snapshot from one year earlier, whose labels are known by the cutoff, so no later data leaks
    into training. ``booked_again`` is the actual outcome, included for model evaluation.
    """
    cutoff_date = F.lit(cutoff)
    snapshots = filter_known_customers(sales).groupBy("customer_id")
    snapshots = snapshots.agg(
        _customer_snapshot(F.add_months(cutoff_date, -12)).alias("then"),
        _customer_snapshot(cutoff_date).alias("now"),
    )
    snapshots = materialize(snapshots, "customer_snapshots")

    def select_snapshot(name: str) -> DataFrame:
        return snapshots.select("customer_id", f"{name}.*").where(
            F.col("past_bookings") > 0
        )

    probability = _fit_probability_expr(select_snapshot("then"))
    return select_snapshot("now").select(
        "customer_id", "past_bookings", "booked_again", probability.alias("probability")
    )


def _customer_snapshot(as_of_date: Column) -> Column:
    """Aggregate a customer's features as of ``as_of_date`` and the label for the next year."""
    booking_date = F.col("booking_timestamp").cast("date")
    age_days = F.when(booking_date < as_of_date, F.date_diff(as_of_date, booking_date))
    recent_counts = [F.count_if(age_days <= days) for days in _LOOKBACK_DAYS]
    features = [
        F.log1p(value)
        for value in (
            F.count(age_days),
            F.min(age_days),
            F.max(age_days),
            *recent_counts,
        )
    ]
    return F.struct(
        F.count(age_days).alias("past_bookings"),
        F.array(*features).alias("features"),
        F.bool_or(
            (booking_date >= as_of_date) & (booking_date < F.add_months(as_of_date, 12))
        ).alias("booked_again"),
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``."""
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if("booked_again")
    ).first()
    if num_positives in (0, num_examples):
        # The regression needs both classes, so fall back to ranking by recency.
        return 1 / (1 + F.expm1(F.col("features")[1]) / 365)
    training_df = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("booked_again").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-7
    ).fit(training_df)
    # Round for reproducibility: the last digits depend on floating-point summation order.
    weights = model.coefficients.toArray().round(4).tolist()
    log_odds = sum(F.col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-(log_odds + round(model.intercept, 4))))
