"""Flight fare prediction using median polish.

The log fare is modelled as a sum of effects, each the median of the residuals left by the preceding
effects. Medians are robust to outliers that pass the fare band check, and effects estimated from
few flights are shrunk towards zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import timestamp_ntz_literal
from aeromart.plans.cleaning import DURATION_RANGE_HOURS, FARE_BANDS, ROUTE_KEYS
from aeromart.storage.scratch import materialize

# Each effect's grouping keys and prior count (the number of flights at which it is shrunk by half).
_EFFECTS = [
    (["flight_class"], 0),
    (["flight_class", "_hours"], 0.25),
    (["_month"], 50),
    ([*ROUTE_KEYS, "flight_class"], 25),
]

# Residuals are rounded to this many decimals to bound the distinct values an exact median tracks.
_DECIMALS = 3


@dataclass(frozen=True)
class FareModel:
    """The effect tables fitted by :func:`fit_fares`."""

    effects: Sequence[DataFrame]

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add ``predicted_price``. An unseen duration, month or route has an effect of zero."""
        fitted = reduce(_add_effect, self.effects, _with_features(flights))
        return fitted.select(
            *flights.columns, F.exp("_fitted").alias("predicted_price")
        )


def fit_fares(flights: DataFrame) -> FareModel:
    """Fit the fare model on valid flights, using one aggregation per effect."""
    rows, effects = _with_features(flights), []
    residual = F.floor((F.log("price_baht") - F.col("_fitted")) * 10**_DECIMALS + 0.5)
    for keys, prior_count in _EFFECTS:
        shrinkage_factor = F.count("*") / (F.count("*") + prior_count)
        effect = (F.median(residual) / 10**_DECIMALS * shrinkage_factor).alias(
            "_effect"
        )
        effects.append(materialize(rows.groupBy(*keys).agg(effect), "fare_effect"))
        rows = _add_effect(rows, effects[-1])
    return FareModel(effects)


def predict_later_fares(flights: DataFrame, cutoff: date) -> DataFrame:
    """Train on the flights that depart before ``cutoff`` and predict fares for the rest."""
    is_before_cutoff = F.col("departing_timestamp") < timestamp_ntz_literal(cutoff)
    predictions = fit_fares(flights.where(is_before_cutoff)).predict(
        flights.where(~is_before_cutoff)
    )
    return predictions.select(
        "flight_id", "flight_class", "price_baht", "predicted_price"
    )


def _with_features(flights: DataFrame) -> DataFrame:
    hours = F.col("duration_hours")
    band_midpoint = F.coalesce(
        *[
            F.when(F.col("flight_class") == name, (low + high) / 2)
            for name, (low, high) in FARE_BANDS.items()
        ]
    )
    return flights.withColumns(
        {
            "_hours": F.when(hours.between(*DURATION_RANGE_HOURS), hours),
            "_month": F.month("departing_timestamp"),
            "_fitted": F.log(band_midpoint),
        }
    )


def _add_effect(rows: DataFrame, effect: DataFrame) -> DataFrame:
    join_keys = [name for name in effect.columns if name != "_effect"]
    fitted = F.col("_fitted") + F.coalesce("_effect", F.lit(0.0))
    return (
        rows.join(effect, join_keys, "left")
        .withColumn("_fitted", fitted)
        .drop("_effect")
    )
