"""Anomaly scoring of bookings for fraud review.

There are no fraud labels, so scoring is unsupervised. Each signal assigns a booking to one of a few
dozen bins. The signal's score is the negative log of the fraction of bookings whose bin is at least
as rare: 0 for the most common bin, and about 7 for one in a thousand. The total score is the sum of
the signal scores, each of which can be interpreted on its own.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import HOUR, elapsed_units
from aeromart.models.fares import fit_fares
from aeromart.plans.cleaning import clean_flights, is_valid_flight
from aeromart.plans.fact import filter_known_customers, deduplicate_bookings
from aeromart.storage.scratch import materialize

SIGNALS = ["timing", "quantity", "fare", "burst", "repeat", "account"]

_MISSING_BIN = -(2**20)


def score_bookings(
    flights: DataFrame, bookings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per booking with its total ``score``, ``main_signal`` and per-signal scores.

    - timing: the lead time before departure, which may be negative.
    - quantity: the number of seats.
    - fare: the flight's fare relative to the predicted fare; unknown or invalid flights stand out.
    - burst: the customer's bookings that day relative to their own daily average, so that an
      agency is not flagged for high volume alone.
    - repeat: the number of bookings the customer has on the same flight.
    - account: whether the customer is known and has contact details.
    """
    bookings = materialize(deduplicate_bookings(bookings), "bookings")
    binned = materialize(_bin_signals(flights, bookings, customers), "bins")
    scored = binned.withColumns(
        {
            f"{signal}_score": score_map[F.col(signal)]
            for signal, score_map in _build_surprisal_maps(binned).items()
        }
    )

    score_cols = [F.col(f"{signal}_score") for signal in SIGNALS]
    max_score_index = (
        F.array_position(F.array(*score_cols), F.greatest(*score_cols)) - 1
    )
    main_signal = F.when(
        F.greatest(*score_cols) > 0, F.get(F.lit(SIGNALS), max_score_index.cast("int"))
    )
    return scored.select(
        "booking_id",
        "customer_id",
        "flight_id",
        F.round(sum(score_cols), 4).alias("score"),
        main_signal.alias("main_signal"),
        *score_cols,
    )


def _bin_signals(
    flights: DataFrame, bookings: DataFrame, customers: DataFrame
) -> DataFrame:
    bookings_with_day = bookings.withColumn(
        "day", F.col("booking_timestamp").cast("date")
    )
    has_contact_info = (F.trim("email") != "") | F.col("phone").rlike("[1-9]")
    accounts = customers.select(
        "customer_id", F.when(has_contact_info, 1).otherwise(0).alias("account")
    )
    features = (
        bookings_with_day.join(_flight_features(flights), "flight_id", "left")
        .join(_find_repeat_bookings(bookings), ["customer_id", "flight_id"], "left")
        .join(_find_booking_bursts(bookings_with_day), ["customer_id", "day"], "left")
        .join(accounts, "customer_id", "left")
    )
    lead_hours = elapsed_units(
        F.col("booking_timestamp"), F.col("departing_timestamp"), HOUR
    )
    bins = {
        "timing": _signed_log2_bin(lead_hours),
        "quantity": _signed_log2_bin(F.col("quantity")),
        "fare": F.rint(F.log2("markup") * 2),
        "burst": F.floor(F.log2("busyness")),
        "repeat": _signed_log2_bin(F.col("purchases")),
        "account": F.col("account"),
    }
    return features.select(
        "booking_id",
        "customer_id",
        "flight_id",
        *[
            F.coalesce(bins[name].cast("int"), F.lit(_MISSING_BIN)).alias(name)
            for name in SIGNALS
        ],
    )


def _flight_features(flights: DataFrame) -> DataFrame:
    """Return each flight's departure time and, if valid, its ratio of actual to predicted fare."""
    predictions = fit_fares(clean_flights(flights)).predict(flights)
    markup = F.when(is_valid_flight(), F.col("price_baht") / F.col("predicted_price"))
    departures = predictions.select(
        "flight_id", "departing_timestamp", markup.alias("markup")
    )
    return materialize(departures, "departures")


def _find_booking_bursts(bookings_with_day: DataFrame) -> DataFrame:
    """Return the days on which a customer books at least twice their average per active day."""
    daily_activity = (
        filter_known_customers(bookings_with_day)
        .dropna(subset="day")
        .groupBy("customer_id", "day")
        .count()
    )
    burst_ratio = F.col("count") / F.avg("count").over(
        Window.partitionBy("customer_id")
    )
    daily_activity = daily_activity.select(
        "customer_id", "day", burst_ratio.alias("busyness")
    )
    return materialize(daily_activity.where("busyness >= 2"), "bursts")


def _find_repeat_bookings(bookings: DataFrame) -> DataFrame:
    """Return the (customer, flight) pairs with more than one booking."""
    purchases = bookings.dropna(subset=["customer_id", "flight_id"])
    purchases = purchases.groupBy("customer_id", "flight_id").agg(
        F.count("*").alias("purchases")
    )
    return materialize(purchases.where("purchases > 1"), "repeats")


def _signed_log2_bin(value: Column) -> Column:
    """Bin a value on a log2 scale, preserving its sign."""
    return F.signum(value) * F.ceil(F.log2(F.abs(value.cast("double")) + 1))


def _build_surprisal_maps(binned: DataFrame) -> dict[str, Column]:
    """Build a bin-to-score map for each signal. Bins are log-scaled, so there are few to collect."""
    bins = binned.select(F.posexplode(F.array(*SIGNALS)).alias("signal", "bin"))
    signal_window = Window.partitionBy("signal")
    inverse_tail_prob = F.sum("count").over(signal_window) / F.sum("count").over(
        signal_window.orderBy("count")
    )
    bin_counts = bins.groupBy("signal", "bin").count()
    scores = bin_counts.select(
        "signal", "bin", F.round(F.log(inverse_tail_prob), 4)
    ).collect()

    def build_score_map(signal_index: int) -> Column:
        entries = [
            F.lit(value)
            for row in scores
            if row.signal == signal_index
            for value in row[1:]
        ]
        return F.create_map(*entries).cast("map<int, double>")

    return {
        name: build_score_map(signal_index) for signal_index, name in enumerate(SIGNALS)
    }
