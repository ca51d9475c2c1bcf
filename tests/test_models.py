"""Tests for model accuracy on held-out data and for reproducibility."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.models import (
    anomalies,
    demand,
    fares,
    queries,
    recommendations,
    repeat,
    segments,
)
from aeromart.plans.mart import Mart
from aeromart.specs import load_specs
from tests.support import (
    computed_together,
    get_data_folder,
    create_df,
    sort_rows,
    collect_sorted,
    run_sql,
)

Y2023 = datetime(2023, 1, 1)
Y2024 = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def data_dir():
    return str(get_data_folder("sf0.1"))


@pytest.fixture(scope="module")
def sales(data_dir):
    return run_sql(data_dir, load_specs()["priced_sales"]).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def to_pandas_by_customer(df):
    return to_pandas(df).set_index("customer_id").sort_index()


def test_fare_model_does_not_leak_future_prices(spark, sample):
    flights = Mart(spark, sample).flights()
    is_holdout = F.col("departing_timestamp").cast("date") >= Y2023.date()
    altered_df = flights.withColumn(
        "price_baht", F.when(is_holdout, 1).otherwise(F.col("price_baht"))
    )
    predictions = [
        collect_sorted(fares.predict_later_fares(df, Y2023.date()).drop("price_baht"))
        for df in (flights, altered_df.repartition(5))
    ]
    assert predictions[0] == predictions[1]


def test_forecast_does_not_leak_future_departures(spark, sample):
    sales = Mart(spark, sample).sales()
    forecasts = [
        collect_sorted(demand.forecast_seats(df, Y2024.date()).drop("actual_seats"))
        for df in (
            sales,
            sales.where("year(departing_timestamp) < 2024").repartition(5),
        )
    ]
    assert forecasts[0] == forecasts[1]


def test_forecast_extrapolates_trend_and_seasonality_despite_date_outlier(spark):
    def seats_sold(year, month):
        return round(
            (1000 + 5 * (12 * (year - 2016) + month)) * (1.4 if month == 7 else 1)
        )

    months = [(year, month) for year in range(2016, 2024) for month in range(1, 13)]
    history = [(datetime(*month, 15), "First", seats_sold(*month)) for month in months]
    history += [(datetime(1, 1, 1), "Economy", 3), (datetime(2030, 1, 1), "Economy", 3)]
    schema = "departing_timestamp timestamp_ntz, flight_class string, quantity long"
    forecast = demand.forecast_seats(create_df(spark, history, schema), Y2024.date())
    assert {
        (flight_class, day.month): seats
        for flight_class, day, _, seats in collect_sorted(forecast)
    } == {
        (flight_class, month): pytest.approx(
            seats_sold(2024, month) * (flight_class == "First"), rel=0.02, abs=0.01
        )
        for flight_class in ("Economy", "Business", "First")
        for month in range(1, 13)
    }


def test_segments_are_independent_of_partitioning(spark, large, sample):
    sales_dfs = [
        Mart(spark, sample).sales(),
        Mart(large, sample).sales().repartition(5),
    ]
    assert (
        len(
            {
                tuple(collect_sorted(segments.segment_customers(sales)))
                for sales in sales_dfs
            }
        )
        == 1
    )


def test_identical_customers_share_a_segment(spark):
    sale = (1, "A", "B", Y2024, 1, 1000, "Economy", 1, Y2023)
    sales = create_df(
        spark, [(*sale, customer, 1) for customer in range(3)], schemas.FACT
    )
    assert collect_sorted(segments.segment_customers(sales)) == [
        (n, 1, 1000, 0, 0) for n in range(3)
    ]


def test_recommendations_match_brute_force_scoring(large, awkward):
    sales = Mart(large, awkward).distinct_sales()
    origin_counts = defaultdict(Counter)
    visited = defaultdict(set)
    for _, origin, destination, *_, customer, _ in collect_sorted(
        sales.dropna(subset="customer_id")
    ):
        origin_counts[customer][origin] += 1
        visited[customer].add(destination)
    home_airports = {
        c: min(counts, key=lambda code: (-counts[code], code))
        for c, counts in origin_counts.items()
    }
    peer_counts = Counter(
        (home_airports[c], code) for c in visited for code in visited[c]
    )
    visitor_counts = Counter(code for codes in visited.values() for code in codes)

    def get_top_destinations(customer):
        def score(code):
            return peer_counts[home_airports[customer], code] + visitor_counts[code] * (
                30.0 / visitor_counts.total()
            )

        return sorted(
            set(visitor_counts) - visited[customer],
            key=lambda code: (-score(code), code),
        )[:5]

    expected = sort_rows(
        (c, rank, code)
        for c in visited
        for rank, code in enumerate(get_top_destinations(c), start=1)
    )
    assert collect_sorted(recommendations.recommend_destinations(sales)) == expected


def test_repeat_model_does_not_leak_future_bookings(spark, sample):
    sales = Mart(spark, sample).sales()
    probabilities = [
        collect_sorted(
            repeat.predict_repeat_probabilities(df, Y2024.date()).drop("booked_again")
        )
        for df in (sales, sales.where("year(booking_timestamp) < 2024").repartition(5))
    ]
    assert probabilities[0] == probabilities[1]


def test_injected_anomalies_rank_highest(spark):
    # Synthetic data: all customers behave alike, except for one agency and the injected anomalies.
    start = datetime(2020, 1, 1)
    day = timedelta(days=1)
    flights = [
        (n, "A", "B", start + n * day, 2, 3000 + n % 9, "Economy") for n in range(400)
    ]
    flights.append((400, "A", "B", start + 400 * day, 2, 29_000, "Economy"))
    customers = [(n, "Ann", "Lee", f"{n}@mail.example", None, "TH") for n in range(500)]

    def make_booking(flight_id, customer_id, quantity=1, lead_days=30):
        return (start + (flight_id - lead_days) * day, flight_id, customer_id, quantity)

    normal_rows = [
        make_booking((n * 7 + n // 490) % 400, 10 + n % 490, 1 + n % 2)
        for n in range(3000)
    ]
    agency_rows = [
        make_booking(n + k, 0, lead_days=25 + k)
        for n in range(0, 390, 10)
        for k in range(10)
    ]
    anomalies_by_signal = {
        "timing": [make_booking(5, 1, lead_days=-3)],
        "quantity": [make_booking(5, 2, quantity=40)],
        "fare": [make_booking(400, 3)],
        "account": [make_booking(5, 999)],
        "repeat": [
            make_booking(50, 4, lead_days=lead_days) for lead_days in (28, 29, 30)
        ],
        "burst": [make_booking(100 + k, 5, lead_days=25 + k) for k in range(8)],
    }
    normal_rows += [make_booking(200 + 10 * k, 5) for k in range(10)]
    cases = [
        (signal, row) for signal, rows in anomalies_by_signal.items() for row in rows
    ]
    bookings = [
        (n, *row)
        for n, row in enumerate([row for _, row in cases] + normal_rows + agency_rows)
    ]
    scores = anomalies.score_bookings(
        create_df(spark, flights, schemas.FLIGHT),
        create_df(spark, bookings + bookings[-50:], schemas.BOOKING),
        create_df(spark, customers, schemas.CUSTOMER),
    )
    ranked = to_pandas(scores).sort_values("score", ascending=False)
    assert sorted(ranked.booking_id) == list(range(len(bookings)))
    top = ranked.head(len(cases)).sort_values("booking_id")
    assert list(zip(top.booking_id, top.main_signal)) == [
        (n, c[0]) for n, c in enumerate(cases)
    ]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_all_models_return_finite_values_on_edge_case_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_ranges = {
        "fare_model": ("predicted_price", 1, math.inf),
        "seat_demand_forecast": ("forecast_seats", 0, math.inf),
        "customer_segments": ("segment", 0, 4),
        "destination_recommendations": ("position", 1, 5),
        "repeat_booking_model": ("probability", 0, 1),
        "booking_anomaly_scores": ("score", 0, math.inf),
    }
    jobs = {
        name: partial(getattr(queries, name), spark, data_dir)
        for name in expected_ranges
    }
    with computed_together(jobs) as results:
        for name, (column, low, high) in expected_ranges.items():
            values = results[name].result()[column].to_pylist()
            assert all(
                math.isfinite(value) and low <= value <= high for value in values
            ), name
            assert values or tables == "empty"
    assert results["seat_demand_forecast"].result().num_rows == 36
