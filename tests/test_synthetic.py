"""Tests for the value ranges, distributions and reproducibility of synthetic data."""

import calendar
import re
from collections import Counter

import pytest

from aeromart.inputs import queries, synthetic
from tests.support import create_df, collect_sorted, run_sql

SAMPLE_SIZE = 30_000
DAYS_BY_YEAR = {year: 365 + calendar.isleap(year) for year in range(2010, 2025)}


def assert_matches_distribution(values, weights):
    """Assert that only expected values occur, with counts within five standard deviations."""
    weights = weights if isinstance(weights, dict) else dict.fromkeys(weights, 1)
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        probability = weight / total_weight
        stddev = (counts.total() * probability * (1 - probability)) ** 0.5
        assert abs(counts[value] - counts.total() * probability) <= 5 * stddev, value


@pytest.fixture
def airports(spark):
    return create_df(
        spark, zip(["AAA", "AAA", "NA", None, "", "BBB"]), "airport_code string"
    )


def test_flights_match_expected_distributions(airports):
    flights = collect_sorted(synthetic.generate_flights(airports, SAMPLE_SIZE))
    ids, origins, destinations, times, durations, prices, classes = zip(*flights)
    airport_weights = {"AAA": 2, "NA": 1, "BBB": 1}
    assert sorted(ids) == list(range(SAMPLE_SIZE))
    route_weights = {
        (a, b): airport_weights[a] * airport_weights[b]
        for a in airport_weights
        for b in airport_weights
    }
    assert_matches_distribution(zip(origins, destinations), route_weights)
    assert_matches_distribution((time.year for time in times), DAYS_BY_YEAR)
    assert_matches_distribution((time.microsecond % 10 for time in times), range(10))
    assert_matches_distribution(durations, range(1, 15))
    assert_matches_distribution(((price - 500) // 4950 for price in prices), range(10))
    assert_matches_distribution(classes, ["Economy", "Business", "First"])


def test_customers_match_expected_formats_and_distributions(spark):
    countries_df = create_df(
        spark, [("NA / NAM",), ("?",), (" X",), ("NA",), (None,)], "iso_codes string"
    )
    customers = collect_sorted(synthetic.generate_customers(countries_df, SAMPLE_SIZE))
    ids, first_names, last_names, emails, phones, country_codes = zip(*customers)
    assert sorted(ids) == list(range(SAMPLE_SIZE))
    assert all(re.fullmatch("[A-Z][a-z]+", name) for name in first_names + last_names)
    assert all(re.fullmatch(r"\w+@example\.(com|net|org)", email) for email in emails)
    assert all(re.fullmatch(r"0\d{9}", phone) for phone in phones)
    for position in range(1, 10):
        assert_matches_distribution((phone[position] for phone in phones), "0123456789")
    assert_matches_distribution(country_codes, {"NA": 2, "?": 1, " X": 1})


def test_bookings_match_expected_distributions(spark):
    bookings_df = synthetic.generate_bookings(
        spark, SAMPLE_SIZE, flight_ids=(5, 7), customer_ids=(0, 2)
    )
    ids, times, flight_ids, customer_ids, quantities = zip(*collect_sorted(bookings_df))
    assert sorted(ids) == list(range(SAMPLE_SIZE))
    assert_matches_distribution((time.year for time in times), DAYS_BY_YEAR)
    assert_matches_distribution(
        zip(flight_ids, customer_ids), [(f, c) for f in (5, 6, 7) for c in (0, 1, 2)]
    )
    assert_matches_distribution(quantities, range(1, 5))


def test_rows_depend_on_seed_not_partitioning_or_row_count(airports):
    baseline_rows = collect_sorted(synthetic.generate_flights(airports, 200))
    larger_df = synthetic.generate_flights(airports.repartition(3), 500)
    assert collect_sorted(larger_df.where("flight_id < 200")) == baseline_rows
    assert not set(
        collect_sorted(synthetic.generate_flights(airports, 200, seed=7))
    ) & set(baseline_rows)


def test_generate_flights_rejects_empty_airports(airports):
    with pytest.raises(ValueError, match="no values"):
        synthetic.generate_flights(airports.limit(0), 1)


@pytest.mark.parametrize("table", ["flights", "customers", "bookings"])
def test_synthetic_tables_match_source_row_counts_and_have_no_nulls(
    spark, sample, table
):
    source_table = "airline_customers" if table == "customers" else table
    rows = collect_sorted(getattr(queries, f"generate_{table}")(spark, sample))
    assert sorted(row[0] for row in rows) == list(
        range(run_sql(sample, f"FROM {source_table}").num_rows)
    )
    assert not any(None in row for row in rows)
