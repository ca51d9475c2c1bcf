"""Test that estimates match the exact results within their stated error bounds."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeromart.estimates import queries
from aeromart.estimates.sampling import stratified_sample
from aeromart.estimates.sketches import find_frequent_customers
from aeromart.plans.mart import Mart
from tests.support import get_data_folder, get_expected_rows, collect_sorted, run_sql


@pytest.fixture(scope="module", params=["sf0.1", "awkward", "empty"])
def data_dir(request):
    if request.param.startswith("sf"):
        return str(get_data_folder(request.param))
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(data_dir):
    return get_expected_rows(data_dir, "booking_with_flight")


def assert_frequency_estimates(rows, exact_counts):
    exact_total = exact_counts.total()
    assert {row[0] for row in rows} >= {
        key for key, count in exact_counts.items() if count >= 0.002 * exact_total
    }
    for customer_id, estimate, total in rows:
        assert total == exact_total and exact_counts[customer_id] >= 0.001 * exact_total
        assert abs(estimate - exact_counts[customer_id]) <= 0.0004 * exact_total


def test_frequent_customers(spark, data_dir):
    customer_ids = run_sql(
        data_dir, "SELECT customer_id FROM bookings WHERE customer_id IS NOT NULL"
    )
    rows = collect_sorted(queries.approx_frequent_customers(spark, data_dir))
    assert_frequency_estimates(rows, Counter(customer_ids[0].to_pylist()))


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    customer_id = (
        F.when(row_id % 500 == 0, -1)
        .when(row_id % 1010 == 1, -2)
        .when(row_id > 998_000, -3)
        .otherwise(row_id)
    )
    bookings_df = spark.range(0, 1_000_000, 1, 3).select(
        customer_id.alias("customer_id")
    )
    exact_counts = Counter(bookings_df.toArrow()[0].to_pylist())
    assert_frequency_estimates(
        collect_sorted(find_frequent_customers(bookings_df)), exact_counts
    )


def test_stratified_sample_depends_on_seed_not_partitioning(spark, sample):
    sales_df = Mart(spark, sample).distinct_sales()
    baseline_rows = collect_sorted(stratified_sample(sales_df, size=20))
    assert (
        collect_sorted(stratified_sample(sales_df.repartition(5), size=20))
        == baseline_rows
    )
    assert collect_sorted(stratified_sample(sales_df, size=20, seed=7)) != baseline_rows
