"""Tests for physical plan properties needed at scale: pushdown, join strategy and skew handling."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from aeromart.catalog import all_queries
from aeromart.operators.joins import with_keys_in, without_keys_in
from aeromart.plans.mart import Mart
from aeromart.sources.tables import RAW_SCHEMAS
from aeromart.streaming.facts import maintain_report
from aeromart.streaming.feeds import StreamConfig, read_file_stream
from tests.support import LARGE_DATA_SETTINGS, clone_session

QUERIES = all_queries()


@pytest.fixture(scope="module")
def in_many_files(spark, awkward, tmp_path_factory):
    """Write the edge-case tables with bookings in several files, as Spark splits by input file."""
    folder = tmp_path_factory.mktemp("split")
    for table in ("flights", "bookings", "airline_customers", "airports", "countries"):
        df = (
            Mart(spark, awkward).raw(table).repartition(3 if table == "bookings" else 1)
        )
        df.write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("name", ["clean_airports", "clean_countries", "clean_flights"])
def test_cleaning_needs_no_shuffle(spark, sample, name):
    assert "Exchange" not in get_query_plan(QUERIES[name](spark, sample))


def test_fare_band_filters_are_pushed_down_and_columns_pruned(spark, sample):
    plan = get_query_plan(Mart(spark, sample).sales().select("booking_id"), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(price_baht,1000\)", plan)
    assert "duration_hours" not in plan and "quantity" not in plan


@pytest.mark.parametrize(
    "key, value, scans",
    [("customer_id", 12345, 2), ("flight_id", 7, 2), ("departure_airport", "BKK", 1)],
)
def test_report_join_key_filter_is_pushed_down(spark, sample, key, value, scans):
    wide_df = Mart(spark, sample).wide()
    plan = get_query_plan(wide_df.where(wide_df[key] == value), "formatted")
    assert len(re.findall(rf"PushedFilters: .*EqualTo\({key},{value}\)", plan)) == scans


def test_report_shuffles_only_large_tables(spark, sample):
    broadcast_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "80k"}
    )
    plan = get_query_plan(Mart(broadcast_session, sample).wide())
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (2, 5)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_report_does_not_force_broadcast_joins(large, sample):
    assert "Broadcast" not in get_query_plan(Mart(large, sample).wide())


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session in which AQE treats any partition above the median size as skewed."""
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        "spark.sql.shuffle.partitions": "4",
    }
    return clone_session(spark, LARGE_DATA_SETTINGS | skew_settings)


@pytest.mark.parametrize(
    "name, key",
    [
        ("booking_wide", "customer_id"),
        ("customer_country_class_mix", "customer_id"),
        ("revenue_geography_rollup", "customer_id"),
        ("top_routes_per_year", "flight_id"),
        ("flight_seats_sold", "flight_id"),
    ],
)
def test_skew_join_applies_even_when_grouping_by_join_key(
    splitting, in_many_files, name, key
):
    result = QUERIES[name](splitting, in_many_files)
    result.collect()
    assert f"SortMergeJoin(skew=true) [{key}" in get_query_plan(result)


@pytest.mark.parametrize("keep", [with_keys_in, without_keys_in])
def test_skew_join_applies_with_hot_key_on_both_sides(splitting, in_many_files, keep):
    bookings = Mart(splitting, in_many_files).raw("bookings")
    result = keep(bookings, bookings.where("quantity = 1"), ["flight_id"])
    counts_df = result.groupBy("flight_id").count()
    counts_df.collect()
    assert "SortMergeJoin(skew=true)" in get_query_plan(counts_df)


def test_skew_join_applies_in_streaming_query(
    splitting, in_many_files, tmp_path, capsys
):
    stream_df = read_file_stream(
        splitting, f"{in_many_files}/bookings.parquet", RAW_SCHEMAS["bookings"]
    )
    stream_config = StreamConfig(str(tmp_path / "checkpoint"))
    query = maintain_report(
        stream_df, Mart(splitting, in_many_files), tmp_path / "report", stream_config
    )
    query.awaitTermination()
    query.explain()
    assert "SortMergeJoin(skew=true) [flight_id" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["top_routes_per_year", "top_customers_per_country"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_query_plan(QUERIES[name](spark, sample))
    )
