"""Tests for compaction, erasure and star schema reloads. All customer data is synthetic."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aeromart import schemas
from aeromart.incremental import compaction
from aeromart.incremental.erasure import CustomerRecords
from aeromart.plans import star
from aeromart.storage.plain import ParquetTable
from aeromart.storage.warehouse import Warehouse
from tests.support import at, list_data_files, create_df, sort_rows, collect_sorted


def interrupt_partition_overwrite(monkeypatch, job):
    """Run a job and interrupt it after it overwrites its partitions with incomplete data."""
    original_write = ParquetTable._write

    def write_partial_and_fail(table, df, *args):
        original_write(table, df.limit(1), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_write", write_partial_and_fail)
        job()


def get_file_sizes_by_month(folder):
    row_counts = defaultdict(list)
    for name in list_data_files(folder):
        row_counts[Path(name).parent.name].append(
            pq.read_metadata(Path(folder) / name).num_rows
        )
    return {
        month.partition("=")[2]: sorted(counts) for month, counts in row_counts.items()
    }


@pytest.mark.parametrize("stopped", [False, True])
def test_compaction(spark, tmp_path, monkeypatch, stopped):
    table = compaction.monthly_bookings_table(spark, str(tmp_path))
    small_file_rows = [(1, at("2024-01-31"), 1, 1, 2)] * 3 + [(2, None, 1, 1, None)]
    well_sized_rows = [(n, at("2024-02-01"), 1, 1, 1) for n in range(4)]
    large_file_rows = [(n, at("2024-03-01"), 1, 1, 1) for n in range(17)]
    batches = [
        small_file_rows + well_sized_rows,
        small_file_rows + well_sized_rows[:1],
        small_file_rows + large_file_rows,
    ]
    for rows in batches:
        table.append(create_df(spark, rows, schemas.BOOKING).coalesce(1))
    february_files = {name for name in list_data_files(tmp_path) if "2024-02" in name}

    if stopped:
        interrupt_partition_overwrite(monkeypatch, lambda: compaction.compact(table, 8))
    report = {
        row[0] and row[0].month: row[1:]
        for row in collect_sorted(compaction.compact(table, 8))
    }
    assert report[1] == (9, 1, 18, 2 if stopped else 3, 2)
    assert report[None] == (3, 1, 0, 1 if stopped else 3, 1)
    assert get_file_sizes_by_month(tmp_path) == {
        "2024-01-01": [1, 8],
        "2024-02-01": [1, 4],
        "2024-03-01": [1, 8, 8],
        "none": [3],
    }
    assert collect_sorted(table.read().drop(table.partition)) == sort_rows(
        sum(batches, [])
    )

    files_after = list_data_files(tmp_path)
    compaction.compact(table, 8)
    assert february_files <= files_after == list_data_files(tmp_path)


def make_customer_row(customer_id, name):
    return (customer_id, name, name, f"{name}@example.com", "0123", "TH")


@pytest.mark.parametrize("stopped", [False, True])
def test_erasure_removes_pii_from_all_data_files(spark, tmp_path, monkeypatch, stopped):
    customers = [
        make_customer_row(1, "booker"),
        make_customer_row(2, "updater"),
        make_customer_row(3, "secret"),
        make_customer_row(4, "secret"),
    ]
    updates = [
        (1, at("2020-01-01"), *make_customer_row(2, "updater")),
        (2, at("2019-12-31 23:59:59.999999"), *make_customer_row(3, "secret")),
        (3, at("2024-01-01"), *make_customer_row(None, "secret")),
    ]
    bookings = create_df(
        spark, [(1, at("2020-01-01"), 1, 1, 1), (2, None, 1, 4, 1)], schemas.BOOKING
    )
    records = CustomerRecords(spark, str(tmp_path))
    records.customers.create_if_missing(create_df(spark, customers, schemas.CUSTOMER))
    records.updates.create_if_missing(
        create_df(spark, updates, schemas.CUSTOMER_UPDATE)
    )

    if stopped:
        interrupt_partition_overwrite(
            monkeypatch, lambda: records.erase_inactive(bookings)
        )
    result = records.erase_inactive(bookings)
    assert collect_sorted(
        result.where("erased").select("source", "customer_id", "country_code")
    ) == [
        ("customer", 3, "TH"),
        ("customer", 4, "TH"),
        ("update", 3, "TH"),
        ("update", None, "TH"),
    ]
    stored = str(
        [pq.read_table(path).to_pylist() for path in tmp_path.rglob("part-*.parquet")]
    )
    assert "booker" in stored and "updater" in stored and "secret" not in stored

    files_before = list_data_files(tmp_path)
    records.erase_inactive(bookings)
    assert list_data_files(tmp_path) == files_before


def test_interrupted_erasure_leaves_no_readable_pii_after_recovery(
    spark, tmp_path, monkeypatch
):
    records = CustomerRecords(spark, str(tmp_path))
    customers = [make_customer_row(1, "lapsing"), make_customer_row(2, "lapsed")]
    records.customers.create_if_missing(create_df(spark, customers, schemas.CUSTOMER))
    records.updates.create_if_missing(create_df(spark, [], schemas.CUSTOMER_UPDATE))
    bookings = create_df(spark, [(1, at("2021-01-01"), 1, 1, 1)], schemas.BOOKING)

    interrupt_partition_overwrite(monkeypatch, lambda: records.erase_inactive(bookings))
    key = json.loads((tmp_path / "customers/_changes/pending.json").read_text())["key"]
    recovered_df = records.erase_inactive(bookings).select("customer_id", "first_name")
    assert collect_sorted(recovered_df) == [(1, "lapsing"), (2, None)]
    records.erase_inactive(bookings, at("2022-01-01"))

    for path in filter(Path.is_file, tmp_path.rglob("*")):
        stored_rows = (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else None
        )
        assert "laps" not in str(stored_rows or path.read_bytes()) and key not in str(
            path.read_bytes()
        )


def test_surrogate_keys_are_stable_across_reloads(spark, tmp_path):
    warehouse = Warehouse.for_job(spark, str(tmp_path), "test")
    sale = (
        1,
        "MMM",
        "ZZZ",
        at("2024-01-02"),
        1,
        5000,
        "Economy",
        1,
        at("2024-01-01"),
        7,
        2,
    )
    countries = create_df(
        spark, [("Thailand", "TH")], "country string, iso_code_2_digits string"
    )

    def load(airport_codes, customer_ids):
        airports = [(code, "Port", "City", "TH") for code in airport_codes]
        airport_schema = "airport_code string, airport_name string, city_name string, country_code string"
        customers = [
            (customer_id, None, None, None, None, "TH") for customer_id in customer_ids
        ]
        star.load_star_schema(
            warehouse,
            create_df(spark, [sale, sale], schemas.FACT),
            create_df(spark, airports, airport_schema),
            countries,
            create_df(spark, customers, schemas.CUSTOMER),
        )
        keys = dict(
            collect_sorted(warehouse.table(star.AIRPORTS).select("airport_code", "key"))
        )
        report = star.build_star_report(warehouse)
        return keys, collect_sorted(
            report.select("dep_airport_code", "des_airport_code", "customer_id")
        )

    assert load(["MMM", "MMM"], [7]) == ({None: 0, "MMM": 1}, [("MMM", None, 7)])
    keys_after_reload = {None: 0, "MMM": 1, "AAA": 2, "ZZZ": 3}
    assert load(["AAA", "ZZZ"], [5]) == (keys_after_reload, [(None, "ZZZ", None)])

    customers = warehouse.table(star.CUSTOMERS)
    warehouse.replace(star.CUSTOMERS, customers.union(customers))
    with pytest.raises(ValueError, match="several: customer_key$"):
        star.check_referential_integrity(warehouse, warehouse.table(star.FACT))
