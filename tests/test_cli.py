"""End-to-end CLI tests, from raw downloads to the report. All input files are synthetic."""

import pytest

from aeromart import schemas
from aeromart.catalog import all_queries
from aeromart.cli import main
from aeromart.storage.files import make_unique_name
from aeromart.streaming.totals import SessionTable
from tests.support import collect_sorted, run_sql, write_files

BOOKINGS_CSV = ",".join(schemas.BOOKING.names) + "\n1,2020-01-01 00:00:00,5,6,1\n"


def run(command, **options):
    argv = command.split()
    for name, value in options.items():
        argv += [f"--{name.replace('_', '-')}", str(value)]
    main(argv)


def test_prepare_refresh_and_report(spark, sample, tmp_path, capsys):
    lines = run_sql(sample, "SELECT line FROM airport_export ORDER BY line_no")[
        "line"
    ].to_pylist()
    write_files(tmp_path, {"export.csv": "\n".join(lines)})
    delivery_dir = tmp_path / "delivery"
    database = make_unique_name("test")
    row_counts = {"flights": 10_000, "customers": 10_000, "bookings": 20_000}
    pages_path = f"{sample}/country_pages.parquet"
    run(
        "prepare",
        export=tmp_path / "export.csv",
        pages=pages_path,
        output=delivery_dir,
        **row_counts,
    )

    load_options = {
        "input": delivery_dir,
        "database": database,
        "location": tmp_path / "tables",
    }
    run("refresh", **load_options, report=tmp_path / "report")
    # About 60% of fares are valid for their class, and 50% of bookings precede departure.
    assert spark.table(f"{database}.booking_with_flight").count() == pytest.approx(
        6000, rel=0.06
    )
    report_rows = collect_sorted(
        spark.read.parquet(str(tmp_path / "report/booking_wide"))
    )
    assert len(report_rows) > 4000

    run("stage flight", input=delivery_dir, staging=tmp_path / "staged")
    run("refresh --resume", **load_options, staging=tmp_path / "staged")
    assert "stage flight: reused\nstage booking: done" in capsys.readouterr().out
    run("load customer", **load_options)
    run("report", database=database, output=tmp_path / "again")
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "again/booking_wide")))
        == report_rows
    )


@pytest.mark.parametrize(
    "command",
    [
        "load airport --database d",
        "refresh --database d",
        "refresh --input i",
        "query x",
    ],
)
def test_missing_arguments_exit_with_error(command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code


def test_ingest_customer_files(spark, tmp_path):
    line = "1,Ann,Lee,,007,NA\n"
    files = {"a.csv": ",".join(schemas.CUSTOMER.names) + "\n" + line, "b.csv": line}
    input_dir = write_files(tmp_path / "in", files)
    database = make_unique_name("test")
    run("ingest-customers", input=input_dir, database=database, output=tmp_path)
    ingested_df = spark.table(f"{database}.delivered_customer")
    assert collect_sorted(ingested_df) == [
        ("a.csv", 2, 1, "Ann", "Lee", None, "007", "NA")
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/customer_lines"))
    assert collect_sorted(quarantined_df) == [("b.csv", 1, "bad_header", line.strip())]


def test_load_one_customer_file_and_roll_back(spark, tmp_path):
    header = ",".join(schemas.CUSTOMER.names)
    database = make_unique_name("test")
    write_files(tmp_path, {"a.csv": f'{header}\n1,"Ann\nMay",,,,\n', "b.csv": header})
    for name in ("a.csv", "b.csv"):
        run("load-customers", file=tmp_path / name, database=database, pieces=2)
    assert spark.table(f"{database}.customer").isEmpty()
    run("roll-back customer", database=database)
    restored_df = spark.table(f"{database}.customer").select("first_name", "last_line")
    assert collect_sorted(restored_df) == [("Ann\nMay", 3)]


def test_update_new_store(spark, empty, tmp_path, capsys):
    input_dir = write_files(tmp_path / "in", {"a.csv": BOOKINGS_CSV})
    run(
        "update booking_csv",
        input=input_dir,
        store=tmp_path / "store",
        data=empty,
        report=tmp_path,
    )
    assert capsys.readouterr().out == "bookings worked out again: 1\n"
    assert len(spark.read.parquet(str(tmp_path / "booking_wide")).columns) == 25


def test_stream_from_csv_files(spark, tmp_path):
    feed_dir = write_files(
        tmp_path / "in", {"a.csv": BOOKINGS_CSV, "b.csv": BOOKINGS_CSV}
    )
    stream_options = {
        "feed": feed_dir,
        "table": tmp_path / "table",
        "checkpoint": tmp_path / "checkpoint",
    }
    run("stream sessions --format csv", **stream_options)
    assert collect_sorted(
        SessionTable(spark, tmp_path / "table").read().select("bookings")
    ) == [(2,)]
    with pytest.raises(SystemExit, match="--data"):
        run("stream report", **stream_options)


def test_query_and_list(spark, awkward, tmp_path, capsys):
    run(
        "query fact_month_backfill --months 2021-03 2021-11",
        data=awkward,
        output=tmp_path,
    )
    result_df = spark.read.parquet(str(tmp_path / "results/fact_month_backfill"))
    assert result_df.where("reloaded").count() == 2
    reloaded_partitions = {
        path.name for path in (tmp_path / "fact/slot=b").iterdir() if path.is_dir()
    }
    assert reloaded_partitions == {
        "departure_month=2021-03-01",
        "departure_month=2021-11-01",
    }
    with pytest.raises(SystemExit, match="--cutoff"):
        run("query booking_wide --cutoff 2020-01-01", data=awkward)

    run(
        "query generate_bookings --size 3 --flight-ids 8 8",
        data=awkward,
        output=tmp_path,
    )
    generated_df = spark.read.csv(str(tmp_path / "booking.csv"), header=True)
    assert collect_sorted(generated_df.select("flight_id")) == [("8",)] * 3

    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
