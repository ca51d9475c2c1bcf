"""Command-line interface. The process exits with a non-zero status if a job fails."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from aeromart import schemas
from aeromart.catalog import all_queries
from aeromart.incremental import compaction
from aeromart.incremental.bookings import BookingTable
from aeromart.incremental.current import customer_table, flight_table
from aeromart.incremental.report import DELIVERIES, StoredReport
from aeromart.ingest.booking_files import ingest_booking_lines
from aeromart.ingest.customer_files import DEFAULT_TABLE, ingest_customer_lines
from aeromart.inputs.prepare import Sizes, prepare_delivery
from aeromart.inputs.synthetic import DEFAULT_SEED
from aeromart.plans import export, refresh, staging
from aeromart.plans.delivery import INPUT_NAMES, MULTILINE_INPUTS, Delivery
from aeromart.plans.mart import Mart
from aeromart.session import build_session
from aeromart.sources.lines import read_lines
from aeromart.sources.tables import RAW_SCHEMAS
from aeromart.storage.datasets import write_parquet
from aeromart.storage.files import join_path
from aeromart.storage.warehouse import Warehouse
from aeromart.streaming import facts, tables, totals
from aeromart.streaming.feeds import StreamConfig, read_file_stream

Arguments = argparse.Namespace

_REPORT_TABLE = "booking_wide"

# CLI options forwarded to any query that has a parameter of the same name.
_QUERY_OPTIONS = (
    "cutoff",
    "start",
    "months",
    "size",
    "seed",
    "flight_ids",
    "customer_ids",
)

# Maps each streaming job to the option it requires in addition to --feed, if any.
_STREAMS = {
    "bookings": None,
    "sessions": None,
    "fact": "flight_feed",
    "report": "data",
    "hourly-sales": "data",
    "customers": "data",
    "flights": "data",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _parser().parse_args(argv)
    args.run(args)


def _prepare(args: Arguments) -> None:
    """Generate the five CSV inputs from an airport export, stored pages and synthetic data."""
    spark = build_session()
    pages = spark.read.schema(schemas.STORED_PAGE).parquet(args.pages)
    config = Sizes(args.flights, args.customers, args.bookings)
    prepare_delivery(
        read_lines(spark, args.export), pages, args.output, config, args.seed
    ).show()


def _load(args: Arguments) -> None:
    """Overwrite one warehouse table from a delivery."""
    spark = build_session()
    delivery = _create_delivery(spark, args)
    warehouse = _create_warehouse(spark, args)
    refresh.load_table(delivery, warehouse, args.table, args.format, dict(args.option))


def _load_customers(args: Arguments) -> None:
    """Overwrite the customer table from one large file, recording each row's source lines."""
    refresh.load_customers_with_lineage(
        args.file, _create_warehouse(build_session(), args), args.pieces
    )


def _roll_back(args: Arguments) -> None:
    """Roll back a warehouse table to the version before its last load."""
    _create_warehouse(build_session(), args).roll_back(args.table)


def _stage(args: Arguments) -> None:
    """Clean one input of a delivery and stage it as Parquet."""
    staging.StagingArea(
        _create_delivery(build_session(), args), args.staging
    ).stage_input(args.name)


def _refresh(args: Arguments) -> None:
    """Fully refresh all four warehouse tables from a delivery, directly or through staging."""
    if args.resume and not args.staging:
        raise SystemExit("--resume needs --staging")
    spark = build_session()
    delivery = _create_delivery(spark, args)
    warehouse = _create_warehouse(spark, args)
    if args.staging:
        staging_area = staging.StagingArea(delivery, args.staging, resume=args.resume)
        for step, executed in staging.refresh_staged(staging_area, warehouse).items():
            print(f"{step}: {'done' if executed else 'reused'}")
    else:
        refresh.refresh_direct(delivery, warehouse)
    if args.report:
        write_parquet(
            refresh.build_warehouse_report(warehouse),
            join_path(args.report, _REPORT_TABLE),
        )


def _report(args: Arguments) -> None:
    """Build and write the 25-column report from the warehouse tables."""
    report_df = refresh.build_warehouse_report(_create_warehouse(build_session(), args))
    (export.export_by_country if args.csv else write_parquet)(
        report_df, join_path(args.output, _REPORT_TABLE)
    )


def _ingest_bookings(args: Arguments) -> None:
    """Stage valid lines from booking files and quarantine the rest."""
    lines = read_lines(build_session(), args.input)
    ingest_booking_lines(lines, args.output).groupBy("status").count().show()


def _ingest_customers(args: Arguments) -> None:
    """Load valid lines from customer files into a table and quarantine the rest."""
    spark = build_session()
    lines = read_lines(spark, args.input)
    warehouse = _create_warehouse(spark, args)
    validation_results = ingest_customer_lines(
        lines, warehouse, args.output, args.table
    )
    validation_results.groupBy("status").count().show()


def _append(args: Arguments) -> None:
    """Append booking files to the booking table, skipping duplicates."""
    spark = build_session()
    BookingTable(spark, args.table).add_lines(read_lines(spark, args.input))


def _update(args: Arguments) -> None:
    """Incrementally apply one delivery to the stored tables and their report."""
    spark = build_session()
    report = StoredReport(spark, args.store)
    if args.data:
        report.start_from(Mart(spark, args.data))
    if "line" in RAW_SCHEMAS[args.delivery].names:
        input_df = read_lines(spark, args.input)
    else:
        input_df = spark.read.schema(RAW_SCHEMAS[args.delivery]).parquet(args.input)
    print(f"bookings worked out again: {report.apply(args.delivery, input_df)}")
    if args.report:
        write_parquet(report.read(), join_path(args.report, _REPORT_TABLE))


def _compact(args: Arguments) -> None:
    """Compact small files in a booking table partitioned by month."""
    table = compaction.monthly_bookings_table(build_session(), args.table)
    compaction.compact(table, args.rows_per_file).orderBy(table.partition).show(1000)


def _stream(args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    required_option = _STREAMS[args.job]
    if required_option and not getattr(args, required_option):
        raise SystemExit(
            f"the {args.job} job needs --{required_option.replace('_', '-')}"
        )
    spark = build_session()
    mart = Mart(spark, args.data)
    config = StreamConfig(args.checkpoint, args.every)

    def read_feed(schema=schemas.BOOKING, path=args.feed):
        options = {"file_format": args.format, "files_per_batch": args.files_per_batch}
        return read_file_stream(spark, path, schema, **options)

    match args.job:
        case "bookings":
            query = tables.ingest_bookings(
                read_feed(), BookingTable(spark, args.table), config
            )
        case "sessions":
            table = totals.SessionTable(spark, args.table)
            query = totals.maintain_sessions(read_feed(), table, config)
        case "fact":
            flights = read_feed(schemas.FLIGHT, args.flight_feed)
            query = facts.StreamingFactTable(spark, args.table).start(
                flights, read_feed(), config
            )
        case "report":
            query = facts.maintain_report(read_feed(), mart, args.table, config)
        case "hourly-sales":
            table = totals.get_hourly_sales_table(spark, args.table)
            query = totals.maintain_hourly_sales(
                read_feed(), mart.flights(), table, config
            )
        case "customers":
            table = customer_table(spark, args.table)
            table.start_from(mart.customers())
            query = tables.apply_updates(
                read_feed(schemas.CUSTOMER_UPDATE), table, config
            )
        case "flights":
            table = flight_table(spark, args.table)
            table.start_from(mart.raw("flights"))
            query = tables.apply_updates(
                read_feed(schemas.FLIGHT_UPDATE), table, config
            )
    query.awaitTermination()


def _query(args: Arguments) -> None:
    """Run a query on a directory of raw tables; see the list command for available queries."""
    query = all_queries()[args.name]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := set(kwargs) - set(query_params):
        raise SystemExit(
            f"{args.name} takes no --{unsupported.pop().replace('_', '-')}"
        )
    if "output" in query_params:
        kwargs["output"] = args.output
    result = query(build_session(), args.data, **kwargs)
    if args.output:
        write_parquet(result, join_path(args.output, "results", args.name))
    else:
        result.show()


def _list(_: Arguments) -> None:
    """List all queries with a one-line description of each."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _create_delivery(spark: SparkSession, args: Arguments) -> Delivery:
    return Delivery(spark, args.input, multiline=args.multiline)


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.database, args.location)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aeromart", description="An airline's booking warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ):
        """Register a subcommand and return its ``add_argument`` method."""
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    delivery_parser = argparse.ArgumentParser(add_help=False)
    delivery_parser.add_argument(
        "--input", required=True, help="folder with the delivered CSV inputs"
    )
    delivery_parser.add_argument(
        "--multiline",
        action="append",
        default=[],
        choices=MULTILINE_INPUTS,
        help="a large input whose values may have line breaks; may be repeated",
    )
    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--database", required=True, help="created if it is missing"
    )
    database_parser.add_argument(
        "--location", help="folder for the files of a new database"
    )
    lines_parser = argparse.ArgumentParser(add_help=False)
    lines_parser.add_argument(
        "--input", required=True, help="the delivered file, or a folder of them"
    )

    add_arg = add_command("prepare", _prepare)
    add_arg("--export", required=True, help="the semicolon-separated airport file")
    add_arg("--pages", required=True, help="Parquet table of stored country pages")
    add_arg("--output", required=True, help="folder for the five inputs")
    for dataset in ("flights", "customers", "bookings"):
        add_arg(
            f"--{dataset}",
            type=int,
            default=getattr(Sizes, dataset),
            help="rows to generate",
        )
    add_arg("--seed", type=int, default=DEFAULT_SEED)

    add_arg = add_command("load", _load, delivery_parser, database_parser)
    add_arg("table", choices=refresh.TABLES)
    add_arg("--format", help="file format of the table; Parquet by default")
    add_arg(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a writer option, such as: compression zstd",
    )

    add_arg = add_command("load-customers", _load_customers, database_parser)
    add_arg("--file", required=True, help="CSV file whose values may have line breaks")
    add_arg(
        "--pieces",
        type=int,
        help="parallel pieces to read it in; by its size otherwise",
    )

    add_command("roll-back", _roll_back, database_parser)("table")

    add_arg = add_command("stage", _stage, delivery_parser)
    add_arg("name", choices=INPUT_NAMES)
    add_arg("--staging", required=True, help="folder for the staged datasets")

    add_arg = add_command("refresh", _refresh, delivery_parser, database_parser)
    add_arg("--staging", help="stage in this folder before any table is replaced")
    add_arg(
        "--resume",
        action="store_true",
        help="skip the steps that an earlier run finished",
    )
    add_arg(
        "--report",
        help=f"then write the report to {_REPORT_TABLE} in this folder, as Parquet",
    )

    add_arg = add_command("report", _report, database_parser)
    add_arg(
        "--output", required=True, help=f"folder in which {_REPORT_TABLE} is replaced"
    )
    add_arg(
        "--csv", action="store_true", help="write CSV, one folder per departure country"
    )

    add_arg = add_command("ingest-bookings", _ingest_bookings, lines_parser)
    add_arg(
        "--output", required=True, help="folder for the staged rows and the quarantine"
    )

    add_arg = add_command(
        "ingest-customers", _ingest_customers, lines_parser, database_parser
    )
    add_arg("--table", default=DEFAULT_TABLE, help="table for the good rows")
    add_arg("--output", required=True, help="folder for the quarantine")

    add_command("append", _append, lines_parser)(
        "--table", required=True, help="folder of the bookings"
    )

    add_arg = add_command("update", _update)
    add_arg("delivery", choices=DELIVERIES)
    add_arg(
        "--input",
        required=True,
        help="the delivered text files, or the updates as Parquet",
    )
    add_arg(
        "--store", required=True, help="folder of the stored tables and their report"
    )
    add_arg("--data", help="folder of raw tables to start from, if the store is new")
    add_arg(
        "--report",
        help=f"then write the report to {_REPORT_TABLE} in this folder, as Parquet",
    )

    add_arg = add_command("compact", _compact)
    add_arg(
        "--table",
        required=True,
        help="folder with one booking_month folder for each month",
    )
    add_arg("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=_STREAMS)
    add_arg("--feed", required=True, help="folder in which bookings or updates arrive")
    add_arg("--table", required=True, help="folder of the table to keep current")
    add_arg(
        "--checkpoint",
        required=True,
        help="folder in which the job records its progress",
    )
    add_arg("--data", help="folder of raw tables, to join with or start from")
    add_arg("--flight-feed", help="folder in which flights arrive")
    add_arg("--format", choices=["parquet", "csv"], default="parquet")
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--every",
        help="look for files at this interval, such as '1 minute', and never end",
    )

    add_arg = add_command("query", _query)
    add_arg("name", choices=all_queries(), metavar="NAME")
    add_arg("--data", required=True, help="folder of raw Parquet tables")
    add_arg("--output", help="folder for the result and for whatever the query stores")
    add_arg(
        "--cutoff", type=date.fromisoformat, help="when training, or activity, ends"
    )
    add_arg(
        "--start", type=datetime.fromisoformat, help="when the traveller is at the hub"
    )
    add_arg(
        "--months", type=_month, nargs="+", metavar="YYYY-MM", help="months to reload"
    )
    add_arg("--size", type=int, help="rows to generate")
    add_arg("--seed", type=int, help="seed of the generated rows")
    for flag in ("--flight-ids", "--customer-ids"):
        add_arg(
            flag,
            type=int,
            nargs=2,
            metavar=("LOW", "HIGH"),
            help="ids that bookings refer to",
        )

    add_command("list", _list)
    return parser
