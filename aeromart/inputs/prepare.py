"""Generation of a complete input delivery for the refresh."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aeromart.inputs import synthetic
from aeromart.inputs.airport_export import convert_export
from aeromart.inputs.country_pages import deduplicate_countries, write_country_file
from aeromart.plans.delivery import input_path
from aeromart.plans.steps import run_together
from aeromart.sources.csv_files import read_csv
from aeromart.storage.datasets import write_csv


@dataclass(frozen=True)
class Sizes:
    """Synthetic row counts and the inclusive ID ranges that bookings reference."""

    flights: int = 200_000
    customers: int = 100_000
    bookings: int = 400_000
    booked_flight_ids: tuple[int, int] = synthetic.BOOKED_ID_RANGE
    booked_customer_ids: tuple[int, int] = synthetic.BOOKED_ID_RANGE


def write_input(df: DataFrame, location: str, name: str) -> DataFrame:
    """Overwrite one generated input of the delivery at ``location`` and read it back.

    Multiline parsing is enabled only if a written value contained a line break.
    """
    path = input_path(location, name)
    observation = Observation()
    text = F.concat_ws(
        "", *[column for column, dtype in df.dtypes if dtype == "string"]
    )
    multiline_count = F.count_if(text.contains("\n") | text.contains("\r")).alias(
        "breaks"
    )
    write_csv(df.observe(observation, multiline_count), path)
    return read_csv(
        df.sparkSession, path, df.schema, multiline=observation.get["breaks"] > 0
    )


def prepare_delivery(
    export_lines: DataFrame,
    pages: DataFrame,
    location: str,
    config: Sizes = Sizes(),
    seed: int = synthetic.DEFAULT_SEED,
) -> DataFrame:
    """Overwrite the five CSV inputs at ``location`` and return their row and column counts.

    Airports come from the export and countries from the pages. Flights and customers sample their
    codes from those two files, so their foreign keys match the data that the refresh will load.
    """
    spark = pages.sparkSession

    def airports_and_flights() -> dict[str, DataFrame]:
        airports = convert_export(export_lines, input_path(location, "airport"))
        flights = synthetic.generate_flights(airports, config.flights, seed)
        return {"airport": airports, "flight": write_input(flights, location, "flight")}

    def countries_and_customers() -> dict[str, DataFrame]:
        countries = write_country_file(
            deduplicate_countries(pages), input_path(location, "country")
        )
        customers = synthetic.generate_customers(countries, config.customers, seed)
        return {
            "country": countries,
            "customer": write_input(customers, location, "customer"),
        }

    def bookings() -> dict[str, DataFrame]:
        df = synthetic.generate_bookings(
            spark,
            config.bookings,
            seed,
            config.booked_flight_ids,
            config.booked_customer_ids,
        )
        return {"booking": write_input(df, location, "booking")}

    steps = (airports_and_flights, countries_and_customers, bookings)
    step_results = run_together(spark, {step.__name__: step for step in steps})
    counts = [
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for datasets in step_results.values()
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, counts)
