"""The denormalized report: sales joined to customer, airport and country details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.operators.joins import join_dimension

WIDE_SCHEMA = schemas.record(
    schemas.record(
        dep_airport_name=schemas.TEXT,
        dep_city_name=schemas.TEXT,
        dep_country_code=schemas.TEXT,
        des_airport_name=schemas.TEXT,
        des_city_name=schemas.TEXT,
        des_country_code=schemas.TEXT,
        dep_country=schemas.TEXT,
        des_country=schemas.TEXT,
    ),
    schemas.FACT,
    first_name=schemas.TEXT,
    last_name=schemas.TEXT,
    email=schemas.TEXT,
    phone=schemas.TEXT,
    cus_country_code=schemas.TEXT,
    country=schemas.TEXT,
)


def lookup_airport(
    df: DataFrame, airports: DataFrame, join_key: str, prefix: str
) -> DataFrame:
    """Add the name, city and country code of the airport in ``join_key``, using ``prefix``."""
    attributes = [
        F.col(name).alias(f"{prefix}_{name}")
        for name in ("airport_name", "city_name", "country_code")
    ]
    return join_dimension(
        df,
        airports.select(F.col("airport_code").alias(join_key), *attributes),
        join_key,
    )


def lookup_country(
    df: DataFrame, countries: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add the country name for the code in ``join_key`` as ``output_col``."""
    lookup_df = countries.select(
        F.col("iso_code_2_digits").alias(join_key), F.col("country").alias(output_col)
    )
    return join_dimension(df, lookup_df, join_key)


def lookup_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's names, contact details and ``cus_country_code``."""
    lookup_df = customers.select(*schemas.CUSTOMER.names)
    lookup_df = lookup_df.withColumnRenamed("country_code", "cus_country_code")
    return join_dimension(df, lookup_df, "customer_id")


def booking_wide(
    fact: DataFrame, airports: DataFrame, countries: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each sale to both airports, its customer and their three countries (25 columns).

    A sale unmatched in any of the six joins is dropped, and a duplicate dimension key causes
    fan-out; the ``quality`` package detects both. Customers are joined first, while rows are
    still narrow, because only that dimension grows large enough to require a shuffle.
    """
    df = lookup_customer(fact, customers)
    df = lookup_airport(df, airports, "departure_airport", "dep")
    df = lookup_airport(df, airports, "destination_airport", "des")
    df = lookup_country(df, countries, "dep_country_code", "dep_country")
    df = lookup_country(df, countries, "des_country_code", "des_country")
    df = lookup_country(df, countries, "cus_country_code", "country")
    return df.select(*WIDE_SCHEMA.names)
