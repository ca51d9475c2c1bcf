"""The fact table: one row per sale, defined as a booking on a valid flight made before departure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.operators.joins import join_dimension


def booked_before_departure() -> Column:
    """Check that a booking was made strictly before departure; null if either timestamp is null."""
    return F.col("booking_timestamp") < F.col("departing_timestamp")


def booking_with_flight(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join ``bookings`` to already cleaned ``flights``, keeping bookings made before departure."""
    joined_df = join_dimension(
        bookings.select(*schemas.BOOKING.names), flights, "flight_id"
    )
    return joined_df.where(booked_before_departure()).select(*schemas.FACT.names)


def deduplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate by ``booking_id`` to remove redelivered rows."""
    return bookings.dropDuplicates(["booking_id"])


def filter_known_customers(sales: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id``."""
    return sales.where(F.col("customer_id").isNotNull())


def seats() -> Column:
    """Return the seat count of a sale, treating a null quantity as 0."""
    return F.coalesce("quantity", F.lit(0))


def revenue() -> Column:
    """Return the revenue of a sale, in baht."""
    return F.col("price_baht") * seats()


def sales_aggregates() -> list[Column]:
    """Return the ``bookings``, ``seats`` and ``revenue`` aggregates for a group of sales."""
    return [
        F.count("*").alias("bookings"),
        F.sum(seats()).alias("seats"),
        F.sum(revenue()).alias("revenue"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum for each column, aliased to the same name; a null sum becomes 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def departure_year() -> Column:
    """Return the calendar year of a flight's departure."""
    return F.year("departing_timestamp").alias("departure_year")
