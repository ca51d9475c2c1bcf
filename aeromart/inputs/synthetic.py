"""Synthetic flight, customer and booking datasets of any size, for demos and load tests.

Output is deterministic for a given seed, regardless of partitioning. Columns are deliberately
independent: fares do not depend on the class, nor booking times on the departure, so some rows
fail the cleaning rules.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.draws import RowRandomGenerator
from aeromart.operators.joins import join_dimension
from aeromart.operators.ordered import with_row_number
from aeromart.plans.cleaning import DURATION_RANGE_HOURS, FARE_BANDS, ROUTE_KEYS
from aeromart.storage.scratch import materialize_with_metric

DEFAULT_SEED = 42

# Sampling ranges; all bounds are inclusive.
DATE_RANGE = (datetime(2010, 1, 1), datetime(2024, 12, 31, 23, 59))
PRICE_RANGE_BAHT = (500, 49_999)
QUANTITY_RANGE = (1, 4)
BOOKED_ID_RANGE = (0, 9_998)

# Random words are built from consonant-vowel syllables. The domains are reserved for examples.
_CONSONANTS, _VOWELS = "bdfghklmnprstvz", "aeiou"
_EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]

_ROWS_PER_TASK = 2_000_000


def generate_flights(
    airports: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``size`` flights between sampled ``airports``; origin may equal destination."""
    rng = RowRandomGenerator(seed, F.col("flight_id"))
    flights = _ids(airports.sparkSession, size, "flight_id").withColumns(
        {
            "departing_timestamp": rng.timestamp("departure", *DATE_RANGE),
            "duration_hours": rng.integer("duration", *DURATION_RANGE_HOURS),
            "price_baht": rng.integer("price", *PRICE_RANGE_BAHT),
            "flight_class": rng.choice("class", list(FARE_BANDS)),
        }
    )
    flights = with_sampled_columns(
        flights, rng, airports.select("airport_code"), ROUTE_KEYS
    )
    return flights.select(*schemas.FLIGHT.names)


def generate_customers(
    countries: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``size`` customers with country codes sampled from ``iso_codes`` prefixes."""
    rng = RowRandomGenerator(seed, F.col("customer_id"))
    mailbox = F.concat(_random_word(rng, "mailbox", 3), rng.digits("mailbox number", 4))
    customers = _ids(countries.sparkSession, size, "customer_id").withColumns(
        {
            "first_name": F.initcap(_random_word(rng, "first name", 2)),
            "last_name": F.initcap(_random_word(rng, "last name", 3)),
            "email": F.concat_ws("@", mailbox, rng.choice("domain", _EMAIL_DOMAINS)),
            "phone": F.concat(F.lit("0"), rng.digits("phone", 9)),
        }
    )
    codes = countries.select(F.substring("iso_codes", 1, 2))
    return with_sampled_columns(customers, rng, codes, ["country_code"]).select(
        *schemas.CUSTOMER.names
    )


def generate_bookings(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    flight_ids: tuple[int, int] = BOOKED_ID_RANGE,
    customer_ids: tuple[int, int] = BOOKED_ID_RANGE,
) -> DataFrame:
    """Generate ``size`` bookings with flight and customer IDs in the given inclusive ranges."""
    rng = RowRandomGenerator(seed, F.col("booking_id"))
    return _ids(spark, size, "booking_id").withColumns(
        {
            "booking_timestamp": rng.timestamp("booked", *DATE_RANGE),
            "flight_id": rng.integer("flight", *flight_ids),
            "customer_id": rng.integer("customer", *customer_ids),
            "quantity": rng.integer("quantity", *QUANTITY_RANGE),
        }
    )


def with_sampled_columns(
    df: DataFrame, rng: RowRandomGenerator, pool: DataFrame, columns: list[str]
) -> DataFrame:
    """Add ``columns``, each sampled uniformly from the single string column of ``pool``.

    Null and empty values are excluded because a CSV file cannot preserve them. The pool is
    indexed in sorted order, so the result does not depend on the order of its files.
    """
    values = with_row_number(
        pool.toDF("value").where("value <> ''"), ["value"], "ticket"
    )
    values, pool_size = materialize_with_metric(values, "pool", F.count("*"))
    if not pool_size and not df.isEmpty():
        raise ValueError(f"there are no values to draw {' and '.join(columns)} from")
    for name in columns:
        keyed_df = df.withColumn("ticket", rng.integer(name, 0, max(pool_size - 1, 0)))
        df = join_dimension(
            keyed_df, values.withColumnRenamed("value", name), "ticket"
        ).drop("ticket")
    return df


def _ids(spark: SparkSession, size: int, name: str) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, size // _ROWS_PER_TASK)
    return spark.range(0, size, 1, num_partitions).toDF(name)


def _random_word(rng: RowRandomGenerator, tag: str, num_syllables: int) -> Column:
    syllables = "".join(
        consonant + vowel for consonant in _CONSONANTS for vowel in _VOWELS
    )
    indices = [
        rng.integer(f"{tag} {i}", 0, len(syllables) // 2 - 1)
        for i in range(num_syllables)
    ]
    return F.concat(
        *[
            F.substring(F.lit(syllables), (2 * index + 1).cast("int"), 2)
            for index in indices
        ]
    )
