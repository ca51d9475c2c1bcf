"""A star schema for dashboard tools that neither drops nor duplicates sales.

The report's inner joins drop sales with an unknown airport or customer and fan out on duplicate
codes. Here each natural key has exactly one dimension member, and unmatched rows reference the
unknown member. Surrogate keys are stable: a member removed from the source is marked as not
current and keeps its key in case it reappears.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.joins import join_dimension
from aeromart.operators.ordered import with_row_number
from aeromart.plans.fact import deduplicate_bookings, revenue
from aeromart.storage.scratch import materialized
from aeromart.storage.warehouse import Warehouse

FACT = "fact_sale"
DATES = "dim_date"
AIRPORTS = "dim_airport"
CUSTOMERS = "dim_customer"
UNKNOWN_KEY = 0

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "booking_date_key": DATES,
    "departure_date_key": DATES,
    "dep_airport_key": AIRPORTS,
    "des_airport_key": AIRPORTS,
    "customer_key": CUSTOMERS,
}


def load_star_schema(
    warehouse: Warehouse,
    sales: DataFrame,
    airports: DataFrame,
    countries: DataFrame,
    customers: DataFrame,
) -> None:
    """Upsert the three dimensions and overwrite the fact table with one row per booking.

    Dimensions load first and never lose keys, so the existing fact table stays valid if the job
    fails. The new one is published only if every foreign key matches exactly one member.
    """
    country_names = countries.groupBy(
        F.col("iso_code_2_digits").alias("country_code")
    ).agg(F.min("country").alias("country"))
    airport_source = _deduplicate_airports(airports).join(
        country_names, "country_code", "left"
    )
    customer_source = customers.select("customer_id", "country_code").join(
        country_names, "country_code", "left"
    )
    airports = _update_dimension(warehouse, AIRPORTS, airport_source, "airport_code")
    customers = _update_dimension(warehouse, CUSTOMERS, customer_source, "customer_id")

    fact = _lookup_surrogate_key(
        deduplicate_bookings(sales),
        customers,
        "customer_id",
        "customer_id",
        "customer_key",
    )
    fact = _lookup_surrogate_key(
        fact, airports, "departure_airport", "airport_code", "dep_airport_key"
    )
    fact = _lookup_surrogate_key(
        fact, airports, "destination_airport", "airport_code", "des_airport_key"
    )
    date_keys = {
        "booking_date_key": _date_key("booking_timestamp"),
        "departure_date_key": _date_key("departing_timestamp"),
    }
    measures = ["flight_class", "quantity", revenue().alias("revenue")]
    fact = fact.withColumns(date_keys).select("booking_id", *FOREIGN_KEYS, *measures)
    with materialized(fact, "fact") as fact:
        _update_date_dimension(
            warehouse, fact.select(F.explode(F.array(*date_keys)).alias("key"))
        )
        check_referential_integrity(warehouse, fact)
        warehouse.replace(FACT, fact)


def check_referential_integrity(warehouse: Warehouse, fact: DataFrame) -> None:
    """Raise ``ValueError`` unless each foreign key in ``fact`` matches exactly one dimension row."""

    def find_violations(foreign_key: str, dimension: str) -> DataFrame:
        key_counts = warehouse.table(dimension).groupBy("key").count()
        fact_keys = fact.select(F.col(foreign_key).alias("key")).distinct()
        return fact_keys.join(key_counts.where("count = 1"), "key", "left_anti").select(
            F.lit(foreign_key)
        )

    violations = reduce(
        DataFrame.union, map(find_violations, FOREIGN_KEYS, FOREIGN_KEYS.values())
    ).distinct()
    if invalid_columns := sorted(column for (column,) in violations.collect()):
        raise ValueError(
            f"keys that match no member or several: {', '.join(invalid_columns)}"
        )


def build_star_report(warehouse: Warehouse) -> DataFrame:
    """Join the stored fact table to its dimension attributes."""
    aliases_by_key = {
        "customer_key": {"customer_id": "customer_id", "country": "country"},
        "booking_date_key": {"date": "booking_date"},
        "departure_date_key": {"date": "departure_date"},
    }
    for prefix in ("dep", "des"):
        attributes = ("airport_code", "airport_name", "country")
        aliases_by_key[f"{prefix}_airport_key"] = {
            name: f"{prefix}_{name}" for name in attributes
        }

    df = warehouse.table(FACT)
    for key, aliases in aliases_by_key.items():
        dim_df = (
            warehouse.table(FOREIGN_KEYS[key])
            .select("key", *aliases)
            .toDF(key, *aliases.values())
        )
        df = join_dimension(df, dim_df, key)
    dim_columns = [
        name for key in FOREIGN_KEYS for name in aliases_by_key[key].values()
    ]
    return df.select("booking_id", *dim_columns, "flight_class", "quantity", "revenue")


def _deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first row per airport code, ordered by country code, name and city, nulls last."""
    attributes = ["country_code", "airport_name", "city_name"]
    sort_key = F.struct(
        *[part for name in attributes for part in (F.isnull(name), F.col(name))]
    )
    deduped_df = airports.groupBy("airport_code").agg(
        F.min_by(F.struct(*attributes), sort_key).alias("row")
    )
    return deduped_df.select("airport_code", "row.*")


def _update_dimension(
    warehouse: Warehouse, name: str, source: DataFrame, natural_key: str
) -> DataFrame:
    """Upsert ``source`` into a dimension, keeping existing surrogate keys and assigning new ones."""
    source = source.dropna(subset=natural_key).withColumn("is_current", F.lit(True))
    if warehouse.has(name):
        existing_df = warehouse.table(name)
    else:
        unknown_member = source.sparkSession.range(
            UNKNOWN_KEY, UNKNOWN_KEY + 1, 1, 1
        ).toDF("key")
        existing_df = unknown_member.unionByName(
            source.limit(0), allowMissingColumns=True
        )

    matched_df = source.join(existing_df.select(natural_key, "key"), natural_key)
    removed_df = existing_df.join(source, natural_key, "left_anti")
    removed_df = removed_df.withColumn("is_current", F.col("key") == UNKNOWN_KEY)
    new_df = with_row_number(
        source.join(existing_df, natural_key, "left_anti"), [natural_key], "key"
    )
    new_df = new_df.withColumn(
        "key", F.col("key") + existing_df.agg(F.max("key")).first()[0] + 1
    )
    merged_df = matched_df.unionByName(removed_df).unionByName(new_df)
    return warehouse.replace(name, merged_df.select("key", *source.columns))


def _update_date_dimension(warehouse: Warehouse, date_keys: DataFrame) -> None:
    if warehouse.has(DATES):
        date_keys = date_keys.union(warehouse.table(DATES).select("key"))
    date = F.date_from_unix_date("key")
    date_parts = {
        "year": F.year(date),
        "month": F.month(date),
        "weekday": F.weekday(date) + 1,
    }
    warehouse.replace(
        DATES, date_keys.distinct().withColumns({"date": date, **date_parts})
    )


def _date_key(timestamp_col: str) -> Column:
    """Return days since the Unix epoch, a stable key that needs no lookup."""
    return F.unix_date(F.col(timestamp_col).cast("date"))


def _lookup_surrogate_key(
    df: DataFrame, dim_df: DataFrame, join_key: str, natural_key: str, foreign_key: str
) -> DataFrame:
    current_keys = (
        dim_df.where("is_current")
        .select(natural_key, "key")
        .toDF(join_key, foreign_key)
    )
    joined_df = df.join(current_keys, join_key, "left")
    return joined_df.withColumn(
        foreign_key, F.coalesce(foreign_key, F.lit(UNKNOWN_KEY))
    )
