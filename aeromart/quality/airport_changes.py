"""Compare two versions of the airport list to assess the impact of replacing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import sentinel_to_null

_COMPARED_COLUMNS = ["airport_code", "airport_name", "city_name", "country_code"]


def diff_airports(
    old_df: DataFrame, new_df: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` airport codes with their flight counts.

    A code is changed if its set of (name, city, country) values differs. Rows without an airport
    code or country are ignored, since the load would not use them.
    """

    def prepare_snapshot(df: DataFrame, is_new: bool) -> DataFrame:
        columns = [
            sentinel_to_null(F.col(name)).alias(name) for name in _COMPARED_COLUMNS
        ]
        valid_df = df.select(*columns).dropna(subset=["airport_code", "country_code"])
        return valid_df.withColumn("is_new", F.lit(is_new))

    comparison_df = (
        prepare_snapshot(old_df, False)
        .unionByName(prepare_snapshot(new_df, True))
        .groupBy(*_COMPARED_COLUMNS)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
    )
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_old") != F.col("in_new")), "changed")
    )
    changes = (
        comparison_df.groupBy("airport_code")
        .agg(change_type.alias("change_type"))
        .dropna()
    )

    origin = F.col("departure_airport")
    destination = F.col("destination_airport")
    route_airports = F.array(origin, F.nullif(destination, origin))
    flight_counts = (
        flights.select(F.explode(route_airports).alias("airport_code"))
        .groupBy("airport_code")
        .count()
    )
    return changes.join(flight_counts, "airport_code", "left").select(
        "airport_code", "change_type", F.coalesce("count", F.lit(0)).alias("flights")
    )
