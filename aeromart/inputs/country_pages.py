"""Extraction of the country list from stored web pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.text import two_character_code
from aeromart.operators.ordered import with_row_number
from aeromart.operators.ranking import latest_per_key
from aeromart.sources.csv_files import read_small_csv
from aeromart.sources.html import extract_html_table
from aeromart.storage.datasets import write_csv_indexed
from aeromart.storage.scratch import materialize

HEADER_TO_COLUMN = dict(
    zip(schemas.COUNTRY_HEADERS, ["country", "dial_prefix", "iso_codes", "population"])
)

_RECENCY_COLUMNS = ["fetched_at", "page_id", "row_index"]


def extract_countries(
    pages: DataFrame, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract the rows of each page's first table if it has country and ISO code columns."""
    return extract_html_table(
        pages, HEADER_TO_COLUMN, required=["COUNTRY", "ISO CODES"], keep=keep
    )


def write_country_file(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV dataset, with ``row_index`` as an unnamed first column, and read it back."""
    data_columns = [name for name in df.columns if name != "row_index"]
    renamed_df = df.select("row_index", *data_columns).withColumnsRenamed(
        {name: header for header, name in HEADER_TO_COLUMN.items()}
    )
    write_csv_indexed(renamed_df, path, "row_index")
    csv_schema = renamed_df.withColumnRenamed("row_index", "").schema
    stored_df = read_small_csv(df.sparkSession, path, csv_schema)
    return stored_df.toDF("row_index", *data_columns).select(*df.columns)


def deduplicate_countries(pages: DataFrame) -> DataFrame:
    """Return the latest row per country, preferring rows with a code, numbered in name order."""
    df = extract_countries(pages, keep=["page_id", "fetched_at"])
    df = df.withColumn("has_code", two_character_code(F.col("iso_codes")).isNotNull())
    latest_df = latest_per_key(df, ["country"], ["has_code", *_RECENCY_COLUMNS])
    countries = latest_df.where(F.col("country").isNotNull()).select(
        *HEADER_TO_COLUMN.values()
    )
    countries = materialize(countries, "countries")
    return with_row_number(countries, ["country"], "row_index").select(
        *schemas.RAW_COUNTRY.names
    )


def get_latest_country_codes(pages: DataFrame) -> DataFrame:
    """Return each country's latest code, its fetch time, and distinct code and page counts.

    ``codes_seen`` greater than 1 means that the country's code has changed.
    """
    df = extract_countries(pages, keep=["page_id", "fetched_at"])
    df = df.withColumn("code", two_character_code(F.col("iso_codes")))
    latest = F.max(F.struct(*_RECENCY_COLUMNS, "code"))
    # collect_set is bounded here: there are fewer than 4,000 possible two-character ASCII codes.
    return (
        df.dropna(subset=["country", "code"])
        .groupBy("country")
        .agg(
            latest["code"].alias("iso_code_2_digits"),
            latest["fetched_at"].alias("last_seen"),
            F.size(F.collect_set("code")).cast("bigint").alias("codes_seen"),
            F.count_distinct("page_id").alias("pages"),
        )
    )
