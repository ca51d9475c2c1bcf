"""Strict parsing of raw input text.

Spark's casts and CSV reader are permissive: they trim spaces, accept ``2020`` as a timestamp and
repair stray quotes. Deciding which lines to quarantine requires strict validation, so each value is
matched against a regex before it is cast. The patterns use possessive quantifiers to avoid
backtracking and stack overflows on long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+"

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_WHOLE_NUMBER_PATTERN = r"\A *+(-?[0-9]++)(?:\.0++)?+ *+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as ``bigint``; null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (up to six decimals) as ``timestamp_ntz``; null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign and fractional part."""
    return text.rlike(rf"\A{DECIMAL_PATTERN}\z")


def to_integer(text: Column, strict: bool = False) -> Column:
    """Convert a whole number to ``bigint``, allowing padding and float notation (``201.0``).

    Fractional, malformed and overflowing values become null, or fail the job if ``strict``.
    """
    number = F.when(
        text.rlike(_WHOLE_NUMBER_PATTERN),
        F.regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1),
    )
    number = number.try_cast("bigint")
    if not strict:
        return number
    parse_error = F.raise_error(F.concat(F.lit("not a whole number: "), text))
    return F.when(text.isNotNull(), F.coalesce(number, parse_error))


def split_fields(line: Column, num_fields: int, separator: str = ",") -> Column:
    """Split a delimited line, preserving quotes; null unless it has exactly ``num_fields`` fields.

    Each field must either contain no quotes or separators, or be fully enclosed in double quotes
    with inner quotes doubled. Backslash is not an escape character.
    """
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    field = rf'(?:"(?:[^"]++|"")*+"|[^"{escaped_sep}]*+)'
    is_well_formed = line.rlike(
        rf"\A{field}(?:{escaped_sep}{field}){{{num_fields - 1}}}\z"
    )
    terminated_line = F.concat(line, F.lit(separator))
    return F.when(
        is_well_formed,
        F.regexp_extract_all(terminated_line, F.lit(f"({field}){escaped_sep}"), 1),
    )


def field_value(field: Column) -> Column:
    """Unquote a field from :func:`split_fields`, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))
