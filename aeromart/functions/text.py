"""String cleaning and normalization."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII substitutes for letters that have no Unicode decomposition.
_ASCII_REPLACEMENTS = {
    "æ": "a",
    "đ": "d",
    "ð": "d",
    "ı": "i",
    "ł": "l",
    "ø": "o",
    "œ": "o",
    "ß": "s",
}
_ACCENTED_LATIN = [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]


def extract_pattern(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first regex match. Non-matches return null so they never join."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def two_character_code(iso_codes: Column) -> Column:
    """Extract the leading code (two ASCII letters, digits or ``_``) from e.g. ``TH / THA``."""
    return extract_pattern(iso_codes, r"\A([A-Za-z0-9_]{2})")


def sentinel_to_null(text: Column, sentinel: str = "") -> Column:
    """Replace values equal to ``sentinel`` with null."""
    return F.nullif(text, F.lit(sentinel))


def first_token(text: Column) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return extract_pattern(text, r"(\S+)")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def fold_letters(text: Column) -> Column:
    """Lowercase the text, strip Latin accents and remove non-letter characters."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in _ACCENTED_LATIN
    }
    ascii_map = {
        k: v for k, v in base_chars.items() if k.islower() and v.isascii()
    } | _ASCII_REPLACEMENTS
    unaccented = F.translate(
        F.lower(text), "".join(ascii_map), "".join(ascii_map.values())
    )
    return F.regexp_replace(unaccented, r"\P{L}+", "")
