"""Extract tables from stored HTML pages using regular expressions that run in the JVM.

Only flat tables are supported; nested tables, ``rowspan`` and ``colspan`` are not.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import sentinel_to_null
from aeromart.operators.columns import with_columns_no_pushdown

# HTML entities to decode. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_NON_CONTENT_PATTERN = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*+>)"
_TAG_PATTERN = rf"</?[A-Za-z]{_ATTRIBUTES_PATTERN}>"
_WHITESPACE = " \t\n\r\f\v"
# Most cells have no tags, entities or surrounding whitespace and can skip cleaning.
_NEEDS_CLEANING_PATTERN = r"\A(?:\s|[^<&]*+(?:[<&]|(?<=\s)))"


def _element_pattern(tag: str) -> Column:
    """Build a regex capturing an element's content up to the next opening or closing ``tag``."""
    content_pattern = rf"(?:[^<]++|<(?!/?{tag}[\s/>]))*+"
    return F.lit(rf"(?i)<{tag}(?=[\s/>]){_ATTRIBUTES_PATTERN}>({content_pattern})")


def _cells(row: Column) -> Column:
    return F.regexp_extract_all(row, _element_pattern("t[dh]"), 1)


def extract_cell_text(markup: Column) -> Column:
    """Return a cell's text with tags stripped, entities decoded and whitespace trimmed."""
    text = F.regexp_replace(markup, _TAG_PATTERN, "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.when(
        markup.rlike(_NEEDS_CLEANING_PATTERN), F.btrim(text, F.lit(_WHITESPACE))
    ).otherwise(markup)


def extract_html_table(
    pages: DataFrame,
    columns: Mapping[str, str],
    *,
    required: Sequence[str] = (),
    keep: Sequence[str] = (),
    html: str = "html",
    index: int = 0,
) -> DataFrame:
    """Extract the body rows of the table at ``index`` in each page, using its first row as header.

    ``columns`` maps headers to output column names, ignoring header case and order. Pages whose
    table is missing a ``required`` header produce no rows. The output contains the page's ``keep``
    columns, a zero-based ``row_index``, then the cell values as strings. Empty or missing cells
    are null.
    """
    tables = F.regexp_extract_all(
        F.regexp_replace(html, _NON_CONTENT_PATTERN, ""), _element_pattern("table"), 1
    )
    table_rows = F.regexp_extract_all(F.get(tables, index), _element_pattern("tr"), 1)
    header = F.transform(
        _cells(F.get("_rows", 0)), lambda cell: F.upper(extract_cell_text(cell))
    )
    df = with_columns_no_pushdown(pages.select(*keep, html), {"_rows": table_rows})
    df = with_columns_no_pushdown(df, {"_header": header})
    for header_name in required:
        df = df.where(F.array_contains("_header", header_name.upper()))

    column_indexes = {
        f"_slot_{name}": (F.array_position("_header", header_name.upper()) - 1).cast(
            "int"
        )
        for header_name, name in columns.items()
    }
    body_rows = F.posexplode(F.slice("_rows", 2, F.size("_rows"))).alias(
        "row_index", "_row"
    )
    df = df.withColumns(column_indexes).select(*keep, *column_indexes, body_rows)
    cell_values = {
        name: extract_cell_text(F.get("_cells", f"_slot_{name}"))
        for name in columns.values()
    }
    return with_columns_no_pushdown(
        df.withColumn("_cells", _cells(F.col("_row"))), cell_values
    ).select(
        *keep,
        F.col("row_index").cast("bigint"),
        *[sentinel_to_null(F.col(name)).alias(name) for name in cell_values],
    )
