"""Tests for file readers and writers. All personal data and malformed lines are synthetic."""

import pytest

from aeromart import schemas
from aeromart.sources.csv_files import read_csv, read_csv_by_header
from aeromart.sources.html import extract_html_table
from aeromart.sources.lines import read_lines
from aeromart.storage.datasets import write_csv, write_csv_indexed
from aeromart.storage.scratch import settings
from tests.awkward import LARGEST, TEXTS
from tests.support import at, create_df, sort_rows, collect_sorted, write_files

ID_NAME_SCHEMA = schemas.record(id=schemas.INTEGER, name=schemas.TEXT)


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, tmp_path):
    timestamps = [at("2021-03-14 02:30:00.000001"), at("0001-01-01"), None]
    rows = [
        (text, LARGEST - n, timestamps[n % 3], text) for n, text in enumerate(TEXTS)
    ]
    source_df = create_df(
        spark, rows, "first string, id long, time timestamp_ntz, last string"
    )
    write_csv(source_df.limit(1), str(tmp_path))
    write_csv(source_df, str(tmp_path))
    stored_df = read_csv(spark, str(tmp_path), source_df.schema, multiline=True)
    assert collect_sorted(stored_df) == sort_rows(
        (a or None, b, c, d or None) for a, b, c, d in rows
    )


def test_index_is_first_column_with_blank_header(spark, tmp_path):
    df = create_df(spark, [("x", 0)], "name string, n long").coalesce(1)
    write_csv_indexed(df, str(tmp_path), "n")
    assert [part.read_text() for part in tmp_path.glob("part-*")] == [",name\n0,x\n"]


@pytest.mark.parametrize(
    "text",
    ["name,id\n1,2\n", "id,name\nx,a\n", "id,name\n1\n", "id,name\n1,a,b\n", "1,a\n"],
)
def test_explicit_schema_is_enforced_in_every_file(spark, tmp_path, text):
    folder = write_files(tmp_path, {"a.csv": "id,name\n1,a\n", "b.csv": text})
    with pytest.raises(Exception, match="b.csv"):
        read_csv(spark, folder, ID_NAME_SCHEMA).collect()


def test_types_are_inferred_unless_overridden(spark, tmp_path):
    text = """id;phone;seen;code
5000000000;0012;2021-03-14 02:30:00.000001;NA
2;;2020-01-01 00:00:00;
"""
    folder = write_files(tmp_path, {"a.csv": text})
    df = read_csv_by_header(
        spark, folder, separator=";", infer_types=True, types={"phone": schemas.TEXT}
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "timestamp_ntz",
        "string",
    ]
    assert collect_sorted(df) == [
        (2, None, at("2020-01-01"), None),
        (5000000000, "0012", at("2021-03-14 02:30:00.000001"), "NA"),
    ]
    with pytest.raises(ValueError, match="fax"):
        read_csv_by_header(spark, folder, types={"fax": schemas.TEXT})


def test_read_csv_by_header_requires_matching_headers(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ",A,B\n0,1,2\n", "b.csv": ",A,B\n1,3,4\n"})
    df = read_csv_by_header(spark, folder)
    assert (df.columns, collect_sorted(df)) == (
        ["_c0", "A", "B"],
        [("0", "1", "2"), ("1", "3", "4")],
    )
    write_files(tmp_path, {"b.csv": ",B,A\n1,3,4\n"})
    with pytest.raises(Exception, match="csv"):
        read_csv_by_header(spark, folder).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(2000)],
        "b.csv": ["é", "b"],
    }
    folder = write_files(
        tmp_path, {name: "\r\n".join(files[name]) + "\n" for name in files}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = collect_sorted(read_lines(spark, folder))
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    assert lines == sort_rows(expected)


def test_extract_html_table(spark):
    first_table = """<TABLE title="a > b"><thead><tr><th> b </th><th>A</th></tr></thead>
        <tr><td class='x>y'>1 &amp;lt; <i>2</i></td><td>&nbsp;x < y\n</td></tr>
        <tr><td></td></tr></table>"""
    second_table = "<table><tr><td>a</td></tr><tr><td>second</td></tr></table>"
    ignored_markup = f"<!-- {second_table} --><script>'{second_table}'</script><tablet>"
    pages = create_df(
        spark,
        [(1, ignored_markup + first_table + second_table), (2, None), (3, "")],
        "id long, html string",
    )

    def extract(**options):
        return collect_sorted(
            extract_html_table(pages, {"a": "a", "B": "b"}, keep=["id"], **options)
        )

    assert extract() == [(1, 0, "x < y", "1 &lt; 2"), (1, 1, None, None)]
    assert extract(index=1) == [(1, 0, "second", None)]
    assert extract(index=1, required=["B"]) == []


def test_extract_html_table_handles_omitted_closing_tags(spark):
    pages = create_df(
        spark,
        [("<table><tr><th>A<th>B<tr><td>1<td>2<tr><td>3</tbody>",)],
        "html string",
    )
    rows = collect_sorted(extract_html_table(pages, {"A": "a", "B": "b"}))
    assert rows == [(0, "1", "2"), (1, "3", None)]


def test_extract_html_table_handles_large_tables(spark):
    body = "".join(f"<tr><td><b>{n}</b></td></tr>" for n in range(30_000))
    pages = create_df(
        spark, [(f"<table><tr><th>N</th></tr>{body}</table>",)], "html string"
    )
    rows = collect_sorted(extract_html_table(pages, {"N": "n"}))
    assert rows == sort_rows((n, str(n)) for n in range(30_000))
