"""Tests for reading multiline CSV files across input splits. All files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from aeromart import schemas
from aeromart.plans.refresh import load_customers_with_lineage
from aeromart.sources.csv_files import read_csv, read_small_csv
from aeromart.sources.multiline import MalformedFileError, read_records
from aeromart.storage.scratch import Workspace
from aeromart.storage.warehouse import Warehouse
from tests.support import sort_rows, collect_sorted, write_files

ID_NAME_SCHEMA = schemas.record(id=schemas.INTEGER, name=schemas.TEXT)
VALID_RECORDS_CSV = '1,"a\nb"\n' * 50


def generate_edge_case_csv(
    num_records: int, line_ending: str
) -> tuple[str, list[tuple]]:
    """Return CSV text and its expected rows, including first and last line numbers.

    Some values look like records or headers, and one value spans several splits.
    """
    rng = random.Random(num_records)
    buffer = io.StringIO(newline="")
    fragments = [
        "\n",
        "\n",
        '"',
        ",",
        "\r",
        "\r\n",
        "é𠂋",
        " ",
        "\\",
        "\n7,fake\n",
        "\nid,name\n",
    ]
    names = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(num_records)
    ]
    names[num_records // 2] = "8,no quote for a long way\n" * num_records
    csv.writer(buffer, lineterminator=line_ending).writerows(
        [ID_NAME_SCHEMA.names, *enumerate(names)]
    )
    rows, line_number = [], 2
    for record_id, name in enumerate(names):
        rows.append(
            (record_id, name or None, line_number, line_number + name.count("\n"))
        )
        line_number = rows[-1][-1] + 1
    return buffer.getvalue(), sort_rows(rows)


@pytest.mark.parametrize("pieces, ending", [(1, "\n"), (8, "\r\n"), (23, "\n")])
def test_rows_and_line_numbers_are_independent_of_split_count(
    large, tmp_path, monkeypatch, pieces, ending
):
    text, expected = generate_edge_case_csv(3000, ending)
    file_counts, original_store = {}, Workspace.store

    def store_spy(workspace, df, label):
        file_counts[label] = len(
            (stored_df := original_store(workspace, df, label)).inputFiles()
        )
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    records = read_records(
        large, write_files(tmp_path, {"a.csv": text}), ID_NAME_SCHEMA, pieces=pieces
    )
    assert collect_sorted(records.drop("file_path")) == expected
    assert file_counts["lines"] == pieces


def test_multiline_reader_matches_whole_file_reader(spark, tmp_path):
    schema = schemas.record(ID_NAME_SCHEMA, at=schemas.TIMESTAMP)
    text = 'ID,name,at\n+1,"a\n\nb",2021-03-14 02:30:00.000001\n\n"2","",2020-01-01T05:00\n,NA,'
    folder = write_files(tmp_path, {"a.csv": text, "b.csv": f"﻿{text}\n", "c.csv": ""})
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(text.encode()))
    rows = collect_sorted(read_csv(spark, folder, schema, multiline=True))
    assert len(rows) == 9 and rows == collect_sorted(
        read_small_csv(spark, folder, schema)
    )


@pytest.mark.parametrize(
    "text, line, fault",
    [
        (f"name,id\n{VALID_RECORDS_CSV}", 1, "the header is not id,name"),
        (
            f"id,name\n{VALID_RECORDS_CSV}2\n{VALID_RECORDS_CSV}x,y\n",
            102,
            "not 2 well-formed fields",
        ),
        (
            f'id,name\n{VALID_RECORDS_CSV}2,"a\nb"c\n{VALID_RECORDS_CSV}',
            102,
            "not 2 well-formed fields",
        ),
        (
            f"id,name\n{VALID_RECORDS_CSV}2.5,a\n{VALID_RECORDS_CSV}3\n",
            102,
            "id is no bigint",
        ),
        (
            f'id,name\n{VALID_RECORDS_CSV}2,"open\n' + "3,a\n" * 99,
            102,
            "a quote is not closed",
        ),
        (
            f'id,name\n{VALID_RECORDS_CSV}2,"stray\n'
            + "3,a\n" * 99
            + VALID_RECORDS_CSV,
            102,
            "longer than 300 bytes",
        ),
    ],
    ids=["header", "short", "quoting", "type", "unclosed", "stray"],
)
def test_first_error_is_reported_regardless_of_split_count(
    spark, tmp_path, text, line, fault
):
    folder = write_files(tmp_path, {"a.csv": text})
    errors = set()
    for num_splits in (1, 7):
        with pytest.raises(
            MalformedFileError, match=f"a.csv, line {line}: .*{fault}"
        ) as exc_info:
            read_records(
                spark, folder, ID_NAME_SCHEMA, pieces=num_splits, max_record_bytes=300
            )
        errors.add(str(exc_info.value))
    assert len(errors) == 1


def test_malformed_file_leaves_customer_table_unchanged(spark, tmp_path):
    warehouse = Warehouse.for_job(spark, str(tmp_path), "test")
    text = ",".join(schemas.CUSTOMER.names) + '\n1,"Ann\nMay",Lee,,007,NA\n'
    folder = write_files(
        tmp_path / "in", {"good.csv": text, "bad.csv": text + '2,"Bo\n'}
    )
    load_customers_with_lineage(f"{folder}/good.csv", warehouse, pieces=3)
    with pytest.raises(MalformedFileError):
        load_customers_with_lineage(f"{folder}/bad.csv", warehouse, pieces=3)
    assert collect_sorted(warehouse.table("customer")) == [
        (1, "Ann\nMay", "Lee", None, "007", "NA", 2, 3)
    ]
