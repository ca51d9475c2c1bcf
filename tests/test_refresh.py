"""Tests for loading the warehouse from small source files with synthetic customers and errors."""

import os

import pytest

from aeromart import schemas
from aeromart.inputs.prepare import Sizes, prepare_delivery
from aeromart.operators import sizing
from aeromart.plans import refresh, staging
from aeromart.plans.cleaning import clean_airports
from aeromart.plans.delivery import Delivery
from aeromart.storage.scratch import settings
from aeromart.storage.warehouse import Warehouse
from tests.support import at, list_data_files, create_df, collect_sorted, write_files

SOURCE_FILES = {
    "country.csv": """,COUNTRY,ISO CODES
0,Thailand,TH / THA
1,Japan,JP / JPN
2,Namibia,NA / NAM
3,Nowhere,?
""",
    "airport.csv": """\
Airport Code,Airport Name,City Name,Country Name,Country Code,Runway Count,\
City Name geo_name_id,Country Name geo_name_id,coordinates
BKK,Suvarnabhumi,Bangkok,Thailand,TH,3,101,201.0,"13.7, 100.7"
NRT,"Narita ""New"", Intl",Tokyo,Japan,JP,2,\\N,202.0,"35.8, 140.4"
WDH,Hosea Kutako,Windhoek,Namibia,NA,2,103,,"-22.5, 17.5"
XXA,No Country,Limbo,,,1,104,,"0, 0"
XXB,Unlisted Country,Atlantis,Atlantis,ZZ,,105,205.0,"1, 1"
""",
    "customer.csv/1.csv": """customer_id,first_name,last_name,email,phone,country_code
1,Ann,Lee,ann@example.com,0012345678,TH
2,Ben,Ito,ben@example.com,0987654321,NA
""",
    "customer.csv/2.csv": """customer_id,first_name,last_name,email,phone,country_code
3,Cam,Roe,cam@example.com,0000000000,ZZ
""",
    "flight.csv": """\
flight_id,departure_airport,destination_airport,departing_timestamp,duration_hours,price_baht,\
flight_class
1,BKK,NRT,2020-06-01 10:00:00.000500,6,1000,Economy
2,NRT,BKK,2020-06-01 10:00:00,6,30000,Economy
3,BKK,NRT,2020-06-01 10:00:00,6,999,Economy
4,BKK,NRT,2020-06-01 10:00:00,6,30001,Economy
5,BKK,WDH,2020-06-01 10:00:00,14,10000,Business
6,BKK,XXA,2020-06-01 10:00:00,2,100000,Business
7,BKK,NRT,2020-06-01 10:00:00,6,9999,Business
8,BKK,NRT,2020-06-01 10:00:00,6,100001,Business
9,XXB,BKK,2020-06-01 10:00:00,3,30000,First
10,BKK,XXB,2020-06-01 10:00:00,3,200000,First
11,BKK,NRT,2020-06-01 10:00:00,6,29999,First
12,BKK,NRT,2020-06-01 10:00:00,6,200001,First
13,BKK,BKK,2020-06-01 10:00:00,1,5000,Economy
14,BKK,,2020-06-01 10:00:00,1,5000,Economy
15,BKK,NRT,2020-06-01 10:00:00,6,5000,economy
16,BKK,NRT,2020-06-01 10:00:00,6,,Economy
17,XXA,BKK,2020-06-01 10:00:00,2,5000,Economy
""",
    "booking.csv": """booking_id,booking_timestamp,flight_id,customer_id,quantity
1,2020-06-01 10:00:00.000499,1,1,1
2,2020-06-01 10:00:00.000500,1,1,1
3,2020-06-02 00:00:00,1,1,1
4,2020-03-08 02:30:00,2,2,4
5,2020-01-01 00:00:00,5,1,2
6,2020-01-01 00:00:00,3,1,1
7,2020-01-01 00:00:00,99,1,1
8,,2,1,1
9,2020-01-01 00:00:00,17,1,1
10,2020-01-01 00:00:00,6,1,1
11,2020-01-01 00:00:00,9,1,1
12,2020-01-01 00:00:00,10,1,1
13,2020-01-01 00:00:00,2,99,1
14,2020-01-01 00:00:00,2,3,1
""",
}
SALES = [1, 4, 5, 9, 10, 11, 12, 13, 14]


@pytest.fixture
def delivery(spark, tmp_path):
    return Delivery(spark, write_files(tmp_path / "in", SOURCE_FILES))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.for_job(spark, str(tmp_path), "test")


def column(df, name):
    return sorted(
        df.select(name).toArrow()[name].to_pylist(), key=lambda v: (v is None, v)
    )


def collect_warehouse_tables(warehouse):
    return {name: collect_sorted(warehouse.table(name)) for name in refresh.TABLES}


def staged(delivery, tmp_path, resume=False):
    return staging.StagingArea(delivery, str(tmp_path / "staged"), resume=resume)


def test_cleaning_rules(delivery):
    assert column(delivery.clean("country"), "iso_code_2_digits") == [
        "JP",
        "NA",
        "TH",
        None,
    ]
    assert column(delivery.clean("flight"), "flight_id") == [1, 2, 5, 6, 9, 10, 17]
    assert column(delivery.clean("customer"), "phone")[:2] == [
        "0000000000",
        "0012345678",
    ]
    airports = delivery.clean("airport")
    assert "runway_count" in airports.columns
    assert collect_sorted(airports) == [
        ("BKK", "Suvarnabhumi", "Bangkok", "TH", "3", 101, 201),
        ("NRT", 'Narita "New", Intl', "Tokyo", "JP", "2", None, 202),
        ("WDH", "Hosea Kutako", "Windhoek", "NA", "2", 103, None),
        ("XXB", "Unlisted Country", "Atlantis", "ZZ", None, 105, 205),
    ]
    assert collect_sorted(
        clean_airports(delivery.raw("airport"), strict=True)
    ) == collect_sorted(airports)


def test_fare_bands_are_configurable(spark, delivery):
    custom_delivery = Delivery(
        spark, delivery.location, bands={"economy": (1, 5000), "First": (0, 29_999)}
    )
    assert column(custom_delivery.clean("flight"), "flight_id") == [11, 15]


def test_direct_refresh_and_rerun(delivery, warehouse, tmp_path):
    report = refresh.refresh_direct(delivery, warehouse)
    assert column(warehouse.table(refresh.FACT_TABLE), "booking_id") == SALES
    assert column(report, "booking_id") == [1, 4, 5]
    assert collect_sorted(report.where("booking_id = 4")) == [
        (
            'Narita "New", Intl',
            "Tokyo",
            "JP",
            "Suvarnabhumi",
            "Bangkok",
            "TH",
            "Japan",
            "Thailand",
        )
        + (2, "NRT", "BKK", at("2020-06-01 10:00"), 6, 30000, "Economy")
        + (4, at("2020-03-08 02:30"), 2, 4)
        + ("Ben", "Ito", "ben@example.com", "0987654321", "NA", "Namibia")
    ]

    write_files(
        tmp_path / "in",
        {"country.csv": SOURCE_FILES["country.csv"] + "4,Japan,JP / JPN\n"},
    )
    assert column(refresh.refresh_direct(delivery, warehouse), "booking_id") == [
        1,
        1,
        4,
        4,
        5,
    ]


def test_refresh_fails_fast_on_missing_inputs(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="location"):
        Delivery(spark, "")
    incomplete_dir = write_files(
        tmp_path / "in", {"country.csv": SOURCE_FILES["country.csv"]}
    )
    with pytest.raises(FileNotFoundError, match="booking.csv"):
        refresh.refresh_direct(Delivery(spark, incomplete_dir), warehouse)
    assert spark.catalog.listTables(warehouse.database) == []
    assert (
        refresh.load_table(
            Delivery(spark, incomplete_dir), warehouse, "country"
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    "name, table, line",
    [
        ("country", "country", "4,Korea, South,KR / KOR"),
        ("country", "country", "4,Cut"),
        ("airport", "airport", 'AAA,Alpha, Intl,Acity,Aland,AL,1,101,201,"0, 0"'),
        ("airport", "airport", "AAA,Alpha,Acity,Aland,AL"),
        ("airport", "airport", "AAA,Alpha"),
        ("booking", refresh.FACT_TABLE, "15,2020-01-01 00:00:00"),
        ("flight", refresh.FACT_TABLE, "18,BKK,NRT,2020-06-01 10:00:00,6"),
    ],
)
def test_load_fails_on_wrong_field_count(
    delivery, warehouse, tmp_path, name, table, line
):
    rows_before = collect_sorted(refresh.load_table(delivery, warehouse, table))
    write_files(
        tmp_path / "in", {f"{name}.csv": f"{SOURCE_FILES[f'{name}.csv']}{line}\n"}
    )
    with pytest.raises(Exception, match=f"{name}.csv"):
        refresh.load_table(delivery, warehouse, table)
    assert collect_sorted(warehouse.table(table)) == rows_before


def test_default_refresh_preserves_newlines_in_prepared_values(
    spark, warehouse, tmp_path
):
    export_lines = [
        (1, ";".join(schemas.AIRPORT_HEADERS)),
        (2, "AAA;A;B;C;NL;UTC;1;2;0, 0"),
    ]
    page = "<table><tr><th>COUNTRY<th>ISO CODES<tr><td>New\nLand<td>NL / NLD</table>"
    prepare_delivery(
        create_df(spark, export_lines, schemas.EXPORT_LINE),
        create_df(spark, [(1, at("2020-01-01"), "url", page)], schemas.STORED_PAGE),
        str(tmp_path / "in"),
        Sizes(5, 5, 5),
    )
    refresh.refresh_direct(Delivery(spark, str(tmp_path / "in")), warehouse)
    assert collect_sorted(warehouse.table("country")) == [("New\nLand", "NL")]


def test_multiline_input_keeps_other_inputs_splittable(spark, delivery, tmp_path):
    multiline_csv = SOURCE_FILES["customer.csv/2.csv"] + '4,"Two\nLines",Roe,,,TH\n'
    large_csv = SOURCE_FILES["booking.csv"] + "15,2020-01-01 00:00:00,2,3,1\n" * 1000
    write_files(
        tmp_path / "in", {"customer.csv/2.csv": multiline_csv, "booking.csv": large_csv}
    )
    with pytest.raises(Exception, match="2.csv"):
        collect_sorted(delivery.clean("customer"))

    multiline_delivery = Delivery(spark, delivery.location, multiline=["customer"])
    assert "Two\nLines" in column(multiline_delivery.clean("customer"), "first_name")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert multiline_delivery.clean("booking").rdd.getNumPartitions() > 3
    with pytest.raises(ValueError, match="multiline"):
        Delivery(spark, delivery.location, multiline=["booking"])


def test_staged_refresh_matches_direct_refresh(spark, delivery, warehouse, tmp_path):
    staging_area = staged(delivery, tmp_path)
    assert all(staging.refresh_staged(staging_area, warehouse).values())
    direct_warehouse = Warehouse.for_job(spark, str(tmp_path / "direct"), "test")
    refresh.refresh_direct(delivery, direct_warehouse)
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(
        direct_warehouse
    )
    audit = collect_sorted(staging.audit_refresh(staging_area, warehouse))
    assert len(audit) == 10
    assert {("staged", "booking", 14, 14, 1), ("table", "country", 4, 3, 1)} <= set(
        audit
    )


def test_audit_partition_count_scales_with_row_count(
    delivery, warehouse, tmp_path, monkeypatch, capsys
):
    staging_area = staged(delivery, tmp_path)
    staging.refresh_staged(staging_area, warehouse)
    expected = collect_sorted(staging.audit_refresh(staging_area, warehouse))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    audit = staging.audit_refresh(staging_area, warehouse)
    audit.explain()
    # The audit adds one extra row per output.
    num_partitions = (sum(row_count + 1 for _, _, row_count, _, _ in expected) + 1) // 2
    assert f", {num_partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert collect_sorted(audit) == expected


def test_resume_reruns_only_stale_or_incomplete_steps(delivery, warehouse, tmp_path):
    staging_area = staged(delivery, tmp_path, resume=True)
    staging.refresh_staged(staging_area, warehouse)
    tables_before = collect_warehouse_tables(warehouse)

    def rerun():
        return [
            step
            for step, executed in staging.refresh_staged(
                staging_area, warehouse
            ).items()
            if executed
        ]

    assert rerun() == []

    fact_path = staging_area.path(refresh.FACT_TABLE)
    os.truncate(os.path.join(fact_path, list_data_files(fact_path).pop()), 10)
    with pytest.raises(RuntimeError, match="not been staged completely"):
        staging_area.load(warehouse, refresh.FACT_TABLE)
    assert rerun() == ["stage booking_with_flight", "load booking_with_flight"]
    assert collect_warehouse_tables(warehouse) == tables_before

    write_files(
        tmp_path / "in",
        {"country.csv": SOURCE_FILES["country.csv"] + "4,Laos,LA / LAO\n"},
    )
    assert rerun() == ["stage country", "load country"]
