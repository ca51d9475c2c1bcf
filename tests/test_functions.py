"""Edge-case tests for column expressions. All malformed input is synthetic."""

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromart.functions import clock, geo, parsing, text
from aeromart.operators.columns import normalize_columns
from tests.support import at, create_df


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, enumerate(values), f"n long, value {data_type}")
    result = df.select("n", column_fn(F.col("value"))).toArrow().sort_by("n")
    return result.column(1).to_pylist()


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, list(cases), data_type))) == cases


def test_two_character_code(spark):
    cases = {"TH / THA": "TH", "ab/x": "ab", "NA": "NA", "1_": "1_"}
    invalid_cases = dict.fromkeys([" AB", "A", "?", "ÉZ", "\nAB", "", None])
    check(spark, text.two_character_code, cases | invalid_cases)


def test_to_integer(spark):
    cases = {"201": 201, "201.0": 201, " -7.00 ": -7, "3000407687": 3000407687}
    invalid_cases = dict.fromkeys(
        ["7.5", "1e3", "+1", "1.", "\\N", "๒", "1\n", str(2**63), "", None]
    )
    check(spark, parsing.to_integer, cases | invalid_cases)


def test_strict_to_integer_raises_on_invalid_input_but_allows_null(spark):
    check(
        spark,
        lambda value: parsing.to_integer(value, strict=True),
        {"5.0": 5, None: None},
    )
    with pytest.raises(Exception, match="not a whole number: 7.5"):
        apply(spark, lambda value: parsing.to_integer(value, strict=True), ["7.5"])


def test_parse_integer(spark):
    cases = {"007": 7, "-0": 0, str(-(2**63)): -(2**63), "0" * 40 + "1": 1}
    invalid_cases = dict.fromkeys(
        [" 1", "1 ", "+1", "1.0", "-", "๒", str(2**63), "", None]
    )
    check(spark, parsing.parse_integer, cases | invalid_cases)


def test_parse_timestamp(spark):
    valid_values = [
        "2021-03-14 02:30:00",
        "2024-02-29 23:59:59.000001",
        "0001-01-01 00:00:00.500",
    ]
    invalid_values = [
        "2023-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01",
        "2021-01-01 00:00:00Z",
    ]
    cases = {value: at(value) for value in valid_values} | dict.fromkeys(invalid_values)
    check(spark, parsing.parse_timestamp, cases)


def fields_of(line):
    fields = parsing.split_fields(line, 3, ";")
    return F.transform(fields, parsing.field_value)


def test_split_fields_returns_null_for_malformed_lines(spark):
    lines = [
        "",
        "a;b",
        "a;b;c;",
        'a;b"c;d',
        'a;"b"c;d',
        'a;b;"c',
        'a;b; "c"',
        '"a;b";c',
    ]
    check(spark, fields_of, dict.fromkeys(lines))


def test_parses_very_long_quoted_field(spark):
    value = 'ab;"' * 200_000
    line = 'x;"' + value.replace('"', '""') + '";'
    assert apply(spark, fields_of, [line]) == [["x", value, None]]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text('ab;," \\\né𐀀', max_size=6)] * 3), min_size=30, max_size=60
    )
)
def test_csv_writer_output_round_trips(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [[value or None for value in record] for record in records]
    assert (
        apply(spark, fields_of, [to_csv_line(record) for record in records]) == expected
    )


def test_text_helpers(spark):
    check(
        spark, text.first_token, {" Mary Ann": "Mary", "x": "x", " ": None, None: None}
    )
    check(spark, text.ascii_lower, {"ÉA@B": "Éa@b"})
    check(spark, text.ascii_digits, {"+0-1 ๒9": "019"})
    check(
        spark,
        text.fold_letters,
        {"Zoë O'Løs-Ångström": "zoeolosangstrom", "Иван 2": "иван"},
    )


def test_timestamp_functions_ignore_daylight_saving(spark):
    dst_gap_timestamp = at("2021-03-14 02:30:00.000001")
    data_type = "timestamp_ntz"
    check(
        spark, clock.hour_start, {dst_gap_timestamp: at("2021-03-14 02:00")}, data_type
    )
    check(spark, clock.month_start, {dst_gap_timestamp: date(2021, 3, 1)}, data_type)
    start = clock.timestamp_ntz_literal(date(2021, 3, 14))
    elapsed_hours_cases = {at("2021-03-15"): 24, at("2021-03-14 23:59:59.999999"): 23}
    check(
        spark,
        lambda end: clock.elapsed_units(start, end, clock.HOUR),
        elapsed_hours_cases,
        data_type,
    )
    midpoint_cases = {at("2021-03-14 05:00"): at("2021-03-14 02:30")}
    check(
        spark,
        lambda end: clock.interpolate_timestamp(start, end, F.lit(0.5)),
        midpoint_cases,
        data_type,
    )


def test_great_circle_distance(spark):
    def distance_from_origin(coordinates):
        return geo.great_circle_km(
            geo.parse_coordinates(F.lit("0,0")), geo.parse_coordinates(coordinates)
        )

    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    distances = apply(
        spark, distance_from_origin, ["0, 0", " 90 ,5.5", "0,-180", "91, 0", "1", None]
    )
    assert distances == [
        0,
        pytest.approx(half_circumference / 2),
        pytest.approx(half_circumference),
        None,
        None,
        None,
    ]


def test_normalize_columns(spark):
    df = spark.range(1).select(F.lit(1).alias(" ISO  Codes"), F.lit(1).alias("a.B"))
    assert normalize_columns(df).columns == ["_iso__codes", "a.b"]
    with pytest.raises(ValueError, match="a_b"):
        normalize_columns(df.toDF("A B", "a_b"))
