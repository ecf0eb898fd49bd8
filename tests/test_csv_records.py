"""Tests for CSV parsing rules. The input lines are synthetic, and many are deliberately malformed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampType,
)

from spokelake.bikeshare import CSV_TRIP_FEED, parse_csv_trips
from spokelake.operators.split import split
from spokelake.sources.csv_lines import parse_csv
from spokelake.sources.schemas import SchemaError, TextFormats, build_struct
from spokelake.sources.tables import filter_by_period, read_table
from tests.awkward import HEADER, make_csv_line, make_file_rows
from tests.support import at, create_df, get_query_plan, records, to_sorted_tuples

SCHEMA = build_struct(
    n=IntegerType(), name=StringType(), x=DoubleType(), at=TimestampType()
)
NOON = at("2021-03-04 12:30")

VALID_LINES = {
    "7,Elm,1.5,3/4/21 12:30": (7, "Elm", 1.5, NOON),
    "+7,Elm,-2,03/04/21 00:05": (7, "Elm", -2.0, at("2021-03-04 00:05")),
    " 7\t,\t Elm St ,  .5,3/4/21 12:30 ": (7, "Elm St", 0.5, NOON),
    '"7"," Elm, North ","1.5","3/4/21 12:30"': (7, " Elm, North ", 1.5, NOON),
    'NULL,"NULL", NULL ,': (None, None, None, None),
    ',"",,3/4/99 1:00': (None, "", None, at("2099-03-04 01:00")),
    "7,null,,3/12/23 2:30": (7, "null", None, at("2023-03-12 02:30")),
}
MALFORMED_LINES = {
    "abc,Elm,1.5,3/4/21 12:30": (None, "Elm", 1.5, NOON),
    "1.0,Elm,,": (None, "Elm", None, None),
    "null,Elm,,": (None, "Elm", None, None),
    '"",Elm,,': (None, "Elm", None, None),
    "2147483648,Elm,,": (None, "Elm", None, None),
    "7,Elm,5d,": (7, "Elm", None, None),
    '7,Elm,"",': (7, "Elm", None, None),
    "7,Elm,1.5,2/30/21 1:00": (7, "Elm", 1.5, None),
    "7,Elm,1.5,3/4/21 1:00:59": (7, "Elm", 1.5, None),
    "7,Elm,1.5,2021-03-04 12:30:00": (7, "Elm", 1.5, None),
    "7,Elm": (7, "Elm", None, None),
    "7,Elm,1.5,3/4/21 12:30,": (7, "Elm", 1.5, NOON),
    "7,Elm" + "," * 25_000: (7, "Elm", None, None),
    "n,name,x,at": (None, "name", None, None),
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = create_df(
        spark,
        "line string",
        [(line,) for line in [*VALID_LINES, *MALFORMED_LINES, "", " \t"]],
    )
    rows = records(parse_csv(lines_df, SCHEMA, CSV_TRIP_FEED.formats, keep=["line"]))
    return {row.pop("line"): tuple(row.values()) for row in rows}


@pytest.mark.parametrize("line", VALID_LINES)
def test_valid_record_parses_with_null_corrupt_record_column(parsed, line):
    assert parsed[line] == (*VALID_LINES[line], None)


@pytest.mark.parametrize("line", MALFORMED_LINES, ids=lambda line: line[:32])
def test_malformed_record_keeps_raw_line_and_parseable_fields(parsed, line):
    assert parsed[line] == (*MALFORMED_LINES[line], line)


def test_skips_blank_lines(parsed):
    assert set(parsed) == {*VALID_LINES, *MALFORMED_LINES}


def test_parses_date_decimal_and_boolean_with_custom_formats(spark):
    schema = build_struct(day=DateType(), fee=DecimalType(6, 2), paid=BooleanType())
    lines_df = create_df(
        spark,
        "line string",
        [("4.3.2021,2.50,true",), ("-,-,-",), ("2021-03-04,1,no",)],
    )
    assert to_sorted_tuples(
        parse_csv(lines_df, schema, TextFormats(date="d.M.yyyy", null_token="-"))
    ) == [
        (None, Decimal("1.00"), None, "2021-03-04,1,no"),
        (None, None, None, None),
        (date(2021, 3, 4), Decimal("2.50"), True, None),
    ]


def test_rejects_nested_schema(spark):
    with pytest.raises(SchemaError):
        parse_csv(
            create_df(spark, "line string", []),
            build_struct(inner=SCHEMA),
            TextFormats(),
        )


def test_record_validity_is_unaffected_by_column_pruning(spark):
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(birthyear="x"),
        make_csv_line(endstationlatitude="x"),
        "540",
    ]
    valid_df, malformed_df = split(
        parse_csv_trips(create_df(spark, "trip_lines", make_file_rows(1, lines)))
    )
    assert to_sorted_tuples(malformed_df.select("tripduration")) == [(540,)] * 3
    assert (valid_df.count(), malformed_df.count()) == (1, 3)


def test_month_is_parsed_once_in_jvm_without_shuffle(spark, sample):
    trips_df = parse_csv_trips(read_table(spark, sample, "trip_lines"), ["load_period"])
    plan = get_query_plan(split(filter_by_period(trips_df, "202307")).good)
    assert plan.count("from_csv") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<line_no:bigint,load_period:string,line:string>" in plan
    assert "EqualTo(load_period,202307)" in plan
