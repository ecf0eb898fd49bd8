"""Tests for the JSON Lines and document parsers, using synthetic and often malformed input."""

import json

import pytest
from pyspark.sql.types import ArrayType, IntegerType, StringType, TimestampType

from spokelake.bikeshare import app_trips, polled_stations
from spokelake.operators.split import good_records
from spokelake.sources.json_documents import parse_documents
from spokelake.sources.json_lines import parse_json_lines
from spokelake.sources.schemas import SchemaError, TextFormats, build_struct
from spokelake.sources.tables import read_table
from tests.awkward import STATION, document, station
from tests.support import at, create_df, get_query_plan, records

SCHEMA = build_struct(n=IntegerType(), name=StringType(), at=TimestampType())
NULL_RECORD = (None, None, None)

VALID_LINES = {
    '{"name": "NULL", "n": 7, "other": [1]}': [(7, "NULL", None)],
    '{"N": 7, "at": "3/4/2021 12:05:00 AM"}': [(None, None, at("2021-03-04 00:05"))],
    '{"name": {"plan": "day"}, "n": null}': [(None, '{"plan":"day"}', None)],
    '\t[{"n": 1}, {"n": 2}]': [(1, None, None), (2, None, None)],
    "[]": [],
    " ": [],
}
MALFORMED_LINES = {
    '{"n": "7", "name": "Elm"}': (None, "Elm", None),
    '{"n": 2.5, "name": "Elm"}': (None, "Elm", None),
    '{"n": 7, "at": "2021-03-04 00:05:00"}': (7, None, None),
    '{"n": 7, "name": "El': NULL_RECORD,
    '{"n": 7}{"n": 8}': NULL_RECORD,
    '{"name": {"a": 1,}, "n": 7}': NULL_RECORD,
    "{'n': 7}": NULL_RECORD,
    '[{"n": 7}, 8]': NULL_RECORD,
    "null": NULL_RECORD,
    "timeout": NULL_RECORD,
}


@pytest.fixture(scope="module")
def by_line(spark):
    records_by_line = {line: [] for line in [*VALID_LINES, *MALFORMED_LINES]}
    lines_df = create_df(spark, "line string", [(line,) for line in records_by_line])
    for row in records(
        parse_json_lines(lines_df, SCHEMA, TextFormats(), keep=["line"])
    ):
        records_by_line[row.pop("line")].append(tuple(row.values()))
    return records_by_line


@pytest.mark.parametrize("line", VALID_LINES)
def test_valid_line_yields_one_record_per_object(by_line, line):
    assert by_line[line] == [(*values, None) for values in VALID_LINES[line]]


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_malformed_line_yields_one_corrupt_record(by_line, line):
    assert by_line[line] == [(*MALFORMED_LINES[line], line)]


def flatten_station_docs(spark, *bodies):
    return records(
        polled_stations(create_df(spark, "body string", [(body,) for body in bodies]))
    )


def test_station_is_flattened_in_published_column_order(spark):
    (row,) = flatten_station_docs(
        spark, document(station(timestamp="2023-03-12 04:30:00.000001+0200"), x=1)
    )
    assert list(row.items()) == [
        ("last_updated", "2023-03-12 02:30:00"),
        ("address", None),
        ("renting", 1),
        ("returning", 1),
        ("uid", "11"),
        ("empty_slots", 16),
        ("free_bikes", 4),
        ("id", "s11"),
        ("latitude", 40.5),
        ("longitude", -73.0),
        ("name", "Elm St & 1 Ave"),
        ("timestamp", at("2023-03-12 02:30:00.000001")),
        ("Corrupted", None),
    ]


def test_malformed_element_does_not_affect_other_elements(spark):
    malformed_station = station(free_bikes="many")
    rows = flatten_station_docs(
        spark, document(STATION, malformed_station, None, "closed", STATION)
    )
    assert [(row["id"], row["free_bikes"]) for row in rows] == [
        ("s11", 4),
        ("s11", None),
        (None, None),
        (None, None),
        ("s11", 4),
    ]
    corrupt_values = [row["Corrupted"] and json.loads(row["Corrupted"]) for row in rows]
    assert corrupt_values == [None, malformed_station, None, "closed", None]


def test_malformed_document_yields_one_corrupt_record_and_empty_document_yields_none(
    spark,
):
    malformed_docs = [
        document(STATION)[:-5],
        '{"stations": "down"}',
        "<html>",
        "[]",
        "",
    ]
    rows = flatten_station_docs(
        spark, *malformed_docs, document(), "{}", '{"stations": null}'
    )
    assert [row.pop("Corrupted") for row in rows] == malformed_docs
    assert {value for row in rows for value in row.values()} == {None}


def test_custom_schema_preserves_document_level_fields(spark):
    schema = build_struct(sender=StringType(), **{"the.items": ArrayType(SCHEMA)})
    documents_df = create_df(
        spark, "body string", [('{"sender": "a", "the.items": [{"n": 1}, 2]}',)]
    )
    rows = records(
        parse_documents(documents_df, schema, TextFormats(), ["sender", "element_no"])
    )
    assert [tuple(row.values()) for row in rows] == [
        ("a", 1, 1, None, None, None),
        ("a", 2, None, None, None, "2"),
    ]


def test_rejects_schema_without_array_field(spark):
    with pytest.raises(SchemaError):
        parse_documents(create_df(spark, "body string", []), SCHEMA, TextFormats())


@pytest.mark.parametrize(
    "read, table", [(app_trips, "trip_json_lines"), (polled_stations, "station_docs")]
)
def test_filtering_valid_records_does_not_reparse_or_shuffle(
    spark, sample, read, table
):
    parsed_df = read(read_table(spark, sample, table))
    plan = get_query_plan(good_records(parsed_df))
    assert plan.count("from_json") == get_query_plan(parsed_df).count("from_json")
    assert "Exchange" not in plan and "Python" not in plan
