"""Tests that corrupt synthetic JSON at every position and compare results with Python's parser."""

import json

from spokelake.bikeshare import STATION_FEED, STATION_SCHEMA, app_trips
from spokelake.sources.json_documents import read_documents
from tests.awkward import make_json_line, station
from tests.support import create_df, records


def generate_corrupted_variants(text):
    """Return variants of ``text`` truncated at either end, or with one character deleted or inserted, at each position."""
    positions = range(1, len(text))
    variants = {text[:pos] for pos in positions} | {text[pos:] for pos in positions}
    variants |= {text[:pos] + text[pos + 1 :] for pos in positions}
    return variants | {
        text[:pos] + char + text[pos:] for pos in positions for char in '}]",\\'
    }


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_invalid_json_line_yields_one_corrupt_record_with_null_fields(spark):
    lines = generate_corrupted_variants(
        make_json_line(usertype={"plan": ["day", 2]}, gender=1)
    )
    rows = records(
        app_trips(
            create_df(spark, "line string", [(line,) for line in lines]), ["line"]
        )
    )
    assert len(rows) == len(lines)
    for row in rows:
        line, corrupt_record = row.pop("line"), row.pop("Corrupted")
        has_values = any(value is not None for value in row.values())
        assert has_values == is_json_object(line), line
        assert has_values or corrupt_record == line


def test_document_is_unparseable_iff_not_a_json_object(spark):
    stations = [station(), None, station(free_bikes="x")]
    bodies = generate_corrupted_variants(
        json.dumps({"area": {"no": 1}, "stations": stations, "at": 5})
    )
    docs_df = create_df(spark, "body string", [(body,) for body in bodies])
    parsed_df = read_documents(docs_df, STATION_SCHEMA, STATION_FEED.formats)
    for row in records(
        parsed_df.selectExpr("body", "status", "size(elements) AS size")
    ):
        assert (row["status"] != "unparseable") == is_json_object(row["body"]), row[
            "body"
        ]
        if row["status"] == "listed":
            assert row["size"] == len(json.loads(row["body"])["stations"])
