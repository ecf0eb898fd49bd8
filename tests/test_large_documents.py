"""Tests for JSON documents split across tasks, using synthetic and often malformed input."""

import json
import random
from collections import Counter

import pytest

from spokelake import workspace
from spokelake.bikeshare import STATION_FEED, STATION_SCHEMA
from spokelake.sources.files import scan_documents
from spokelake.sources.json_chunks import read_fragments
from spokelake.sources.large_documents import scan_large_documents
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from tests.awkward import STATION, station
from tests.support import get_query_plan, records, settings

STATION_NAMES = [
    'a,b"],[{',
    "\\",
    '\\",\\\\',
    "🚲,é",
    '"stations": [1, 2]',
    ",,,",
    "}]" * 150,
]
STATION_ELEMENTS = [
    station(name=name, free_bikes=n) for n, name in enumerate(STATION_NAMES * 6)
]
STATION_ELEMENTS += [
    None,
    5,
    "closed, [sic]",
    [STATION],
    {},
    station(free_bikes="many"),
    STATION,
]


@pytest.fixture
def scan(spark, tmp_path):
    def write_and_scan(texts, **options):
        for name, text in texts.items():
            (tmp_path / name).write_text(text, encoding="utf-8")
        formats = STATION_FEED.formats
        path = str(tmp_path)
        parsed_df = scan_large_documents(
            spark, path, STATION_SCHEMA, formats, 60, **options
        )
        rows_by_file = {name: [] for name in texts}
        for row in records(parsed_df.orderBy("element_no")):
            rows_by_file[row.pop("uri").rpartition("/")[2]].append(row)
        return rows_by_file

    return write_and_scan


def test_parallel_scan_matches_single_task_scan_regardless_of_whitespace(
    spark, scan, tmp_path
):
    unrelated_fields = {
        "before": [1, {"stations": [2]}],
        "none": [],
        "about": {"stations": [3], "a": {}},
    }
    document = {
        **unrelated_fields,
        "stations": STATION_ELEMENTS,
        "after": [[4]],
        "area": "x,y",
    }
    indented_json = json.dumps(document, indent="\t", separators=(" ,\r", " : "))
    texts = {
        "tight": json.dumps(document, separators=(",", ":"), ensure_ascii=False),
        "loose": f"\N{BYTE ORDER MARK}{indented_json}\n",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows_by_file = scan(texts)
        assert read_fragments(spark, f"{tmp_path}/tight").rdd.getNumPartitions() > 8
    single_task_df = scan_documents(
        spark, f"{tmp_path}/tight", STATION_SCHEMA, STATION_FEED.formats
    )

    def normalize(row):
        return row | {
            CORRUPT_RECORD_COLUMN: row[CORRUPT_RECORD_COLUMN]
            and json.loads(row[CORRUPT_RECORD_COLUMN])
        }

    expected = [
        normalize(row) | {"element_no": n}
        for n, row in enumerate(records(single_task_df), 1)
    ]
    assert len(expected) == len(STATION_ELEMENTS)
    assert all(
        [normalize(row) for row in rows] == expected for rows in rows_by_file.values()
    )


def test_file_yields_elements_if_and_only_if_json_parser_accepts_it(scan):
    valid = (
        '{"a":{"b":[1],"c":"\\""}, "stations":[{"id":"x"},null,{"id":"],"}],"z":[{},2]}'
    )
    rng = random.Random(0)
    texts = [valid, valid + ",", valid + valid, f"[{valid}]", "null", "{}"]
    texts += [
        f'{{"stations":{value}}}' for value in ("[ ]", "null", "{}", "[,]", "[1,]", "7")
    ]
    texts += [valid[:n] + valid[n + 1 :] for n in range(len(valid))]
    texts += [
        valid[:n] + rng.choice('"\\,:[]{}') + valid[n:] for n in range(len(valid))
    ]
    texts += [valid[:n] for n in range(1, len(valid), 3)]

    def get_expected_element_numbers(text):
        try:
            elements = json.loads(text).get("stations")
            return [] if elements is None else list(range(1, len(elements + []) + 1))
        except (ValueError, AttributeError, TypeError):
            return [None]

    rows_by_file = scan({str(index): text for index, text in enumerate(texts)})
    element_numbers = {
        text: [row["element_no"] for row in rows_by_file[str(n)]]
        for n, text in enumerate(texts)
    }
    assert element_numbers == {
        text: get_expected_element_numbers(text) for text in texts
    }
    assert (
        min(Counter(map(len, element_numbers.values()))[count] for count in (0, 1, 3))
        > 3
    )


def test_unterminated_string_is_reported_without_buffering_rest_of_file(scan):
    array_body = ",".join(["1"] * 500)
    texts = {
        "lost": f'{{"stations":["{array_body}]}}',
        "fine": f'{{"stations":[{array_body}]}}',
    }
    rows_by_file = scan(texts, largest_value_bytes=300)
    assert len(rows_by_file["fine"]) == 500
    assert [
        row[CORRUPT_RECORD_COLUMN].partition(": ")[2] for row in rows_by_file["lost"]
    ] == ["a value is too large, or never ends"]


def test_items_are_scanned_only_for_boundary_detection_validation_and_parsing(
    spark, tmp_path, monkeypatch
):
    plans = []
    row_counts = {}
    original_store = workspace._store

    def spy_store(df, path):
        plans.append(get_query_plan(df))
        stored_df = original_store(df, path)
        row_counts[path.rpartition("/")[2]] = stored_df.count()
        return stored_df

    monkeypatch.setattr(workspace, "_store", spy_store)
    (tmp_path / "month").write_text(json.dumps({"stations": [STATION] * 2000}))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        parsed_df = scan_large_documents(
            spark, str(tmp_path), STATION_SCHEMA, chunk_bytes=50_000
        )
        plans.append(get_query_plan(parsed_df))
    assert parsed_df.count() == 2000
    (items_table,) = [
        name for name, row_count in row_counts.items() if row_count >= 2000
    ]
    assert "".join(plans).count(items_table) == 3


def test_empty_files_null_items_and_duplicate_files_are_distinguished(scan):
    document = json.dumps({"stations": [None, STATION, STATION, None] * 5})
    rows_by_file = scan(
        {"empty": "", "blank": " ", "comma": ",", "first": document, "copy": document}
    )
    assert rows_by_file["empty"] == []
    assert [
        row["element_no"] for row in rows_by_file["blank"] + rows_by_file["comma"]
    ] == [None, None]
    assert rows_by_file["first"] == rows_by_file["copy"]
    assert [
        (row["element_no"], row[CORRUPT_RECORD_COLUMN]) for row in rows_by_file["copy"]
    ] == [(element_no, None) for element_no in range(1, 21)]
