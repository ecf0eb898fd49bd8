"""Tests for the file readers and the CLI, using on-disk files with synthetic data."""

import gzip
from pathlib import Path

import pytest

from spokelake.__main__ import main
from spokelake.bikeshare import (
    APP_TRIP_FEED,
    STATION_FEED,
    STATION_SCHEMA,
    CSV_TRIP_FEED,
    TRIP_SCHEMA,
)
from spokelake.plans.ingest.file_import import read_numbered_lines
from spokelake.plans.ingest.inspection import inventory
from spokelake.sinks.raw_files import write_line_files
from spokelake.sources.files import (
    read_schema,
    scan_csv,
    scan_documents,
    scan_json_lines,
)
from spokelake.sources.schemas import SchemaError
from tests.awkward import (
    HEADER,
    STATION,
    make_csv_line,
    document,
    make_file_rows,
    make_json_line,
    station,
)
from tests.support import create_df, settings, to_sorted_tuples


def write_files(directory, files):
    for name, content in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(directory)


@pytest.fixture
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        yield


def test_scan_csv_skips_one_header_per_file_regardless_of_splits(
    spark, tmp_path, small_splits
):
    quoted_line = make_csv_line(bikeid=1, usertype='"a, b"')
    input_dir = write_files(
        tmp_path,
        {
            "large.csv": "\n".join(
                [HEADER, *[make_csv_line(bikeid=n) for n in range(100, 400)]]
            ),
            "deeper/windows.csv": "﻿"
            + "\r\n".join([HEADER, quoted_line, "", HEADER, ""]),
            "packed.csv.gz": gzip.compress(
                f"any header\n{make_csv_line(bikeid=2)}\n".encode()
            ),
            "header_only.csv": HEADER + "\n",
            "empty.csv": "",
        },
    )
    trips_df = scan_csv(spark, input_dir, TRIP_SCHEMA, CSV_TRIP_FEED.formats)
    expected = {(n, None) for n in [1, 2, *range(100, 400)]} | {(None, HEADER)}
    actual = to_sorted_tuples(trips_df.select("bikeid", "Corrupted"))
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_reads_json_lines_and_documents_from_files(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "app/a.json": f"{make_json_line()}\n\ncut",
            "feed/a": document(STATION, STATION),
            "feed/b": "{",
        },
    )
    trips_df = scan_json_lines(
        spark, f"{tmp_path}/app", TRIP_SCHEMA, APP_TRIP_FEED.formats
    )
    assert set(to_sorted_tuples(trips_df.select("bikeid", "Corrupted"))) == {
        (9001, None),
        (None, "cut"),
    }
    stations_df = scan_documents(
        spark, f"{tmp_path}/feed", STATION_SCHEMA, STATION_FEED.formats
    )
    assert to_sorted_tuples(stations_df.select("id", "Corrupted")) == [
        ("s11", None),
        ("s11", None),
        (None, "{"),
    ]


def test_scan_documents_packs_small_files_into_few_partitions(
    spark, tmp_path, small_splits
):
    parallelism = spark.sparkContext.defaultParallelism
    write_files(
        tmp_path,
        {f"{n}.json": document(station(free_bikes=n)) for n in range(10 * parallelism)},
    )
    stations_df = scan_documents(
        spark, str(tmp_path), STATION_SCHEMA, STATION_FEED.formats
    )
    assert parallelism <= stations_df.rdd.getNumPartitions() <= 2 * parallelism
    assert sorted(row.free_bikes for row in stations_df.collect()) == list(
        range(10 * parallelism)
    )


def test_read_schema_rejects_missing_or_non_struct_files(spark, tmp_path):
    write_files(
        tmp_path,
        {"trip.json": TRIP_SCHEMA.json(), "plain.json": '"string"', "empty.json": ""},
    )
    assert read_schema(spark, f"{tmp_path}/trip.json") == TRIP_SCHEMA
    for name in ("plain.json", "empty.json", "missing.json"):
        with pytest.raises(SchemaError):
            read_schema(spark, f"{tmp_path}/{name}")


def test_line_files_round_trip_in_order(spark, tmp_path, small_splits):
    files = {1: [f"{n} é" * (n % 9) for n in range(1500)], 2: ["only"]}
    rows = [
        row
        for file_id, lines in files.items()
        for row in make_file_rows(file_id, lines)
    ]
    write_line_files(create_df(spark, "trip_lines", rows[::-1]), f"{tmp_path}/raw")

    lines_by_file = {}
    for row in read_numbered_lines(spark, f"{tmp_path}/raw").collect():
        lines_by_file.setdefault(row.file_id, {})[row.line_no] = row.line
    assert sorted(lines_by_file.values(), key=len) == [
        dict(enumerate(files[n], 1)) for n in (2, 1)
    ]


def test_inventory_counts_bytes_recursively_and_skips_hidden_files(spark, tmp_path):
    month_dir = "p/raw/d/2023 07"
    files = {
        f"{month_dir}/a": "é",
        f"{month_dir}/x/y/b": "12345",
        f"{month_dir}/_SUCCESS": "1",
        f"{month_dir}/.c": "1",
    }
    root = write_files(tmp_path / "my lake", {**files, "p/top": "1"})
    assert set(to_sorted_tuples(inventory(spark, root + "/"))) == {
        ("p", "raw", "d", "2023 07", 2, 7, 2, 5),
        ("p", None, None, None, 1, 1, 1, 1),
    }
    assert to_sorted_tuples(inventory(spark, f"{tmp_path}/nowhere")) == []


@pytest.fixture
def root(tmp_path):
    write_files(
        tmp_path / "lake/bike-data/raw",
        {
            "trip_v1.json": TRIP_SCHEMA.json(),
            "station_v1.json": STATION_SCHEMA.json(),
            "trip_lines/202307/a.csv": "\n".join(
                [HEADER, make_csv_line(), make_csv_line(), "junk"]
            ),
            "trip_lines/202308/b.csv": HEADER,
            "station_docs/202307/a.json": document(STATION, station(free_bikes="x")),
        },
    )
    return str(tmp_path / "lake")


def test_cli_publishes_raw_zone(spark, root, capsys):
    main(["preview", root])
    assert (
        "junk" in capsys.readouterr().out
        and not Path(root, "bike-data/canonical").exists()
    )

    main(["publish", root, "--database", "command_test"])
    expected_counts = {
        "tripdata202307": 2,
        "tripdata202307_err": 1,
        "tripdata202308": 0,
        "stationdata202307_err": 1,
    }
    assert {
        name: spark.table(f"command_test.{name}").count() for name in expected_counts
    } == expected_counts

    main(["inventory", root])
    assert "stationdata202307.parquet" in capsys.readouterr().out


def test_cli_catalogs_files_and_splits_large_documents(spark, root, capsys):
    main(["catalog", root])
    assert "bike-data/raw/trip_lines/202308/b.csv" in capsys.readouterr().out
    main(["publish-large", root])
    errors_df = spark.read.parquet(
        f"{root}/bike-data/error/stationdata_listed_err.parquet"
    )
    assert to_sorted_tuples(errors_df.select("element_no")) == [(2,)]
