"""Tests for landing synthetic lines as raw files, all months at once, and listing the files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokelake.bikeshare import ALL_FEEDS, CSV_TRIP_FEED
from spokelake.sinks.raw_files import land_deliveries, write_line_files
from spokelake.sources import listing
from spokelake.sources.files import RawFiles
from spokelake.sources.tables import RawTables
from tests.support import create_df, settings, write_tables

LINE_SCHEMA = "file_id bigint, line_no bigint, line string"


def read_file_contents(folder):
    files = (
        path
        for path in Path(str(folder).removeprefix("file:")).rglob("*")
        if path.is_file()
    )
    return sorted(path.read_text() for path in files if "_SUCCESS" not in path.name)


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_writes_exactly_one_file_per_file_id(spark, tmp_path, large_types):
    rows = [(1, n, f"é{n}") for n in range(7, 0, -1)]
    rows += [
        (None, 2, "b"),
        (None, 1, None),
        (-2, 1, "twice"),
        (-2, 1, "twice"),
        (3, 1, ""),
    ]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.execution.arrow.useLargeVarTypes": large_types,
    }
    with settings(spark, small_batch_conf):
        write_line_files(create_df(spark, LINE_SCHEMA, rows), f"{tmp_path}/month")
    multi_batch_content = "".join(f"é{n}\n" for n in range(1, 8))
    assert read_file_contents(tmp_path) == [
        "\n",
        "\nb\n",
        "twice\ntwice\n",
        multi_batch_content,
    ]


def test_existing_files_are_replaced_only_if_write_succeeds(spark, tmp_path):
    folder = f"{tmp_path}/month"
    lines_df = create_df(spark, LINE_SCHEMA, [(1, 1, "old")])
    write_line_files(lines_df, folder)
    with pytest.raises(Exception, match="unreadable"):
        failing_col = F.raise_error(F.lit("unreadable")).cast("string")
        write_line_files(lines_df.withColumn("line", failing_col), folder)
    assert read_file_contents(tmp_path) == ["old\n"]
    write_line_files(lines_df.withColumn("line", F.lit("new")), folder)
    assert read_file_contents(folder) == ["new\n"] and read_file_contents(
        f"{tmp_path}/_replaced"
    ) == ["old\n"]


def test_spark_job_count_does_not_scale_with_month_count(spark, lake, tmp_path):
    def count_landing_jobs(months):
        rows = [
            {"file_id": 1, "line_no": 1, "load_period": x, "line": x} for x in months
        ]
        source = write_tables(tmp_path / f"tables{len(months)}", trip_lines=rows)
        sc = spark.sparkContext
        job_group = f"landing {source}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            land_deliveries(RawTables(spark, source), raw_files, ALL_FEEDS)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    raw_files = RawFiles(lake)
    months = ["a/b %é", *(f"2023{n:02}" for n in range(1, 13))]
    baseline_job_count = count_landing_jobs(months[:1])
    assert 0 < count_landing_jobs(months) < baseline_job_count + len(months) // 2
    assert [read_file_contents(raw_files.folder(CSV_TRIP_FEED, x)) for x in months] == [
        [f"{x}\n"] for x in months
    ]


def test_walk_defers_remaining_directories_to_other_tasks_at_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "FILES_PER_VISIT", 3, raising=False)
    paths = [f"{folder}/{name}" for folder in "abcd" for name in "xyz"]
    for path in paths:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).touch()
    entries = list(listing._walk(listing.mounted_entries, str(tmp_path), [""]))
    assert [entry.bytes for entry in entries] == [0, 0, 0, None, None, None]
    with settings(spark, {listing.TASK_SCHEMES_SETTING: "none"}):
        files_df = listing.list_files(spark, str(tmp_path))
    assert sorted(row.path for row in files_df.collect()) == paths
