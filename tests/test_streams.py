"""Tests for streaming jobs with out-of-order input and one crash between batch write and commit."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokelake import sql
from spokelake.bikeshare import STATION_SCHEMA
from spokelake.sinks.lake import STATE
from spokelake.sources.tables import TABLE_COLUMNS
from spokelake.streaming.refills import RefillMatcher
from spokelake.streaming.runner import run_available_now
from spokelake.streaming.stations import StateChangeDetector, StationIngest
from spokelake.streaming.trips import (
    DepartureCounter,
    ErrorRateMonitor,
    TripDeduplicator,
)
from tests.awkward import make_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    get_data_file_mtimes,
    create_df,
    query,
    to_sorted_tuples,
)

REPLAY_WAVES = 2


@pytest.fixture
def run_roughly(spark, tmp_path):
    def run_with_failure(job, *table_names):
        original_write, failed_batch_ids = job.write, []

        def write_then_fail_once(batch_df, batch_id):
            original_write(batch_df, batch_id)
            if batch_id == REPLAY_WAVES - 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("the application died")

        job.write = write_then_fail_once
        for batch_index in range(REPLAY_WAVES):
            streams = []
            for name in table_names:
                rows = make_edge_case_tables()[name]
                random.Random(name).shuffle(rows)
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    create_arrow_table(name, rows[batch_index::REPLAY_WAVES]),
                    tmp_path / name / f"{batch_index}.parquet",
                )
                streams.append(
                    spark.readStream.schema(TABLE_COLUMNS[name]).parquet(
                        f"{tmp_path}/{name}"
                    )
                )
            if batch_index == REPLAY_WAVES - 1:
                with pytest.raises(
                    StreamingQueryException, match="the application died"
                ):
                    run_available_now(job(*streams))
            run_available_now(job(*streams))
        return job

    return run_with_failure


@pytest.fixture
def check(awkward):
    def assert_matches_sql(actual_df, statement_name):
        expected = query(awkward, sql.load_statement(statement_name))
        assert_same_rows(actual_df.select(*expected.column_names), expected)

    return assert_matches_sql


def test_trip_deduplication(run_roughly, check, lake, awkward):
    job = run_roughly(TripDeduplicator(lake), "trip_json_lines")
    check(job.output.read(), "stream_trip_dedup")
    corrupt_records_sql = f"SELECT Corrupted FROM ({sql.load_statement('jsonl_ingest')}) WHERE zone = 'error'"
    assert_same_rows(
        job.errors.read().select("Corrupted"), query(awkward, corrupt_records_sql)
    )


def test_error_rates(run_roughly, check, lake):
    job = run_roughly(ErrorRateMonitor(lake), "trip_lines", "trip_json_lines")
    check(job.rates.read(), "stream_error_rate_alerts")


def test_departures(run_roughly, check, lake):
    job = run_roughly(DepartureCounter(lake), "trip_json_lines")
    check(job.counts.read(), "stream_station_departures")


def test_station_ingest(run_roughly, check, lake, awkward):
    job = run_roughly(StationIngest(lake, STATION_SCHEMA), "station_docs")
    check(job.live.read(), "stream_station_ingest")
    expected_history = query(
        awkward,
        f"SELECT * EXCLUDE (load_period) FROM ({sql.load_statement('station_ingest')})",
    )
    assert_same_rows(
        job.history.read_with_zone().select(*expected_history.column_names),
        expected_history,
    )


def test_state_changes(run_roughly, check, lake):
    job = run_roughly(StateChangeDetector(lake), "station_status")
    check(job.events.read(), "stream_station_state_changes")


def test_refills(run_roughly, check, lake):
    job = run_roughly(RefillMatcher(lake), "station_status", "trips")
    check(job.matches.read(), "stream_refill_matches")


def test_late_reading_retracts_event_on_later_day(spark, lake):
    def make_status_df(*readings):
        rows = [
            {
                "stationid": 1,
                "polled_at": at(day),
                "free_bikes": free_bikes,
                "empty_slots": 5,
            }
            for day, free_bikes in readings
        ]
        return create_df(spark, "station_status", rows)

    job = StateChangeDetector(lake)
    job.write(make_status_df(("2023-06-01", 3), ("2023-06-09", 0)), 0)
    job.write(make_status_df(("2023-06-04", 0)), 1)
    assert set(
        to_sorted_tuples(
            job.events.read().select("changed_at", "old_state", "new_state")
        )
    ) == {
        (at("2023-06-01"), None, "normal"),
        (at("2023-06-04"), "normal", "empty"),
    }


def test_batch_reads_only_affected_and_adjacent_day_partitions(spark, lake):
    def make_status_df(free_bikes, *days):
        base_row = {"stationid": 1, "free_bikes": free_bikes, "empty_slots": 5}
        rows = [{**base_row, "polled_at": at(f"2023-06-{day:02}")} for day in days]
        return create_df(spark, "station_status", rows)

    job = StateChangeDetector(lake)
    job.write(make_status_df(3, 1, 2, 3, 20, 21), 0)
    # Corrupt the state files of non-adjacent partitions so that reading them would fail.
    for file in get_data_file_mtimes(lake.folder(STATE)):
        if any(f"day=2023-06-{day:02}" in file for day in (1, 2, 21)):
            Path(file).write_text("no parquet")
    job.write(make_status_df(0, 10), 1)
    actual = sorted(
        to_sorted_tuples(
            job.events.read().selectExpr("day(day)", "old_state", "new_state")
        )
    )
    assert actual == [
        (1, None, "normal"),
        (10, "normal", "empty"),
        (20, "empty", "normal"),
    ]
