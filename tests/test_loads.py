"""Tests for the data that jobs write to the lake, including after interruptions and reruns.

The input files are synthetic, and some lines are intentionally malformed.
"""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokelake import sql
from spokelake.bikeshare import TRIP_COLUMNS, CSV_TRIP_FEED, open_lake
from spokelake.plans.curation import station_names, stations, trips
from spokelake.plans.ingest import gate, incremental, product, reload, replay
from spokelake.plans.quality.published_trips import trip_rule_validation
from spokelake.sinks.lake import CANONICAL, ERROR, HELD
from spokelake.sources.schemas import SchemaError
from spokelake.sources.tables import RawTables, read_table
from tests.awkward import (
    HEADER,
    make_csv_line,
    document,
    make_document_rows,
    make_file_rows,
    schema_files,
)
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    at,
    get_data_file_mtimes,
    create_df,
    query,
    records,
    settings,
    to_sorted_tuples,
    write_tables,
)


def test_product_run_overwrites_existing_data_and_writes_empty_datasets(
    spark, lake, tmp_path
):
    lake.write(spark.range(5), CANONICAL, "tripdata202307")
    lines = [
        *make_file_rows(1, [HEADER, make_csv_line()]),
        *make_file_rows(2, [HEADER], "202308"),
    ]
    source = write_tables(
        tmp_path / "in",
        schema_files=schema_files(),
        trip_lines=lines,
        station_docs=make_document_rows([document()]),
    )
    first_report = to_sorted_tuples(product.product_run(spark, source, lake.root))
    assert (
        to_sorted_tuples(product.product_run(spark, source, lake.root)) == first_report
    )
    assert {row[0]: row[4] for row in first_report if row[4]} == {"tripdata202307": 1}
    assert len(first_report) == 6
    for _, _, _, path, *_ in first_report:
        columns = spark.read.parquet(f"{lake.root}/{path}").columns
        assert (
            columns == [*TRIP_COLUMNS, "Corrupted"]
            if "trip" in path
            else len(columns) == 13
        )


def test_invalid_schema_fails_run_before_any_write(spark, lake, tmp_path):
    schemas = [("trip_v1.json", '"string"')]
    source = write_tables(
        tmp_path / "in", schema_files=schemas, trip_lines=make_file_rows(1, [HEADER])
    )
    with pytest.raises(SchemaError):
        product.product_run(spark, source, lake.root)
    assert not Path(lake.root).exists()


def test_ingests_all_months_and_zones_in_one_scan_without_cache_or_shuffle(
    spark, lake, tmp_path
):
    lines_by_month = {
        "202307": [HEADER, make_csv_line(), "?"],
        "a/b": [HEADER, "?"],
        "202309": [HEADER],
    }
    files = (
        make_file_rows(n, lines_by_month[month], month, day="2023-09-01")
        for n, month in enumerate(lines_by_month)
    )
    lines = [row for file in files for row in file]
    source = write_tables(
        tmp_path / "in", schema_files=schema_files(), trip_lines=lines
    )
    sc = spark.sparkContext
    sc.setJobGroup("one scan", "ingest the trips")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        published = product.ingest_feed(RawTables(spark, source), lake, CSV_TRIP_FEED)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages_per_job = [
        tracker.getJobInfo(job_id).stageIds
        for job_id in tracker.getJobIdsForGroup("one scan")
    ]
    # Five jobs: one reads the schema, one scans the lines, and three write the empty datasets.
    assert [len(stage_ids) for stage_ids in stages_per_job] == [1] * 5
    assert [dataset.rows.count() for dataset in published] == [1, 1, 0, 0, 0, 1]
    assert not list(Path(lake.root, "_staging").iterdir())


def test_failed_publish_changes_nothing_and_replaced_data_is_backed_up(spark, lake):
    def make_batch(*range_args):
        return spark.range(*range_args).selectExpr(
            "10 div id AS n", "string(NULL) AS Corrupted"
        )

    lake.publish(make_batch(5, 6), "numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.publish(make_batch(0, 3, 1, 1), "numbers")
    assert to_sorted_tuples(spark.read.parquet(lake.path(CANONICAL, "numbers"))) == [
        (2, None)
    ]
    assert to_sorted_tuples(lake.publish(make_batch(1, 2), "numbers").good) == [
        (10, None)
    ]
    backup_df = spark.read.parquet(
        *map(str, Path(lake.root).glob("_replaced/*/canonical/*"))
    )
    assert to_sorted_tuples(backup_df) == [(2, None)]


def test_corrupt_records_from_many_tasks_are_compacted_into_one_file(spark, lake):
    corrupt_df = spark.range(70, numPartitions=70).selectExpr("id", "'?' AS Corrupted")
    assert lake.publish(corrupt_df, "numbers").bad.count() == 70
    assert len(get_data_file_mtimes(lake.path(ERROR, "numbers_err"))) == 1


def test_reload_overwrites_only_its_own_month(spark, lake):
    initial_rows = [
        *make_file_rows(1, [HEADER, make_csv_line(), "?"]),
        *make_file_rows(2, [HEADER, make_csv_line(), "?"], "202308"),
    ]
    datasets = reload.load_revisions(create_df(spark, "trip_lines", initial_rows), lake)
    july_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(lake.root).items()
        if "=202307" in file
    }

    revised_df = create_df(
        spark,
        "trip_lines",
        make_file_rows(3, [HEADER, make_csv_line(), make_csv_line()], "202308", 2),
    )
    for _ in range(2):
        reload.load_revisions(revised_df, lake)
        stored_df = datasets.read_with_zone().select("load_period", "revision", "zone")
        assert Counter(to_sorted_tuples(stored_df)) == {
            ("202307", 1, "canonical"): 1,
            ("202307", 1, "error"): 1,
            ("202308", 2, "canonical"): 2,
        }
    assert (
        len(july_mtimes) == 2
        and july_mtimes.items() <= get_data_file_mtimes(lake.root).items()
    )


def test_reloaded_datasets_can_be_queried_as_partitioned_tables(spark, tmp_path):
    lake = open_lake(spark, str(tmp_path), database="reload_test")
    batches = [
        make_file_rows(1, [HEADER, make_csv_line(), "?"]),
        make_file_rows(2, [HEADER, make_csv_line()], "202308"),
    ]
    for rows in [
        *batches,
        make_file_rows(3, [HEADER, make_csv_line(), make_csv_line()], revision=2),
    ]:
        reload.load_revisions(create_df(spark, "trip_lines", rows), lake, "months")
    counts_df = spark.sql(
        "SELECT load_period, count(*) FROM reload_test.months GROUP BY ALL"
    )
    assert to_sorted_tuples(counts_df) == [("202307", 2), ("202308", 1)]
    assert spark.table("reload_test.months_err").count() == 0


def test_later_run_recovers_interrupted_incremental_load(spark, lake):
    arrival_dates = {1: "2023-07-02", 2: "2023-07-01", 3: "2023-07-03"}
    files = [
        make_file_rows(n, [HEADER, make_csv_line(), "?"], day=day)
        for n, day in arrival_dates.items()
    ]
    # Part of this file arrives early, but the file is only eligible for loading once complete.
    files[2][1]["delivered_at"] = at("2023-06-01")
    lines_df = create_df(spark, "trip_lines", [row for rows in files for row in rows])
    loader = incremental.IncrementalLoader(lines_df, lake)
    loader.run(1, arrived_before="2023-07-02")
    loader.write_records(arrived_before="2023-07-03")
    loader.run(3)
    mtimes_before = get_data_file_mtimes(lake.root)

    incremental.IncrementalLoader(lines_df, lake).run(4)
    assert get_data_file_mtimes(lake.root) == mtimes_before
    assert to_sorted_tuples(loader.report()) == [
        (1, 3, 1, 1),
        (2, 1, 1, 1),
        (3, 3, 1, 1),
    ]


def test_replay_moves_each_record_exactly_once_after_interruption(
    spark, lake, monkeypatch
):
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(bikeid="7.0"),
        make_csv_line(bikeid="7.5"),
    ]
    datasets = replay.ingest_for_replay(
        create_df(spark, "trip_lines", make_file_rows(1, lines)), lake
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(type(datasets.error), "replace", lambda *_: 1 / 0)
        replay.replay_quarantine(datasets)
    for _ in range(2):
        replay.replay_quarantine(datasets)
        valid_df, error_df = datasets.read()
        assert to_sorted_tuples(valid_df.select("line_no", "bikeid")) == [
            (2, 9001),
            (3, 7),
        ]
        assert to_sorted_tuples(error_df.select("Corrupted")) == [(lines[3],)]


def test_file_failing_quality_gate_is_stored_only_as_raw_lines_in_held_zone(
    spark, lake
):
    passing_lines = [*[make_csv_line()] * 19, "?"]
    failing_lines = [*[make_csv_line()] * 18, "?"]
    rows = [
        *make_file_rows(1, [HEADER, *passing_lines]),
        *make_file_rows(2, [HEADER, "", *failing_lines]),
    ]
    gate.publish_passing_files(create_df(spark, "trip_lines", rows), lake)
    held_df = spark.read.parquet(lake.path(HELD, "tripdata"))
    assert sorted(
        line for (line,) in to_sorted_tuples(held_df.select("line"))
    ) == sorted(failing_lines)
    for zone, name in [(CANONICAL, "tripdata"), (ERROR, "tripdata_err")]:
        assert to_sorted_tuples(
            spark.read.parquet(lake.path(zone, name)).select("file_id").distinct()
        ) == [(1,)]


def test_upsert_is_idempotent_and_does_not_rewrite_existing_files(spark, lake):
    base_trip = {"load_period": "202307", "bikeid": 9001, "tripduration": 1}
    existing_rows = [
        {**base_trip, "starttime": at(time)}
        for time in ["2023-05-01", *["2023-07-04 12:05"] * 2]
    ]
    table = trips.trip_table(lake)
    trips.store_trips(create_df(spark, "trips", existing_rows), table)
    mtimes_before = get_data_file_mtimes(table.path)

    lines = [
        HEADER,
        make_csv_line(tripduration=2),
        make_csv_line(tripduration=3),
        make_csv_line(bikeid=""),
        "?",
    ]
    latest_df = trips.resolve_latest_trips(
        create_df(spark, "trip_lines", make_file_rows(1, lines)), lake
    )
    for _ in range(2):
        trips.upsert_trips(table, latest_df)
        assert to_sorted_tuples(table.read().select("change", "tripduration")) == [
            ("kept", 1),
            ("updated", 3),
        ]
    assert (
        mtimes_before
        and mtimes_before.items() <= get_data_file_mtimes(table.path).items()
    )
    assert (
        table.snapshot().files().agg(F.sum("rows")).first()[0] == len(existing_rows) + 2
    )
    error_df = spark.read.parquet(lake.path(ERROR, "trips_err"))
    assert {line for (line,) in to_sorted_tuples(error_df.select("Corrupted"))} == set(
        lines[3:]
    )


def test_current_station_state_is_independent_of_load_order(spark, lake):
    def make_poll(day, free_bikes):
        return create_df(
            spark,
            "station_status",
            [{"id": "a", "polled_at": at(day), "free_bikes": free_bikes}],
        )

    table = stations.current_station_table(lake)
    for poll_df in [
        make_poll("2023-07-02", None),
        make_poll("2023-07-01", 9),
        make_poll("2023-07-02", None),
    ]:
        stations.upsert_current_states(table, stations.get_latest_states(poll_df))
    current_df = table.read().select("polled_at", "free_bikes", "first_polled")
    assert to_sorted_tuples(current_df) == [(at("2023-07-02"), None, at("2023-07-01"))]


def test_repartitioning_preserves_rows_and_splits_only_large_partitions(
    spark, awkward, lake
):
    source_df = read_table(spark, awkward, "trips")
    for _ in range(2):
        with settings(spark, NO_COALESCE_CONF):
            table = trips.rewrite_by_start_date(
                source_df, lake, rows_per_file=(100, 100)
            )
        assert_same_rows(table.read().drop("start_date"), source_df)
    daily_counts_df = (
        table.read()
        .groupBy("start_date")
        .agg(F.count("*"), F.count_distinct("_metadata.file_path"))
    )
    assert all(
        1 <= file_count <= max(1, row_count // 100)
        for _, row_count, file_count in to_sorted_tuples(daily_counts_df)
    )
    assert max(file_count for *_, file_count in to_sorted_tuples(daily_counts_df)) > 1


def test_repartition_report_reflects_written_files(spark, awkward):
    expected_sql = """SELECT starttime::DATE AS start_date, count(*) AS row_count,
        coalesce(sum(tripduration), 0)::BIGINT AS duration_sum,
        count(DISTINCT load_period) AS period_count, 1::BIGINT AS file_count
        FROM trips GROUP BY 1"""
    assert_same_rows(
        trips.trip_repartition(spark, awkward), query(awkward, expected_sql)
    )


def test_union_of_valid_and_rejected_trips_equals_input(spark, awkward, lake):
    trip_rule_validation(spark, awkward, lake.root)
    valid_df = spark.read.parquet(lake.path(CANONICAL, "validtrips"))
    rejected_df = spark.read.parquet(lake.path(ERROR, "validtrips_err")).drop(
        "broken_rules"
    )
    assert_same_rows(valid_df.union(rejected_df), read_table(spark, awkward, "trips"))


def test_station_name_repair_changes_only_name_columns(spark, awkward, lake):
    station_names.station_name_repair(spark, awkward, lake.root)
    expected_sql = f"""WITH chosen AS ({sql.load_statement("station_name_repair")})
        SELECT trips.* REPLACE (coalesce(a.name, startstationname) AS startstationname,
                                coalesce(b.name, endstationname) AS endstationname)
        FROM trips LEFT JOIN chosen AS a ON a.stationid = startstationid
                   LEFT JOIN chosen AS b ON b.stationid = endstationid"""
    assert_same_rows(
        spark.read.parquet(lake.path(CANONICAL, "namedtrips")),
        query(awkward, expected_sql),
    )


def test_missing_station_ids_are_recovered_by_fuzzy_name_match(spark):
    known_stations = [
        (1, "Elm St"),
        (1, "Elm St"),
        (1, "Oak Park"),
        (2, "ELM ST"),
        (3, "Élm Street"),
        (4, None),
    ]
    names_without_id = ["elm st", "elm st", "Elmm Sq", "élm Street", "Oak Park", None]
    end_stations = [*known_stations, *[(None, name) for name in names_without_id]]
    rows = [
        {"endstationid": station_id, "endstationname": name}
        for station_id, name in end_stations
    ]
    assert set(
        to_sorted_tuples(
            station_names.recover_station_ids(create_df(spark, "trips", rows))
        )
    ) == {
        ("elm st", 2, 1, 0, 2),
        ("Elmm Sq", 1, 1, 2, 2),
        ("élm Street", 1, 3, 1, 1),
        ("Oak Park", 1, None, None, 0),
    }
