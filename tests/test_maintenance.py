"""Tests for compaction, versioning, schema drafts and the star schema, beyond SQL parity."""

import shutil
from dataclasses import replace
from itertools import islice
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokelake.bikeshare import open_lake
from spokelake.plans.curation import warehouse
from spokelake.plans.ingest.inference import schema_inference, write_schema_drafts
from spokelake.sinks.compaction import Compaction, CompactionError
from spokelake.sinks.lake import CANONICAL, ERROR, STATE
from spokelake.sinks.versioned import VersionedSplit
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN, parse_schema
from tests.support import (
    get_data_file_mtimes,
    create_df,
    get_query_plan,
    records,
    to_sorted_tuples,
)

SCHEMA = "value bigint, part string"
BATCH = [(1, "a/b %+"), (1, "a/b %+"), (None, None)]


@pytest.fixture
def compaction(spark, lake):
    table = lake.partitioned(CANONICAL, "rows", SCHEMA, "part")
    for batch in (BATCH, BATCH, [(5, "tidy")]):
        table.append(create_df(spark, SCHEMA, batch).coalesce(1))
    return Compaction(table, lake.folder(STATE, "journal"))


def test_compaction_merges_only_small_files_and_is_idempotent(compaction):
    table = compaction.table
    expected = to_sorted_tuples(table.read())
    untouched_files = get_data_file_mtimes(f"{table.path}/part=tidy")
    assert compaction.run() == [None, "a/b %+"]
    files = get_data_file_mtimes(table.path)
    assert (
        to_sorted_tuples(table.read()) == expected
        and len(files) == 3
        and untouched_files.items() <= files.items()
    )
    assert compaction.run() == [] and get_data_file_mtimes(table.path) == files


@pytest.mark.parametrize("partition_is_lost", [False, True])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, compaction, partition_is_lost
):
    table = compaction.table
    late_df = create_df(spark, SCHEMA, [(9, None)])
    expected = to_sorted_tuples(table.read().union(late_df))
    assert next(compaction.steps()) == (None, False)
    if partition_is_lost:
        shutil.rmtree(Path(table.path, "part=__HIVE_DEFAULT_PARTITION__"))
    table.append(late_df)
    compaction.run()
    assert (
        to_sorted_tuples(table.read()) == expected
        and len(get_data_file_mtimes(table.path)) == 3
    )


@pytest.mark.parametrize("steps", [1, 2, 4])
def test_compaction_preserves_identical_rows_appended_during_file_swap(
    spark, compaction, steps
):
    table = compaction.table
    late_df = create_df(spark, SCHEMA, BATCH)
    expected = to_sorted_tuples(table.read().union(late_df))
    list(islice(compaction.steps(), steps))
    table.append(late_df)
    compaction.run()
    assert (
        to_sorted_tuples(table.read()) == expected
        and len(get_data_file_mtimes(table.path)) == 3
    )


def test_compaction_detects_invalid_merge_before_removing_files(
    compaction, monkeypatch
):
    files = get_data_file_mtimes(compaction.table.path)
    original_merge = Compaction._merge
    monkeypatch.setattr(
        Compaction, "_merge", lambda *args: original_merge(*args).distinct()
    )
    with pytest.raises(CompactionError):
        compaction.run()
    assert get_data_file_mtimes(
        compaction.table.path
    ) == files and not get_data_file_mtimes(compaction.journal)


def test_compaction_merges_small_files_without_shuffle_or_sort(compaction, monkeypatch):
    plans, original_merge = [], Compaction._merge

    def merge_spy(*args):
        plans.append(get_query_plan(merged_df := original_merge(*args)))
        return merged_df

    monkeypatch.setattr(Compaction, "_merge", merge_spy)
    assert compaction.run() == [None, "a/b %+"]
    assert plans and not any("Exchange" in plan or "Sort" in plan for plan in plans)


def test_compaction_removes_empty_files(spark, lake):
    table = lake.partitioned(CANONICAL, "rows", SCHEMA, "part")
    for _ in range(2):
        create_df(spark, "value bigint", []).write.parquet(table.folder("a"), "append")
    assert Compaction(table, lake.folder(STATE, "journal")).run() == ["a"]
    assert not get_data_file_mtimes(table.path)


def test_replaced_files_are_deleted_only_if_created_by_the_application(
    spark, compaction
):
    compaction.run()
    assert len(get_data_file_mtimes(f"{compaction.journal}/replaced")) == 4

    app_lake = open_lake(spark)
    table = app_lake.partitioned(CANONICAL, "rows", SCHEMA, "part")
    table.append(
        spark.range(5, numPartitions=5).selectExpr("id AS value", "'a' AS part")
    )
    Compaction(table, app_lake.folder(STATE, "journal"), files_per_pass=3).run()
    assert len(get_data_file_mtimes(app_lake.root)) == 1 and table.read().count() == 5


def test_compaction_splits_oversized_files_and_skips_well_sized_files(
    spark, compaction
):
    table = compaction.table
    sized_compaction = replace(compaction, target_bytes=20_000)
    for row_count in (1500, 9000):
        well_sized_files = get_data_file_mtimes(f"{table.path}/part=big")
        values_df = spark.range(row_count, numPartitions=1).select(
            F.xxhash64("id").alias("value")
        )
        table.append(values_df.withColumn("part", F.lit("big")))
    expected = to_sorted_tuples(table.read())
    sized_compaction.run()
    files = get_data_file_mtimes(f"{table.path}/part=big")
    assert len(files) == 5 and well_sized_files.items() <= files.items()
    assert to_sorted_tuples(table.read()) == expected and sized_compaction.run() == []


def test_versions_are_atomic_immutable_and_support_rollback(spark, lake):
    def make_batch(value):
        return create_df(
            spark,
            f"value bigint, {CORRUPT_RECORD_COLUMN} string",
            [(value, None), (-value, "bad")],
        )

    def read_values(version=None):
        reopened = VersionedSplit(lake, "rows", make_batch(0).schema)
        zones = (
            to_sorted_tuples(reopened.read(zone, version))
            for zone in (CANONICAL, ERROR)
        )
        return sorted(row[0] for zone in zones for row in zone)

    datasets = VersionedSplit(lake, "rows", make_batch(0).schema)
    datasets.publish(make_batch(1), "../july", 1)
    datasets.publish(make_batch(2), "august", 1)
    files = get_data_file_mtimes(lake.root)
    pending_publish = datasets.publishing(make_batch(3), "../july", 2)
    assert next(pending_publish) == CANONICAL
    assert (datasets.latest(), read_values()) == (2, [-2, -1, 1, 2])

    datasets.publish(make_batch(3), "../july", 2)
    with pytest.raises(FileExistsError):
        list(pending_publish)
    datasets.roll_back(2)
    assert [read_values(n) for n in (0, 1, 3)] == [[], [-1, 1], [-3, -2, 2, 3]]
    assert (
        read_values(4) == read_values(2)
        and files.items() <= get_data_file_mtimes(lake.root).items()
    )


def test_schema_drafts_are_valid_schema_files(spark, sample, tmp_path):
    fields = records(schema_inference(spark, sample, str(tmp_path)).orderBy("position"))
    draft_paths = list(tmp_path.glob("*/state/schema_drafts/*/*.json"))
    assert len(draft_paths) == len(
        {(row["channel"], row["schema_name"]) for row in fields}
    )
    for path in draft_paths:
        inferred_fields = [
            x for x in fields if (x["channel"], x["schema_name"]) == path.parts[-2:]
        ]
        draft_fields = [
            (x.name, x.dataType.typeName()) for x in parse_schema(path.read_text())
        ]
        assert draft_fields == [
            *((x["field_name"], x["field_type"]) for x in inferred_fields),
            (CORRUPT_RECORD_COLUMN, "string"),
        ]


def test_similar_schema_names_get_separate_draft_files(spark, lake):
    schema = "channel string, schema_name string, position int, field_name string"
    fields_df = create_df(
        spark, schema, [("csv", name, 1, "a") for name in ("x", "x.json", "x+.json")]
    )
    write_schema_drafts(fields_df.withColumn("field_type", F.lit("string")), lake)
    assert len(list(Path(lake.root).rglob("x*.json"))) == 3


def test_star_schema_load_quarantines_null_keys_and_is_idempotent(spark, awkward, lake):
    def run_load():
        warehouse.trip_warehouse_load(spark, awkward, lake.root)
        table_names = (warehouse.FACTS, warehouse.STATIONS)
        return warehouse.StarSchema(
            *(spark.read.parquet(lake.path(CANONICAL, name)) for name in table_names)
        )

    first_run_rows = [to_sorted_tuples(table) for table in run_load()]
    star_schema = run_load()
    assert [to_sorted_tuples(table) for table in star_schema] == first_run_rows
    errors_df = spark.read.parquet(lake.path(ERROR, f"{warehouse.FACTS}_err"))
    assert (
        errors_df.filter("bikeid IS NULL").count()
        and errors_df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).isEmpty()
    )
    for stations_df in (
        star_schema.stations.limit(0),
        star_schema.stations.union(star_schema.stations),
    ):
        with pytest.raises(warehouse.IntegrityError):
            warehouse.validate_referential_integrity(
                star_schema._replace(stations=stations_df)
            )
