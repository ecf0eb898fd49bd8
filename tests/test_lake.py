import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokelake import storage, workspace
from spokelake.bikeshare import open_lake
from spokelake.sinks.lake import CANONICAL
from tests.support import get_data_file_mtimes, create_df, to_sorted_tuples

SCHEMA = "n int, part string"


def test_write_overwrites_dataset_and_empty_dataset_is_readable(spark, lake):
    lake.write(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]), CANONICAL, "numbers")
    assert to_sorted_tuples(
        lake.write(create_df(spark, SCHEMA, [(3, "c")]), CANONICAL, "numbers")
    ) == [(3, "c")]
    lake.write(create_df(spark, SCHEMA, []), CANONICAL, "numbers")
    stored_df = spark.read.parquet(f"{lake.root}/bike-data/canonical/numbers.parquet")
    assert (stored_df.columns, stored_df.count()) == (["n", "part"], 0)


@pytest.mark.parametrize("name", ["", "..", "../raw", "a//b", "/a"])
def test_rejects_dataset_names_that_escape_the_zone(lake, name):
    with pytest.raises(ValueError):
        lake.path(CANONICAL, name)


def test_write_with_database_registers_external_table_and_view(spark, tmp_path):
    lake = open_lake(spark, str(tmp_path), database="lake_test")
    for rows in ([(1, "a"), (2, "b")], [(3, "c")]):
        lake.write(create_df(spark, SCHEMA, rows), CANONICAL, "2023/numbers")
        assert to_sorted_tuples(spark.sql("SELECT * FROM lake_test.numbers")) == rows
        assert to_sorted_tuples(spark.sql("SELECT * FROM numbers")) == rows
    assert spark.catalog.getTable("lake_test.numbers").tableType == "EXTERNAL"
    assert get_data_file_mtimes(lake.path(CANONICAL, "2023/numbers"))

    with pytest.raises(ValueError):
        lake.write(create_df(spark, SCHEMA, []), CANONICAL, "no table")
    assert not Path(lake.path(CANONICAL, "no table")).exists()


def test_publish_never_drops_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE managed_test")
    spark.range(3).write.saveAsTable("managed_test.numbers")
    with pytest.raises(ValueError, match="no external table"):
        open_lake(spark, str(tmp_path), "managed_test").publish(
            spark.range(1), "numbers"
        )
    assert spark.table("managed_test.numbers").count() == 3


def test_relative_root_resolves_to_same_directory_in_catalog(spark, tmp_path):
    lake = open_lake(spark, os.path.relpath(tmp_path), database="relative_test")
    lake.write(create_df(spark, SCHEMA, [(1, "a")]), CANONICAL, "numbers")
    assert get_data_file_mtimes(tmp_path / "bike-data/canonical/numbers.parquet")


def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, lake
):
    table = lake.partitioned(CANONICAL, "numbers", SCHEMA, "part")
    assert to_sorted_tuples(table.read()) == []
    table.overwrite(
        create_df(spark, SCHEMA, [(1, "007"), (2, "b"), (3, "c/d=%"), (4, None)])
    )
    mtimes_before = get_data_file_mtimes(f"{table.path}/part=007")

    table.replace(create_df(spark, SCHEMA, [(5, "b")]), ["b", "c/d=%", None])
    assert to_sorted_tuples(table.read()) == [(1, "007"), (5, "b")]
    assert get_data_file_mtimes(f"{table.path}/part=007") == mtimes_before


def test_merge_reads_and_rewrites_only_affected_partitions(spark, lake):
    table = lake.partitioned(CANONICAL, "numbers", SCHEMA, "part")
    assert set(
        table.append(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, None)]))
    ) == {"a", "b", None}
    updates_df = create_df(spark, SCHEMA, [(10, "b"), (10, None)])
    table.merge(
        updates_df, lambda existing_df: existing_df.withColumn("n", F.col("n") + 10)
    )
    assert set(to_sorted_tuples(table.read())) == {(1, "a"), (12, "b"), (13, None)}


def test_read_prunes_unselected_partitions(spark, lake):
    table = lake.partitioned(CANONICAL, "numbers", SCHEMA, "n")
    table.overwrite(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    # Corrupt the other partition's file so that any attempt to read it fails.
    (corrupt_file,) = get_data_file_mtimes(f"{table.path}/n=2")
    Path(corrupt_file).write_text("no parquet")
    assert to_sorted_tuples(table.read([1])) == [("a", 1)]


def test_failed_write_leaves_partitions_unchanged(spark, lake):
    table = lake.partitioned(CANONICAL, "numbers", SCHEMA, "part")
    table.overwrite(create_df(spark, SCHEMA, [(1, "a"), (0, "b")]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().withColumn("n", (10 / F.col("n")).cast("int")))
    assert to_sorted_tuples(table.read()) == [(0, "b"), (1, "a")]


def session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir_on_cluster():
    assert workspace.new_shared_path(
        session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/s")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_shared_path(session("yarn", None), "x")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert workspace.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_materialize_and_cleanup_keeps_result_and_deletes_intermediates(spark):
    def compute():
        dfs = workspace.map_concurrently(
            spark, workspace.materialize, [spark.range(2)] * 2
        )
        intermediate_files.extend(
            file.removeprefix("file:") for df in dfs for file in df.inputFiles()
        )
        return dfs[0].union(dfs[1])

    intermediate_files = []
    assert workspace.materialize_and_cleanup(spark, compute).count() == 4
    assert intermediate_files and not any(map(os.path.exists, intermediate_files))


def test_delete_rejects_paths_not_owned_by_application(spark, tmp_path):
    owned_path = workspace.new_shared_path(spark, "own")
    for path in (str(tmp_path), f"{owned_path}/..", f"{tmp_path}/own-{'0' * 32}"):
        with pytest.raises(PermissionError):
            storage.delete_owned_path(spark, path)
