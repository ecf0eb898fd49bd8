"""Tests for clustering (file skipping), bucketing (shuffle-free joins) and table statistics."""

from datetime import date
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F

from spokelake import sql
from spokelake.bikeshare import open_lake
from spokelake.operators.curves import (
    cluster_by_hilbert_curve,
    hilbert_index,
    build_quantile_rankers,
    with_quantile_ranks,
)
from spokelake.plans.maintenance import layouts
from spokelake.sinks.bucketed import BucketedTable
from spokelake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_query_plan,
    query,
    records,
    to_sorted_tuples,
)


def test_hilbert_curve_visits_every_cell_once_and_is_continuous(spark):
    grid_df = spark.range(256).selectExpr("id div 16 AS x", "id % 16 AS y")
    curve = sorted(
        grid_df.select(hilbert_index(F.col("x"), F.col("y"), 4), "x", "y").collect()
    )
    assert [index for index, _, _ in curve] == list(range(256))
    assert {abs(a.x - b.x) + abs(a.y - b.y) for a, b in pairwise(curve)} == {1}


def test_hilbert_curve_is_continuous_across_subgrids(spark):
    grid_df = spark.range(4096).selectExpr("id div 64 AS x", "id % 64 AS y")
    curve = sorted(
        grid_df.select(hilbert_index(F.col("x"), F.col("y"), 6), "x", "y").collect()
    )
    assert [index for index, _, _ in curve] == list(range(4096))
    assert {abs(a.x - b.x) + abs(a.y - b.y) for a, b in pairwise(curve)} == {1}


def test_clustering_uses_quantile_ranks_without_interpreted_lambdas(spark):
    x_expr = "if(id % 9 = 0, NULL, id * id % 211) AS x"
    df = spark.range(900, numPartitions=1).selectExpr("id", x_expr, "date(NULL) AS y")
    rankers = build_quantile_rankers(df, ["x", "y"], 5)
    expected_df = df.select(
        "id", *(ranker(F.col(name)) for ranker, name in zip(rankers, "xy"))
    )
    assert to_sorted_tuples(with_quantile_ranks(df, ["x", "y"], 5)) == to_sorted_tuples(
        expected_df
    )
    assert "lambdafunction" not in get_query_plan(
        cluster_by_hilbert_curve(df, "x", "id", 4)
    )


def test_clustering_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 7, id) AS x"
    )
    clustered_df = cluster_by_hilbert_curve(
        skewed_df.selectExpr("x", "x * 37 % 101 AS y"), "x", "y", 12
    )
    partition_sizes = [
        size
        for _, size in clustered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1000


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_lookups_match_full_scan_and_skip_files(spark, lake, request, tables):
    source = request.getfixturevalue(tables)
    trips_df = read_table(spark, source, "trips")
    table = layouts.write_clustered_trips(trips_df, lake)
    assert_same_rows(table.read(), trips_df)
    costs = layouts.compute_lookup_costs(table.snapshot()).toArrow()
    expected_sql = sql.load_statement("trip_lookups")
    assert_same_rows(costs.select(range(5)), query(source, expected_sql))

    for kind, max_read_share in (("station", 0.3), ("date", 0.3), ("both", 0.1)):
        lookups = [row for row in records(costs) if row["kind"] == kind]
        assert (
            tables == "awkward"
            or mean(row["read_share"] for row in lookups) <= max_read_share
        )
        busiest = max(lookups, key=lambda row: row["trip_count"])
        matched_df = layouts.find_trips(
            table, busiest["startstationid"], busiest["start_date"]
        )
        assert matched_df.count() == busiest["trip_count"]
        assert len(matched_df.inputFiles()) == busiest["file_count"]
    assert layouts.find_trips(table, day=date(1900, 1, 1)).inputFiles() == []


def test_bucketed_tables_join_without_shuffle(spark, awkward, tmp_path):
    joined_df = layouts.join_ready_publish(spark, awkward, str(tmp_path), "bucket_test")
    assert "SortMergeJoin" in get_query_plan(
        joined_df
    ) and "Exchange" not in get_query_plan(joined_df)
    join_sql = """SELECT /*+ MERGE(s) */ * FROM bucket_test.trips_by_station
        JOIN bucket_test.status_by_station s ON startstationid = stationid"""
    assert "Exchange" not in get_query_plan(spark.sql(join_sql))

    table = BucketedTable(
        open_lake(spark, str(tmp_path), "bucket_test"), "status_by_station"
    )
    table.publish(spark.range(3, 8).selectExpr("id AS stationid"), "stationid", 8)
    assert (table.row_count(), table.describe()["bucket_columns"]) == (5, ["stationid"])
    column_stats = dict(
        spark.sql("DESCRIBE EXTENDED bucket_test.status_by_station stationid").collect()
    )
    assert (column_stats["min"], column_stats["max"], column_stats["num_nulls"]) == (
        "3",
        "7",
        "0",
    )
