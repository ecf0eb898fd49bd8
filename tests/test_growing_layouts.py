"""Tests for incremental clustering and for salted bucketing of skewed join keys."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from spokelake import sql
from spokelake.bikeshare import open_lake
from spokelake.plans.maintenance.growing_layouts import trip_layout_refresh
from spokelake.sinks.bucketed import BucketedTable, SaltedTablePair
from tests.support import assert_same_rows, get_query_plan, query, records


def test_lookups_after_incremental_clustering_match_full_scan_and_skip_data(
    spark, sample
):
    costs = trip_layout_refresh(spark, sample).toArrow()
    assert_same_rows(
        costs.select(range(5)), query(sample, sql.load_statement("trip_lookups"))
    )
    for kind, max_read_share in (("station", 0.3), ("date", 0.3), ("both", 0.1)):
        assert (
            mean(row["read_share"] for row in records(costs) if row["kind"] == kind)
            <= max_read_share
        )


def test_salted_join_balances_skewed_keys_without_shuffle(spark, tmp_path):
    lake = open_lake(spark, str(tmp_path), "slice_test")
    table_pair = SaltedTablePair(
        BucketedTable(lake, "facts"), BucketedTable(lake, "dimension"), "key"
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    fact_df = spark.range(12_000, numPartitions=4).selectExpr(key_expr, "id AS row")
    dimension_df = spark.range(400).selectExpr("id AS key", "-id AS slices")
    table_pair.publish(fact_df, dimension_df, 16, ["row"])

    joined_df = table_pair.joined("left")
    assert "SortMergeJoin" in get_query_plan(
        joined_df
    ) and "Exchange" not in get_query_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", "left"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 16 and max(partition_sizes) < 2 * mean(
        partition_sizes
    )
    assert_same_rows(table_pair.plain_dimension(), dimension_df)
    with pytest.raises(ValueError, match="copies"):
        table_pair.joined("full")
    with pytest.raises(ValueError, match="one type"):
        table_pair.publish(fact_df, dimension_df.selectExpr("int(key) AS key"), 16)
