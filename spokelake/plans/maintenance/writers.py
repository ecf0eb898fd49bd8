"""Concurrent loads, appends and compactions of the trip datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import app_trips, parse_csv_trips, open_lake
from spokelake.functions.columns import typed_literal
from spokelake.operators.frames import count_rows_per_dataframe, collect_distinct_values
from spokelake.sinks.lake import Lake
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import filter_by_period, read_table
from spokelake.tables.rewrite import prepare_compaction
from spokelake.tables.table import Table
from spokelake.tables.transaction import LOAD, Transaction, prepare_append, prepare_load
from spokelake.workspace import map_concurrently


def trip_records_table(lake: Lake, lines: DataFrame, name: str = "tripdata") -> Table:
    """Return the table of valid and corrupt trip records for all months, shared by all writers."""
    return lake.table(
        name, parse_csv_trips(lines, ["load_period"]).schema, "load_period"
    )


def get_load_records(lines: DataFrame, period: str, revision: int) -> DataFrame:
    """Return the valid and corrupt records for one period and revision."""
    return parse_csv_trips(
        filter_by_period(lines, period).filter(F.col("revision") == revision),
        ["load_period"],
    )


def prepare_loads(table: Table, lines: DataFrame) -> dict[tuple[str, int], Transaction]:
    """Stage a load for each period and revision in ``lines`` concurrently, without committing."""
    load_keys = [
        tuple(row) for row in collect_distinct_values(lines, "load_period", "revision")
    ]
    transactions = map_concurrently(
        table.spark,
        lambda key: prepare_load(table, get_load_records(lines, *key), *key),
        load_keys,
    )
    return dict(zip(load_keys, transactions))


def compute_zone_totals(table: Table, versions: Iterable[int]) -> DataFrame:
    """Return ``canonical_rows``, ``error_rows`` and ``duration_sum`` for each table ``version``."""

    def read_version_metrics(version: int) -> tuple[tuple, DataFrame]:
        snapshot = table.snapshot(version)
        return (version,), snapshot.scan(snapshot.files()).selectExpr(
            f"int(row.{CORRUPT_RECORD_COLUMN} IS NULL) AS canonical_rows",
            f"int(row.{CORRUPT_RECORD_COLUMN} IS NOT NULL) AS error_rows",
            f"if(row.{CORRUPT_RECORD_COLUMN} IS NULL, row.tripduration, 0) AS duration_sum",
        )

    version_dfs = map_concurrently(table.spark, read_version_metrics, versions)
    sum_columns = ("canonical_rows", "error_rows", "duration_sum")
    return count_rows_per_dataframe(
        table.spark, version_dfs, "version int", *sum_columns
    ).drop("row_count")


def _commit_load(
    transaction: Transaction, period: str | None = None, revision: int | None = None
) -> dict:
    is_superseded = transaction.commit() is None and transaction.operation == LOAD
    return {
        "writer": transaction.operation,
        "load_period": period,
        "revision": revision,
        "outcome": "superseded" if is_superseded else "committed",
        "version": transaction.table.log.latest().number,
    }


def concurrent_publish(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Simulate concurrent writers: stale loads commit last, and an append lands mid-compaction."""
    lines = read_table(spark, source, "trip_lines")
    table = trip_records_table(open_lake(spark, root), lines)
    loads = prepare_loads(table, lines)
    keys_newest_first = sorted(loads, key=lambda key: (-key[1], key[0]))
    results = [_commit_load(loads[key], *key) for key in keys_newest_first]
    compaction = prepare_compaction(table, everything=True)
    app_records = app_trips(
        read_table(spark, source, "trip_json_lines"), ["load_period"]
    )
    results += [
        _commit_load(prepare_append(table, app_records)),
        _commit_load(compaction),
    ]

    report_rows = [
        {"turn": number, **result} for number, result in enumerate(results, start=1)
    ]
    report_type = """array<struct<turn: int, writer: string, load_period: string, revision: int,
        outcome: string, version: int>>"""
    report = spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(report_rows, report_type))
    )
    totals = compute_zone_totals(table, {result["version"] for result in results})
    return report.join(totals, "version").drop("version")
