"""Incremental clustering and indexing to keep trip lookups cheap as months are appended."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import open_lake
from spokelake.functions.columns import sum_or_zero
from spokelake.operators.curves import cluster_by_hilbert_curve
from spokelake.operators.frames import collect_distinct_values
from spokelake.operators.lookup import LookupTable
from spokelake.plans.maintenance.layouts import (
    MIN_FILES,
    ROWS_PER_FILE,
    compute_lookup_costs,
)
from spokelake.sources.tables import filter_by_period, read_table
from spokelake.tables.index import ValueIndex
from spokelake.tables.rebase import rebase
from spokelake.tables.rewrite import TARGET_FILE_BYTES, prepare_clustering
from spokelake.tables.table import Table
from spokelake.tables.transaction import (
    Transaction,
    commit_once,
    commit_retrying,
    prepare_append,
)

_RANGE_COLUMNS = ("startstationid", "starttime")


def append_new_months(
    table: Table,
    trips: DataFrame,
    run_maintenance: Callable[[], None],
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append each month not yet loaded into the table, calling ``run_maintenance`` after every month."""

    def prepare_month_append(period: str) -> Transaction:
        return prepare_append(table, apply_layout(filter_by_period(trips, period)))

    for period in collect_distinct_values(trips, "load_period"):
        commit_once(
            table, f"appended {period}", 1, partial(prepare_month_append, period)
        )
        run_maintenance()


def cluster_new_files(table: Table) -> None:
    """Incrementally cluster newly appended files. Safe to run concurrently with corrections."""
    (total_bytes,) = table.snapshot().files().agg(sum_or_zero("bytes")).first()
    target_bytes = min(TARGET_FILE_BYTES, total_bytes // MIN_FILES + 1)
    commit_retrying(
        partial(prepare_clustering, table, target_bytes, everything=False),
        resolve=rebase,
    )


def compute_bike_lookup_costs(index: ValueIndex) -> DataFrame:
    """Return each bike's trip totals and the scan cost of an indexed lookup. The index must be up to date."""
    snapshot = index.source.snapshot()
    files = LookupTable.of(
        snapshot.files().select("file", "rows"), all_rows=F.sum("rows"), n=F.count("*")
    )
    by_file_and_bike = snapshot.scan(files.rows).groupBy(
        "file", F.col("row.bikeid").alias("value")
    )
    totals_df = by_file_and_bike.agg(
        F.count("*").alias("trips"), F.sum("row.tripduration").alias("seconds")
    )
    return (
        files.join(index.entries(), "file")
        .join(totals_df, ["file", "value"], "left")
        .groupBy(F.col("value").alias("bikeid"))
        .agg(
            sum_or_zero("trips").alias("trip_count"),
            sum_or_zero("seconds").alias("duration_sum"),
            F.count("*").alias("file_count"),
            (F.sum("rows") / (files.metrics["all_rows"] or 1)).alias("read_share"),
            F.lit(files.metrics["n"]).cast("long").alias("files_total"),
        )
    )


def trip_layout_refresh(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Cluster each appended month, merging only the smaller existing sorted runs; return lookup costs."""
    trips = read_table(spark, source, "trips")
    table = open_lake(spark, root).table(
        "growing_trips", trips.schema, ranged=_RANGE_COLUMNS
    )
    append_new_months(table, trips, partial(cluster_new_files, table))
    return compute_lookup_costs(table.snapshot())


def bike_lookup_index(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Build a bike ID index on trips clustered by station and time; return each bike's lookup cost."""

    def cluster_month(month_df: DataFrame) -> DataFrame:
        num_files = max(MIN_FILES, month_df.count() // ROWS_PER_FILE)
        return cluster_by_hilbert_curve(month_df, *_RANGE_COLUMNS, num_files)

    trips = read_table(spark, source, "trips")
    table = open_lake(spark, root).table(
        "indexed_trips", trips.schema, ranged=_RANGE_COLUMNS
    )
    index = ValueIndex(table, "bikeid")
    append_new_months(table, trips, index.refresh, cluster_month)
    return compute_bike_lookup_costs(index)
