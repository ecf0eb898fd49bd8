"""A per-route summary, refreshed incrementally on loads and reloads without rescanning trips.

A maximum or a distinct count can't be retracted by subtraction, so each period stores mergeable
partial aggregates: per route and 64-bit word of bike ids, a bitmap of the bikes plus the trip sums
and maxima. A load overwrites its period's partials, and that table's change feed identifies the
routes to re-aggregate. Only the summary rows of those routes are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import ROUTE_KEY, open_lake
from spokelake.functions.columns import all_not_null, sum_or_zero
from spokelake.operators.lookup import LookupTable
from spokelake.plans.maintenance.writers import prepare_loads, trip_records_table
from spokelake.sinks.lake import Lake
from spokelake.sources.tables import read_table
from spokelake.tables.keyed_state import run_maintenance_if_due
from spokelake.tables.row_changes import read_change_feed, prepare_replace
from spokelake.tables.transaction import (
    Transaction,
    commit_retrying,
    prepare_load,
    prepare_overwrite,
)
from spokelake.workspace import run_concurrently, scratch_scope

_ROUTE_COLUMNS = "startstationid bigint, endstationid bigint"
_TOTAL_COLUMNS = "duration_sum bigint, longest_duration int, last_start timestamp_ntz"


def _merge_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("trip_count", "duration_sum")]
    return sums + [
        F.max(name).alias(name) for name in ("longest_duration", "last_start")
    ]


def compute_route_partials(trips: DataFrame) -> DataFrame:
    """Compute partial aggregates per ``load_period``, route and ``bike_word``.

    Trips without a bike id have a null ``bike_word``.
    """
    trip_partials = trips.filter(all_not_null(*ROUTE_KEY)).selectExpr(
        "load_period",
        *ROUTE_KEY,
        "shiftright(bigint(bikeid), 6) AS bike_word",
        "shiftleft(1L, int(bikeid & 63)) AS bike_bits",
        "1L AS trip_count",
        "coalesce(tripduration, 0) AS duration_sum",
        "tripduration AS longest_duration",
        "starttime AS last_start",
    )
    grouped = trip_partials.groupBy("load_period", *ROUTE_KEY, "bike_word")
    return grouped.agg(F.bit_or("bike_bits").alias("bike_bits"), *_merge_aggregates())


class RouteSummary:
    """Per-route totals that track the last applied partials version, so a refresh can catch up."""

    def __init__(self, lake: Lake, name: str = "route_summary") -> None:
        bike_columns = "bike_word bigint, bike_bits bigint, trip_count bigint"
        partials_schema = (
            f"load_period string, {_ROUTE_COLUMNS}, {bike_columns}, {_TOTAL_COLUMNS}"
        )
        self.partials = lake.table(f"{name}_partials", partials_schema, "load_period")
        count_columns = "trip_count bigint, bike_count bigint"
        self.table = lake.table(
            name, f"{_ROUTE_COLUMNS}, {count_columns}, {_TOTAL_COLUMNS}"
        )

    def start(self, trips: DataFrame) -> None:
        """Initialise the partials from trips of any periods, unless already done, then refresh."""
        if not self.partials.log.latest().number:
            prepare_overwrite(self.partials, compute_route_partials(trips)).commit()
        self.refresh()

    def load(self, trips: DataFrame, period: str, revision: int) -> None:
        """Overwrite ``period`` with ``trips``, unless a higher revision is already loaded."""
        prepare_load(
            self.partials, compute_route_partials(trips), period, revision
        ).commit()
        self.refresh()

    def refresh(self) -> None:
        """Re-aggregate the routes whose partials changed, and delete those with no trips left."""
        if self._shown_version() < self.partials.log.latest().number:
            with scratch_scope(self.table.spark):
                commit_retrying(self._prepare_refresh)
            run_maintenance_if_due(self.table)

    def _shown_version(self) -> int:
        return self.table.log.latest().marks.get("partials", 0)

    def _prepare_refresh(self) -> Transaction:
        partials = self.partials.snapshot()
        changes = read_change_feed(
            self.partials, self._shown_version(), partials.version.number
        )
        changed_routes = LookupTable.of(
            changes.select(*(f"row.{name}" for name in ROUTE_KEY)).distinct()
        )
        merged = (
            changed_routes.join(partials.read(), ROUTE_KEY, "left_semi")
            .groupBy(*ROUTE_KEY, "bike_word")
            .agg(F.bit_or("bike_bits").alias("bike_bits"), *_merge_aggregates())
            .groupBy(*ROUTE_KEY)
            .agg(
                sum_or_zero(F.bit_count("bike_bits")).alias("bike_count"),
                *_merge_aggregates(),
            )
        )
        transaction = prepare_replace(self.table, changed_routes, lambda _: merged)
        transaction.marks["partials"] = partials.version.number
        return transaction


def route_summary_refresh(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Refresh per-route totals as months are loaded and reloaded, and return the summary."""
    lake = open_lake(spark, root)
    lines = read_table(spark, source, "trip_lines")
    summary = RouteSummary(lake)
    records_table = trip_records_table(lake, lines)
    _, loads = run_concurrently(
        spark,
        lambda: summary.start(read_table(spark, source, "trips")),
        lambda: prepare_loads(records_table, lines),
    )
    for period, revision in sorted(loads, key=lambda load_key: load_key[::-1]):
        if version := loads[period, revision].commit():
            summary.load(
                records_table.snapshot(version.number).only([period]).read(),
                period,
                revision,
            )
    return summary.table.read()
