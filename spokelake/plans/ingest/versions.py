"""Versioned publishing: each delivery of a month creates a new version of the trip datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import parse_csv_trips, open_lake
from spokelake.operators.frames import count_rows_per_dataframe, collect_distinct_values
from spokelake.sinks.lake import CANONICAL, ERROR, Lake
from spokelake.sinks.versioned import VersionedSplit
from spokelake.sources.tables import filter_by_period, read_table

_LOAD_KEY = ["load_period", "revision"]


def versioned_trip_datasets(lines: DataFrame, lake: Lake) -> VersionedSplit:
    return VersionedSplit(lake, "tripdata", parse_csv_trips(lines, _LOAD_KEY).schema)


def find_pending_loads(
    lines: DataFrame, datasets: VersionedSplit
) -> list[tuple[DataFrame, str, int]]:
    """Return (records, period, revision) for each load never published in any version, in load order."""
    published = datasets.published()
    return [
        (
            parse_csv_trips(
                filter_by_period(lines, period).filter(F.col("revision") == revision),
                _LOAD_KEY,
            ),
            period,
            revision,
        )
        for revision, period in collect_distinct_values(
            lines, "revision", "load_period"
        )
        if (period, revision) not in published
    ]


def publish_pending_loads(lines: DataFrame, datasets: VersionedSplit) -> None:
    """Publish a version for each pending load. Rerun to recover from a failure."""
    for load in find_pending_loads(lines, datasets):
        datasets.publish(*load)


def compute_version_totals(datasets: VersionedSplit) -> DataFrame:
    """Return the row count and total trip duration per period and zone, as of each version."""
    labeled_dfs = [
        (
            (version, load.period, zone, load.revision),
            datasets.read(zone, version, load.period).selectExpr(
                "tripduration AS duration_sum"
            ),
        )
        for version in range(1, datasets.latest() + 1)
        for load in datasets.loads(version)
        for zone in (CANONICAL, ERROR)
    ]
    label_schema = "version int, load_period string, zone string, revision int"
    return count_rows_per_dataframe(
        datasets.lake.spark, labeled_dfs, label_schema, "duration_sum"
    )


def versioned_publish(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish each load as a version; interrupt, retry and roll back the last to exercise recovery."""
    lines = read_table(spark, source, "trip_lines")
    datasets = versioned_trip_datasets(lines, open_lake(spark, root))
    if loads := find_pending_loads(lines, datasets):
        for load in loads[:-1]:
            datasets.publish(*load)
        previous_version = datasets.latest()
        interrupted_publish = datasets.publishing(*loads[-1])
        next(interrupted_publish)
        interrupted_publish.close()
        publish_pending_loads(lines, datasets)
        datasets.roll_back(previous_version)
    return compute_version_totals(datasets)
