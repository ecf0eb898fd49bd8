"""Reloading of redelivered months into datasets partitioned by load period."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import TRIP_COLUMNS, parse_csv_trips, open_lake
from spokelake.operators.frames import (
    collect_distinct_values,
    repartition_if_few_splits,
)
from spokelake.sinks.lake import Lake, PartitionedSplit, error_dataset_name
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import read_table

_LOAD_KEY = ["load_period", "revision"]


def load_revisions(
    lines: DataFrame, lake: Lake, name: str = "tripdata"
) -> PartitionedSplit:
    """Load revisions in ascending order, each overwriting exactly the periods it contains.

    The period comes from the delivery rather than the trip, since an invalid record may have no date.
    If the lake has a database, both datasets are then registered as partitioned tables.
    """
    datasets = lake.partitioned_split(
        name, parse_csv_trips(lines, _LOAD_KEY).schema, "load_period"
    )
    loads = collect_distinct_values(lines, "revision", "load_period")
    for revision, revision_loads in groupby(loads, key=lambda load: load.revision):
        revision_lines = repartition_if_few_splits(
            lines.filter(F.col("revision") == revision), "load_period"
        )
        datasets.replace(
            parse_csv_trips(revision_lines, _LOAD_KEY),
            [load.load_period for load in revision_loads],
        )
    if lake.database is not None:
        lake.register(datasets.canonical, name)
        lake.register(datasets.error, error_dataset_name(name))
    return datasets


def period_reload(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Overwrite each redelivered month in both zones and return the final records."""
    datasets = load_revisions(
        read_table(spark, source, "trip_lines"), open_lake(spark, root)
    )
    return datasets.read_with_zone().select(
        *_LOAD_KEY, "zone", *TRIP_COLUMNS, CORRUPT_RECORD_COLUMN
    )
