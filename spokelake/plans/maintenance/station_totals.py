"""Per-station totals, refreshed incrementally after row-level trip corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.bikeshare import open_lake
from spokelake.plans.maintenance.corrections import (
    TRIP_CORRECTIONS,
    apply_corrections,
    publish_for_correction,
)
from spokelake.sinks.lake import TABLES
from spokelake.tables.totals import MaterializedAggregate


def station_totals_refresh(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Aggregate trips by station and gender, apply corrections, and return the refreshed totals.

    The second refresh reads only the corrected rows, from the change feed.
    """
    lake = open_lake(spark, root)
    trips_table = publish_for_correction(lake, source, "totalled_trips")
    totals = MaterializedAggregate(
        trips_table,
        lake.folder(TABLES, "station_totals"),
        keys={"stationid": "startstationid", "gender": "gender"},
        measures={"duration": "tripduration", "birthyear": "birthyear"},
    )
    totals.refresh()
    apply_corrections(trips_table, TRIP_CORRECTIONS)
    totals.refresh()
    return totals.read()
