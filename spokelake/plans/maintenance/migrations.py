"""Schema evolution of the published trips table while producers continue to write to it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import open_lake
from spokelake.sources.tables import TABLE_COLUMNS, read_table
from spokelake.tables.evolution import Add, Drop, Rename, Widen, prepare_alter
from spokelake.tables.row_changes import prepare_update
from spokelake.tables.transaction import commit_once, prepare_append

TRIP_MIGRATION = (
    Rename("tripduration", "duration_seconds"),
    Widen("duration_seconds", "bigint"),
    Drop("birthyear"),
    Add("review_reason", "string"),
)
MAX_RENTAL_SECONDS = 24 * 3600


def table_schema_change(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Rename, widen, drop and add trip columns without rewriting data files; return the table.

    The latest month is appended after the migration, from a producer that still uses the old
    schema. The new column is then backfilled only for rentals over ``MAX_RENTAL_SECONDS``. Each
    step commits only once, so a rerun resumes an interrupted migration.
    """
    table = open_lake(spark, root).table(
        "migrated_trips", TABLE_COLUMNS["trips"], "load_period"
    )
    trips = read_table(spark, source, "trips")
    is_latest_period = F.col("load_period").eqNullSafe(
        trips.agg(F.max("load_period")).first()[0]
    )
    is_overlong = F.col("duration_seconds") > MAX_RENTAL_SECONDS
    steps = (
        partial(prepare_append, table, trips.filter(~is_latest_period)),
        partial(prepare_alter, table, *TRIP_MIGRATION),
        partial(prepare_append, table, trips.filter(is_latest_period)),
        partial(
            prepare_update, table, is_overlong, {"review_reason": F.lit("overlong")}
        ),
    )
    for step_number, prepare in enumerate(steps):
        commit_once(table, "migration step", step_number, prepare)
    return table.read()
