"""Corrections to the published trips that run concurrently with each other and a compaction."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import open_lake
from spokelake.sources.tables import read_table
from spokelake.tables.log import Version
from spokelake.tables.rebase import rebase
from spokelake.tables.rewrite import prepare_compaction
from spokelake.tables.row_changes import prepare_delete, prepare_update
from spokelake.tables.transaction import (
    ConflictError,
    Transaction,
    commit_retrying,
    prepare_overwrite,
)
from spokelake.workspace import run_concurrently


def apply_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Transaction]]
) -> list[Version | None]:
    """Prepare row changes and rewrites of one table concurrently, then commit them in order.

    The result is equivalent to serial execution. A step is prepared again only if it conflicts with
    an earlier step that modified the same rows.
    """
    versions = []
    for prepare, transaction in zip(steps, run_concurrently(spark, *steps)):
        try:
            versions.append(transaction.commit(rebase))
        except ConflictError:
            versions.append(commit_retrying(prepare, resolve=rebase))
    return versions


def overlapping_corrections(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Run three corrections and a compaction of the trips concurrently, and return the table.

    The compaction is rebased onto the delete of false starts (trips under 60 seconds), and the
    update that nulls birth years is rebased onto the compacted files. The last correction depends
    on those nulls, so it conflicts and is retried.
    """
    trips = read_table(spark, source, "trips")
    table = open_lake(spark, root).table("busy_trips", trips.schema, "load_period")
    prepare_overwrite(table, trips).commit()
    has_invalid_birth_year = F.expr("tripduration >= 60 AND birthyear <= 1900")
    needs_gender_reset = F.expr("birthyear IS NULL AND gender != 0")
    steps = (
        lambda: prepare_delete(table, F.col("tripduration") < 60),
        lambda: prepare_compaction(table, everything=True),
        lambda: prepare_update(
            table, has_invalid_birth_year, {"birthyear": F.lit(None)}
        ),
        lambda: prepare_update(table, needs_gender_reset, {"gender": F.lit(0)}),
    )
    apply_concurrently(spark, steps)
    return table.read()
