"""Row-level updates and deletes on published trips, without a full table rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import open_lake
from spokelake.functions.columns import typed_literal
from spokelake.sinks.lake import Lake
from spokelake.sources.tables import TABLE_COLUMNS, read_table
from spokelake.tables.restore import prepare_restore
from spokelake.tables.row_changes import (
    read_change_feed,
    prepare_delete,
    prepare_update,
)
from spokelake.tables.table import Table
from spokelake.tables.transaction import Transaction, commit_once, prepare_overwrite


class Correction(NamedTuple):
    """A SQL predicate and SQL column assignments. If ``values`` is None, matching rows are deleted."""

    condition: str
    values: dict[str, str] | None = None


TRIP_CORRECTIONS = (
    Correction("birthyear <= 1900", {"birthyear": "NULL"}),
    Correction("tripduration < 60"),
    Correction("birthyear IS NULL AND gender != 0", {"gender": "0"}),
)


def apply_corrections(table: Table, corrections: Sequence[Correction]) -> None:
    """Commit the corrections in order, numbered from 1, skipping any already applied.

    Updated rows get the correction's number as ``change_no``. Rerun to resume after an interruption.
    """

    def prepare_correction(
        change_no: int, condition: str, values: dict[str, str] | None
    ) -> Transaction:
        if values is None:
            return prepare_delete(table, F.expr(condition))
        assignments = {name: F.expr(value) for name, value in values.items()}
        return prepare_update(
            table, F.expr(condition), assignments | {"change_no": F.lit(change_no)}
        )

    for change_no, correction in enumerate(corrections, start=1):
        commit_once(
            table,
            "change_no",
            change_no,
            partial(prepare_correction, change_no, *correction),
        )


def read_correction_log(table: Table, since: int) -> DataFrame:
    """Return the rows changed after version ``since``, with change type (``entry``) and ``change_no``."""
    change_numbers = [
        version.marks.get("change_no") for version in table.log.since(since)
    ]
    change_no = F.get(
        typed_literal(change_numbers, "array<int>"),
        (F.col("version") - since - 1).cast("int"),
    )
    changes_df = read_change_feed(table, since, since + len(change_numbers))
    numbered_df = changes_df.withColumn(
        "row", F.col("row").withField("change_no", change_no)
    )
    return numbered_df.select("entry", "row.*")


def publish_for_correction(lake: Lake, source: str, name: str) -> Table:
    """Publish the trips as change 0 and return the table. An already published table is left unchanged."""
    table = lake.table(name, f"change_no int, {TABLE_COLUMNS['trips']}", "load_period")
    trips = read_table(lake.spark, source, "trips").withColumn("change_no", F.lit(0))
    commit_once(table, "change_no", 0, partial(prepare_overwrite, table, trips))
    return table


def get_version_for_change(table: Table, change_no: int) -> int:
    """Return the table version that committed ``change_no``."""
    for version in table.log.since(0):
        if version.marks.get("change_no") == change_no:
            return version.number
    raise LookupError(f"{table.path} has had no change {change_no}")


def trip_row_changes(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Null out invalid birth years and delete trips under 60 seconds; return the table and change log."""
    table = publish_for_correction(open_lake(spark, root), source, "corrected_trips")
    apply_corrections(table, TRIP_CORRECTIONS)
    current_df = table.read().select(F.lit("current").alias("entry"), "*")
    return current_df.union(read_correction_log(table, since=1))


def trip_correction_rollback(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Roll back all corrections but the first; return the table and the rollback's change feed."""
    table = publish_for_correction(open_lake(spark, root), source, "restored_trips")
    apply_corrections(table, TRIP_CORRECTIONS)
    rollback_no = len(TRIP_CORRECTIONS) + 1
    target_version = get_version_for_change(table, 1)
    commit_once(
        table, "change_no", rollback_no, partial(prepare_restore, table, target_version)
    )
    rollback_version = get_version_for_change(table, rollback_no)
    current_df = table.read().select(F.lit("current").alias("entry"), "*")
    return current_df.union(
        read_change_feed(table, rollback_version - 1, rollback_version).select(
            "entry", "row.*"
        )
    )
