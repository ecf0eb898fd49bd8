"""Restore a table to an earlier version by committing a new version that references its files.

A restore is metadata-only. Change feed consumers get exactly the rows that differ, identified by
file position rather than by comparing values, so duplicate rows are never confused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokelake.tables.table import Snapshot, Table
from spokelake.tables.transaction import RESTORE, Transaction


def prepare_restore(table: Table, version: int) -> Transaction:
    """Prepare a restore to the rows of an unexpired version, keeping the current schema.

    Concurrent changes cause a conflict instead of being silently reverted. High-water marks are not
    rolled back, so a reverted step or streaming batch is not applied again.
    """
    transaction = Transaction(table, RESTORE)
    # Vacuum expires versions before checking for active writers, so one always sees the other.
    transaction.announce()
    try:
        transaction.parts = list(table.snapshot(version).parts)
    except LookupError:
        transaction.abort()
        raise
    transaction.relies_on = transaction.base.parts
    transaction.excludes = transaction.replaces = lambda part: True
    return transaction


def find_rows_only_in(snapshot: Snapshot, other: Snapshot) -> DataFrame:
    """Return each ``row`` that is live in ``snapshot`` but not at the same position in ``other``.

    Scans only the files that are missing from ``other`` or have additional deletes there. Rows
    moved by a compaction between the two versions count as different.
    """
    changed_partitions = {part.partition for part in snapshot.parts ^ other.parts}
    this, other = (
        side.of_parts(
            part for part in side.parts if part.partition in changed_partitions
        )
        for side in (snapshot, other)
    )
    this_files = this.files().select("file")
    other_files = other.files().select("file")
    this_deletions = this.deletions().selectExpr("file", "word", "bits AS own_bits")
    deleted_only_in_other = (
        other.deletions()
        .join(this_deletions, ["file", "word"], "left")
        .selectExpr("file", "word", "bits & ~coalesce(own_bits, 0L) AS bits")
        .filter("bits != 0")
    )
    unshared_file_rows = this.scan(this_files.join(other_files, "file", "left_anti"))
    return unshared_file_rows.union(this.scan_marked(deleted_only_in_other)).select(
        "row"
    )
