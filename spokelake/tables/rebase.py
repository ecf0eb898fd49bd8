"""Row-level conflict resolution, so a writer that loses a commit race need not redo its work.

By default, a commit fails if rows were deleted from any partition it read. On a busy table, two
updates could then never overlap, and a steady stream of them would starve any long compaction.

- A row-level change is validated against the change feed (Neumann, Muehlbauer and Kemper, 2015).
  If it matches none of the inserted or deleted rows, a retry would give the same result, so it
  commits. Rows moved by a concurrent rewrite are located again by scanning only the new files.
- A rewrite applies concurrent deletes to its own output files as deletion vectors.

Neither case writes any row a second time.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from spokelake.operators.lookup import LookupTable
from spokelake.operators.split import CANONICAL, record_zone
from spokelake.tables.log import DELETIONS
from spokelake.tables.row_changes import (
    read_change_feed,
    select_rows_to_delete,
    write_deletion_vectors,
)
from spokelake.tables.table import ExpiredVersionError, Snapshot
from spokelake.tables.transaction import REWRITES, ConflictError, Transaction
from spokelake.workspace import materialize_with_metrics, scratch_scope


def rebase(transaction: Transaction, newer: Snapshot) -> None:
    """Rebase a transaction onto a newer snapshot. Pass this to a commit as its conflict resolver.

    Predicates must be deterministic and evaluate one row at a time. Operations other than row-level
    changes and rewrites depend on whole partitions, so they still raise ``ConflictError``.
    """
    with scratch_scope(transaction.table.spark):
        if transaction.chooses:
            _rebase_change(transaction, newer)
        elif transaction.operation in REWRITES:
            _rebase_rewrite(transaction, newer)
        else:
            raise ConflictError(
                f"rows that {transaction.write} had read have changed since"
            )


def _rebase_change(change: Transaction, newer: Snapshot) -> None:
    try:
        change_feed = read_change_feed(
            change.table, change.base.version.number, newer.version.number
        )
    except ExpiredVersionError as error:
        raise ConflictError(
            f"the changes that {change.write} has missed have expired"
        ) from error
    changed_rows = change_feed.select("row.*")
    if not change.chooses(
        changed_rows.filter(record_zone(changed_rows) == CANONICAL)
    ).isEmpty():
        raise ConflictError(f"rows that {change.write} chooses have come or gone since")

    later_versions = change.table.log.since(change.base.version.number)
    if rewrites := [
        version.write for version in later_versions if version.operation in REWRITES
    ]:
        rewritten_files = newer.files_overlapping().filter(
            F.substring_index("file", "/", 1).isin(rewrites)
        )
        write_deletion_vectors(
            change, select_rows_to_delete(change, newer.scan(rewritten_files))
        )
    change.relies_on = newer.parts


def _rebase_rewrite(rewrite: Transaction, newer: Snapshot) -> None:
    if rewrite.relies_on - newer.parts:
        raise ConflictError(f"files that {rewrite.write} has read were replaced since")
    read_partitions = {part.partition for part in rewrite.relies_on}
    added_parts = newer.parts - rewrite.base.parts
    new_deletions = {
        part
        for part in added_parts
        if part.kind == DELETIONS and part.partition in read_partitions
    }
    affected_partitions = {part.partition for part in new_deletions}
    staged = newer.of_parts(
        part for part in rewrite.parts if part.partition in affected_partitions
    )
    # Deletion vectors for files that the rewrite didn't touch remain valid.
    bitmaps = (
        newer.of_parts(new_deletions)
        .deletions()
        .join(staged.files(), "file", "left_anti")
    )
    row_hash = F.xxhash64(F.to_json("row")).alias("digest")
    deleted = LookupTable.of(
        newer.scan_marked(bitmaps).groupBy(row_hash).count(), total=F.sum("count")
    )
    if deleted.metrics["total"]:
        written = staged.scan(
            staged.files_overlapping().filter(F.col("file").startswith(rewrite.write))
        )
        positions = written.select(row_hash, "file", "place").toDF(
            "digest", "_file", "_place"
        )
        candidates = deleted.join(positions, "digest", "left_semi")
        matches, match_metrics = materialize_with_metrics(
            candidates, total=F.count("*")
        )
        # Every deleted row is among the matches, so equal counts rule out false positives: neither
        # a duplicate that the delete didn't see nor a hash collision.
        if match_metrics["total"] != deleted.metrics["total"]:
            raise ConflictError(
                f"{rewrite.write} can't tell the deleted rows from their copies"
            )
        write_deletion_vectors(rewrite, matches)
    rewrite.relies_on |= new_deletions
