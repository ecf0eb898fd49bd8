"""Row-level deletes, updates and merges, and the change data feed that exposes them.

Existing data files are never rewritten (merge-on-read). A delete sets a bit in the file's deletion
vector, and an update is a delete plus an insert. Each change costs one scan of the candidate files,
plus work proportional to the number of affected rows. Only valid records can be modified.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake.functions.columns import column
from spokelake.operators.frames import empty_dataframe, union_all
from spokelake.operators.lookup import LookupTable
from spokelake.sinks.fan_out import key_of
from spokelake.tables.log import AFTER, BEFORE, CHANGES, Part
from spokelake.tables.restore import find_rows_only_in
from spokelake.tables.table import Snapshot, Table, file_partition_column
from spokelake.tables.transaction import ALTER, CHANGE, RESTORE, REWRITES, Transaction
from spokelake.workspace import run_concurrently

_ROW_POSITION_COLUMNS = ("_file", "_place")


def prepare_delete(
    table: Table, condition: Column, **ranges: tuple[Any, Any]
) -> Transaction:
    """Prepare a delete of the rows matching ``condition``. Concurrently appended rows are kept.

    Optional ``ranges`` narrow the condition as in :meth:`Snapshot.lookup` and enable file skipping.
    """
    transaction = Transaction(table, CHANGE)
    matched_df = _find_matching_rows(
        transaction, transaction.base, ranges, lambda df: df.filter(condition)
    )
    write_deletion_vectors(transaction, matched_df)
    return transaction


def prepare_delete_from_files(
    table: Table, select_files: Callable[[Snapshot], DataFrame], condition: Column
) -> Transaction:
    """Like :func:`prepare_delete`, but ``select_files`` must return all candidate files."""
    transaction = Transaction(table, CHANGE)
    base = transaction.base
    transaction.relies_on, transaction.chooses = base.parts, lambda df: df.filter(
        condition
    )
    write_deletion_vectors(
        transaction,
        transaction.log_removed(
            select_rows_to_delete(transaction, base.scan(select_files(base)))
        ),
    )
    return transaction


def prepare_update(
    table: Table,
    condition: Column,
    values: Mapping[str, Column],
    **ranges: tuple[Any, Any],
) -> Transaction:
    """Prepare an update of rows matched as in :func:`prepare_delete`, skipping unchanged rows."""
    transaction = Transaction(table, CHANGE)
    schema = transaction.table.schema
    assignments = {
        name: value.cast(schema[name].dataType) for name, value in values.items()
    }
    is_unchanged = F.struct(*assignments).eqNullSafe(
        F.struct(*(x.alias(name) for name, x in assignments.items()))
    )
    needs_update = condition & ~is_unchanged
    transaction.entries = (BEFORE, AFTER)
    matched_df = _find_matching_rows(
        transaction, transaction.base, ranges, lambda df: df.filter(needs_update)
    )
    return _stage_row_changes(
        transaction, matched_df, matched_df.withColumns(assignments)
    )


def prepare_replace(
    table: Table,
    keys: LookupTable,
    build_replacement: Callable[[DataFrame], DataFrame],
    partitions: Collection[Any] | None = None,
) -> Transaction:
    """Prepare a replacement of the rows that match ``keys`` on all key columns.

    ``build_replacement`` maps the matched rows to the rows to insert. Concurrently added rows might
    contain one of the keys, so they cause a conflict. If the keys are confined to ``partitions``,
    only those are scanned and checked for conflicts. Files are also skipped by min/max statistics.
    """
    transaction = Transaction(table, CHANGE)
    snapshot = (
        transaction.base if partitions is None else transaction.base.only(partitions)
    )
    partition_keys = set(map(key_of, partitions or ()))
    transaction.excludes = (
        lambda part: partitions is None or part.partition in partition_keys
    )
    key_columns = keys.rows.columns
    ranges = _get_key_ranges(keys.rows, transaction.table)
    matched_df = _find_matching_rows(
        transaction,
        snapshot,
        ranges,
        lambda df: keys.join(df, key_columns, "left_semi"),
    )
    return _stage_row_changes(
        transaction,
        matched_df,
        build_replacement(matched_df.drop(*_ROW_POSITION_COLUMNS)),
    )


def prepare_merge(
    table: Table,
    updates: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> Transaction:
    """Prepare an upsert that applies ``combine`` to the union of matched rows and ``updates``.

    ``updates`` must have the table's columns and few rows per key. Only its keys are rewritten.
    """
    updates_lookup = LookupTable.of(updates)
    keys = updates_lookup.derive(lambda df: df.select(*key))
    return prepare_replace(
        table,
        keys,
        lambda matched_df: combine(matched_df.unionByName(updates_lookup.rows)),
    )


def _get_key_ranges(keys_df: DataFrame, table: Table) -> dict[str, tuple[Column, ...]]:
    """Return the min and max of each key column that has file statistics.

    Bounds are collected as strings to avoid time zone conversion of timestamps.
    """
    stats_columns = [name for name in keys_df.columns if name in table.ranged]
    min_max_exprs = [
        F.array(F.min(name), F.max(name)).cast("array<string>")
        for name in stats_columns
    ]
    return {
        name: tuple(
            F.lit(bound).cast(keys_df.schema[name].dataType) for bound in bounds
        )
        for name, bounds in zip(
            stats_columns, keys_df.agg(*min_max_exprs).first() if stats_columns else ()
        )
    }


def _find_matching_rows(
    transaction: Transaction,
    snapshot: Snapshot,
    ranges: Mapping[str, tuple],
    row_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Log the matching rows as removed and return them with their ``_file`` and ``_place``."""

    def filter_within_ranges(df: DataFrame) -> DataFrame:
        for name, bounds in ranges.items():
            df = df.filter(column(name).between(*bounds))
        return row_filter(df)

    transaction.relies_on, transaction.chooses = snapshot.parts, filter_within_ranges
    scan_df = snapshot.scan(snapshot.files_overlapping(**ranges))
    return transaction.log_removed(select_rows_to_delete(transaction, scan_df))


def select_rows_to_delete(transaction: Transaction, scan_df: DataFrame) -> DataFrame:
    """Return the scanned rows that the transaction deletes, with their ``_file`` and ``_place``."""
    return transaction.chooses(
        scan_df.selectExpr("row.*", "file AS _file", "place AS _place")
    )


def write_deletion_vectors(transaction: Transaction, matched_df: DataFrame) -> None:
    """Set the bit for each row index (``_place``) in the deletion vector of its ``_file``."""
    rows_by_word = matched_df.groupBy(
        F.col("_file").alias("file"), F.shiftright("_place", 6).alias("word")
    )
    bitmaps_df = rows_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(_place & 63))) AS bits")
    )
    transaction.add_deletions(bitmaps_df.select("*", file_partition_column()))


def _stage_row_changes(
    transaction: Transaction, removed_df: DataFrame, added_df: DataFrame
) -> Transaction:
    run_concurrently(
        transaction.table.spark,
        lambda: write_deletion_vectors(transaction, removed_df),
        lambda: transaction.add_rows(added_df),
    )
    return transaction


def read_change_feed(
    table: Table, since: int, until: int | None = None, columns_of: int | None = None
) -> DataFrame:
    """Return each ``row`` changed after version ``since``, with its ``version`` and ``entry`` type.

    An update emits a ``before`` and an ``after`` entry. All other changes, including loads, appends
    and restores, emit ``inserted`` or ``deleted``. Compactions and schema changes emit nothing.
    Replaying the entries on version ``since`` yields version ``until`` (default: latest). All rows
    use the schema of ``until``, or that of version ``columns_of`` if it is later.
    """
    until = table.log.latest().number if until is None else until
    table, version_numbers = table.snapshot(max(until, columns_of or 0)).table, range(
        since, until + 1
    )
    feed_schema = (
        StructType()
        .add("version", "long")
        .add("entry", "string")
        .add("row", table.schema)
    )
    change_dfs = [empty_dataframe(table.spark, feed_schema)]
    for before, after in pairwise(
        replace(table.snapshot(n), table=table) for n in version_numbers
    ):
        if (version := after.version).operation not in (*REWRITES, ALTER):
            removed_and_added = _read_removed_rows(before, after), _read_added_rows(
                before, after
            )
            change_dfs += [
                df.select(F.lit(version.number), F.lit(change_type), "row").toDF(
                    *feed_schema.names
                )
                for change_type, df in zip(version.entries, removed_and_added)
            ]
    return union_all(change_dfs)


def _read_removed_rows(before: Snapshot, after: Snapshot) -> DataFrame:
    table, version = after.table, after.version
    if version.operation == RESTORE:
        return find_rows_only_in(before, after)
    if version.operation != CHANGE:
        return _scan_parts(before, before.parts - after.parts)
    reader = table.spark.read.schema(table.stored_schema)
    return reader.parquet(table.in_writes(version.write, CHANGES)).select(
        table.stored_row()
    )


def _read_added_rows(before: Snapshot, after: Snapshot) -> DataFrame:
    if after.version.operation == RESTORE:
        return find_rows_only_in(after, before)
    return _scan_parts(after, after.parts - before.parts)


def _scan_parts(snapshot: Snapshot, parts: Collection[Part]) -> DataFrame:
    pruned_snapshot = snapshot.of_parts(parts)
    return pruned_snapshot.scan(pruned_snapshot.files())
