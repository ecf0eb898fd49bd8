"""Secondary indexes for file skipping on columns that the table isn't sorted by.

Min/max stats only help for columns that determine the file layout. For other columns, an index maps
values to files. The index is itself a transactional table sorted by value, so lookups read little.

Data files are immutable, so entries stay valid and writers don't need to know about the index.
Unindexed files are always scanned, so a stale index is slower but still returns correct results.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake.functions.columns import column
from spokelake.operators.frames import union_all
from spokelake.sinks.fan_out import key_of
from spokelake.tables.row_changes import prepare_delete_from_files
from spokelake.tables.table import Snapshot, Table
from spokelake.tables.transaction import OVERWRITE, Transaction, commit_retrying
from spokelake.tables.vacuum import vacuum

# Each refresh adds one sorted run of entries, and a lookup reads one file per run.
MAX_INDEX_RUNS = 8
KEPT_VERSIONS = 4

_ENTRIES, _COVERED = "entries", "covered"


class ValueIndex:
    """A secondary index on column ``name`` over a table's valid rows. Nulls are not indexed.

    The index survives a column rename. Widening the column's type starts a new, empty index.
    """

    def __init__(self, source: Table, name: str) -> None:
        self.source = source.snapshot().table
        self._stored, data_type = (
            self.source.stored[name],
            self.source.schema[name].dataType,
        )
        path = f"{source.path}/indexes/{key_of(f'{self._stored}-{data_type.simpleString()}')}"
        schema = (
            StructType()
            .add("part", "string")
            .add("value", data_type)
            .add("holder", "string")
        )
        self.table = Table.create(source.spark, path, schema, "part", ranged=["value"])

    def refresh(self) -> None:
        """Index new files incrementally, reading only the indexed column of those files.

        Compacts live entries into one run if there are too many runs or most indexed files are gone.
        """
        if commit_retrying(self._prepare_refresh):
            vacuum(self.table, KEPT_VERSIONS)

    def entries(self) -> DataFrame:
        """Return the (``value``, ``file``) pairs for the indexed files still in the table."""
        all_entries = (
            self.table.snapshot()
            .only([_ENTRIES])
            .read()
            .selectExpr("value", "holder AS file")
        )
        return all_entries.join(self.source.snapshot().files(), "file", "left_semi")

    def files_holding(self, values: Collection[Any], snapshot: Snapshot) -> DataFrame:
        """Return the files of any given snapshot that may contain one of a small set of values."""
        index = self.table.snapshot()
        lookup_values = F.array(*map(F.lit, values))
        entries = index.only([_ENTRIES])
        in_range = F.exists(
            lookup_values, lambda x: x.between(F.col("low.value"), F.col("high.value"))
        )
        candidates = entries.scan(entries.files().filter(in_range)).select("row.*")
        matching_files = candidates.filter(F.col("value").isin([*values])).selectExpr(
            "holder AS file"
        )
        pruned_files = _read_indexed_files(index).join(
            matching_files, "file", "left_anti"
        )
        return snapshot.files_overlapping().join(pruned_files, "file", "left_anti")

    def lookup(self, values: Collection[Any], version: int | None = None) -> DataFrame:
        """Return valid rows matching a small set of values, as of ``version`` (default: latest)."""
        snapshot = self.source.snapshot(version)
        rows = snapshot.scan(self.files_holding(values, snapshot)).select("row.*")
        return rows.filter(column(self._name_in(snapshot)).isin([*values]))

    def prepare_delete(self, values: Collection[Any]) -> Transaction:
        """Prepare a delete of the rows that :meth:`lookup` returns, scanning only the same files."""
        predicate = column(self._name_in(self.source.snapshot())).isin([*values])
        return prepare_delete_from_files(
            self.source, lambda x: self.files_holding(values, x), predicate
        )

    def _name_in(self, snapshot: Snapshot) -> str:
        logical_names = {
            physical: name for name, physical in snapshot.table.stored.items()
        }
        if self._stored not in logical_names:
            raise LookupError(
                f"version {snapshot.version.number} lacks the indexed column"
            )
        return logical_names[self._stored]

    def _prepare_refresh(self) -> Transaction:
        transaction = Transaction(self.table, OVERWRITE)
        source = self.source.snapshot()
        index = transaction.base
        live_files = source.files_overlapping().select("file")
        transaction.relies_on, transaction.excludes = index.parts, lambda part: True
        file_states = transaction.materialize(
            live_files.withColumn("is_live", F.lit(True))
            .join(
                _read_indexed_files(index).withColumn("is_covered", F.lit(True)),
                "file",
                "full",
            )
            .fillna(False)
        )
        count_exprs = (
            "count_if(NOT is_covered)",
            "count_if(NOT is_live)",
            "count_if(is_covered)",
        )
        num_new, num_removed, num_indexed = file_states.selectExpr(*count_exprs).first()
        should_compact = (
            2 * num_removed > num_indexed
            or len(index.only([_COVERED]).parts) >= MAX_INDEX_RUNS
        )
        if not num_new and not should_compact:
            return transaction

        added_files = file_states.filter("NOT is_covered").select("file")
        value = F.col("row")[self._name_in(source)].alias("value")
        file_values = source.scan_stored(added_files).select(value, "file")
        entries = file_values.filter("value IS NOT NULL").distinct()
        if should_compact:
            transaction.replaces = lambda part: True
            existing = (
                index.only([_ENTRIES]).read().selectExpr("value", "holder AS file")
            )
            entries = entries.unionByName(
                existing.join(live_files, "file", "left_semi")
            )
            added_files = live_files
        parts = {_ENTRIES: entries, _COVERED: added_files}
        rows = union_all(
            df.withColumn("part", F.lit(part)) for part, df in parts.items()
        )
        sort_cols = ("part", "value", "holder")
        rows = rows.withColumnRenamed("file", "holder").repartitionByRange(*sort_cols)
        transaction.add_rows(rows.sortWithinPartitions(*sort_cols))
        return transaction


def _read_indexed_files(index: Snapshot) -> DataFrame:
    return index.only([_COVERED]).read().selectExpr("holder AS file")
