"""A persisted index of a lake's files, which can be queried without listing the storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.sources.listing import list_files
from spokelake.tables.keyed_state import run_maintenance_if_due
from spokelake.tables.rebase import rebase
from spokelake.tables.row_changes import prepare_delete
from spokelake.tables.table import Table
from spokelake.tables.transaction import OVERWRITE, Transaction
from spokelake.tables.vacuum import vacuum
from spokelake.workspace import scratch_scope, materialize_and_cleanup

_COLUMNS = "path string, bytes bigint, modified timestamp"


class FileCatalog:
    """A catalog of the files under ``root``, stored in a hidden folder so it never lists itself."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.table = Table.create(
            spark, f"{self.root}/_file_catalog", _COLUMNS, ranged=["path"]
        )

    def files(self, prefix: str = "") -> DataFrame:
        """Return each file's ``path``, ``bytes`` and ``modified`` time as of the last refresh.

        The catalog is range-partitioned by path, so only the range matching ``prefix`` is read.
        """
        return self.table.snapshot().lookup(path=_prefix_range(prefix))

    def refresh(self) -> DataFrame:
        """List the lake, atomically replace the catalog, and return the diff of the two listings.

        Each ``path`` in either listing has a ``change`` (``new``, ``gone``, ``resized`` or
        ``same``), ``old_bytes`` and ``new_bytes``. If a concurrent refresh commits first, this one
        raises a conflict, so that no change is reported twice.
        """
        transaction = Transaction(self.table, OVERWRITE)
        transaction.relies_on = transaction.base.parts
        transaction.excludes = transaction.replaces = lambda part: True
        with scratch_scope(self.spark):
            transaction.add_rows(
                list_files(self.spark, self.root).repartitionByRange("path")
            )
        new_snapshot = transaction.base.of_parts(transaction.parts)
        diff_df = materialize_and_cleanup(
            self.spark,
            lambda: _diff_listings(transaction.base.read(), new_snapshot.read()),
        )
        transaction.commit()
        if transaction.base.version.number > 1:
            vacuum(self.table, keep_versions=2)
        return diff_df

    def refresh_folder(self, folder: str) -> DataFrame:
        """Like :meth:`refresh`, but for one folder under the root. Cost scales with its files only.

        Nothing else is listed, and none of the catalog's data files are rewritten. Concurrent
        refreshes of disjoint folders all commit without conflict.
        """
        segments = folder.strip("/").split("/")
        if not all(segments) or any(map(storage.is_hidden, segments)):
            raise ValueError(f"{folder!r} is no visible folder under the root")
        prefix = "/".join([*segments, ""])
        path_range = _prefix_range(prefix)
        transaction = prepare_delete(self.table, F.lit(True), path=path_range)
        with scratch_scope(self.spark):
            listing_df = list_files(self.spark, f"{self.root}/{prefix}")
            prefixed_df = listing_df.withColumn("path", F.concat(F.lit(prefix), "path"))
            transaction.add_rows(prefixed_df.repartitionByRange("path"))
        old_snapshot = transaction.base
        new_snapshot = transaction.base.of_parts(transaction.parts)
        diff_df = materialize_and_cleanup(
            self.spark,
            lambda: _diff_listings(
                old_snapshot.lookup(path=path_range), new_snapshot.read()
            ),
        )
        transaction.commit(rebase)
        run_maintenance_if_due(self.table)
        return diff_df


def _prefix_range(prefix: str) -> tuple[str, str]:
    return prefix, f"{prefix}\U0010ffff"


def _diff_listings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    change = F.expr(
        """CASE WHEN old_bytes IS NULL THEN 'new' WHEN new_bytes IS NULL THEN 'gone'
        WHEN old_bytes != new_bytes THEN 'resized' ELSE 'same' END AS change"""
    )
    joined_df = old_df.selectExpr("path", "bytes AS old_bytes").join(
        new_df.selectExpr("path", "bytes AS new_bytes"), "path", "full"
    )
    return joined_df.select("path", change, "old_bytes", "new_bytes")
