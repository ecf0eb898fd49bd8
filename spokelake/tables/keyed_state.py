"""Keyed state tables updated by frequent small upserts that write only the affected keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from spokelake.tables.rewrite import prepare_compaction
from spokelake.tables.row_changes import prepare_merge
from spokelake.tables.table import Table
from spokelake.tables.transaction import commit_once, commit_retrying
from spokelake.tables.vacuum import vacuum
from spokelake.workspace import scratch_scope

MOST_PARTS = 32
KEPT_VERSIONS = 16


def upsert_aggregates(
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Aggregate ``df`` with ``aggregate_fn``, then re-aggregate it with each key's stored rows.

    If given, ``batch_id`` is committed with the rows, so a retried micro-batch is applied only once.
    """
    prepare = partial(prepare_merge, table, aggregate_fn(df), key, aggregate_fn)
    with scratch_scope(table.spark):
        if batch_id is None:
            commit_retrying(prepare)
        else:
            commit_once(table, "batch", batch_id, prepare)
    run_maintenance_if_due(table)


def run_maintenance_if_due(table: Table) -> None:
    """Compact and vacuum a frequently updated, unpartitioned table once it has too many parts."""
    if len(table.log.latest().parts) > MOST_PARTS:
        commit_retrying(partial(prepare_compaction, table))
        vacuum(table, KEPT_VERSIONS)
