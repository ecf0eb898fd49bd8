"""Idempotent running totals: a reprocessed micro-batch is never counted twice."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.sinks.partitioned import PartitionedTable


def merge_batch_aggregates(
    table: PartitionedTable,
    batch: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a micro-batch into a table that has the same columns plus ``batch_id``.

    ``aggregate_fn`` reduces rows to one per key. Every rewritten row is tagged with the batch ID,
    so a retry skips the keys already updated, even if only some partitions were written.
    """

    def merge_with_existing(existing: DataFrame) -> DataFrame:
        already_applied = existing.filter(F.col("batch_id") >= batch_id)
        updates = aggregate_fn(batch).join(already_applied, list(keys), "left_anti")
        merged = aggregate_fn(existing.drop("batch_id").unionByName(updates))
        return merged.withColumn("batch_id", F.lit(batch_id).cast("long"))

    table.merge(batch, merge_with_existing)
