"""Compaction and clustering: rewrite a table's files without changing its rows.

A rewrite replaces exactly the files it read, so concurrent appends are unaffected. If rows in its
partitions are concurrently deleted or replaced, the rewrite conflicts instead of resurrecting
them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokelake.functions.columns import sum_or_zero
from spokelake.operators.curves import cluster_by_hilbert_curve
from spokelake.tables.log import DATA, DELETIONS
from spokelake.tables.table import Snapshot, Table
from spokelake.tables.transaction import CLUSTERING, COMPACTION, Transaction

TARGET_FILE_BYTES = 128 * 2**20
# One task fetches and sorts each file's rows, and compressed size is a poor proxy for how many fit.
MAX_ROWS_PER_FILE = 2_000_000
# Files with a higher fraction of deleted rows are rewritten to purge them.
MAX_DELETED_RATIO = 0.2


def prepare_compaction(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, everything: bool = False
) -> Transaction:
    """Prepare a compaction of small or heavily deleted files, or of all files if ``everything``."""
    select_files = (
        Snapshot.files if everything else lambda base: _untidy_files(base, target_bytes)
    )
    return _prepare(
        Transaction(table, COMPACTION),
        select_files,
        _partition_in_file_order,
        target_bytes,
    )


def prepare_clustering(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, everything: bool = True
) -> Transaction:
    """Prepare a clustering on the table's two stats columns to narrow each file's min/max ranges.

    Each clustering writes one run per partition. Unless ``everything`` is set, only unclustered
    files are rewritten, along with the runs that the merge would at least double (Bentley and
    Saxe, 1980). After n loads, a row has therefore been rewritten about log n times instead of n.
    """

    def cluster_rows(
        current_table: Table, _: DataFrame, placed: DataFrame, files: int
    ) -> DataFrame:
        return cluster_by_hilbert_curve(
            placed.select("row.*"),
            *current_table.ranged,
            files,
            current_table.partition,
        )

    select_files = (
        Snapshot.files_overlapping
        if everything
        else _select_unclustered_files_and_small_runs
    )
    return _prepare(
        Transaction(table, CLUSTERING), select_files, cluster_rows, target_bytes
    )


def _partition_in_file_order(
    _: Table, chosen: DataFrame, placed: DataFrame, files: int
) -> DataFrame:
    """Repartition the selected files into contiguous ranges with equal physical row counts.

    Row offsets come from the manifest, so no sampling is needed and no task is oversized. Only file
    metadata is collected to the driver, and a scan needs the file names there anyway.
    """
    sorted_files = sorted(chosen.select("zone", "partition", "file", "rows").collect())
    *starts, total_rows = accumulate((file.rows for file in sorted_files), initial=0)
    offsets = pa.table({"file": [file.file for file in sorted_files], "start": starts})
    with_offsets = placed.join(
        F.broadcast(placed.sparkSession.createDataFrame(offsets)), "file"
    )
    partition_id = F.expr(
        f"int((start + place) div {math.ceil(total_rows / files)}) AS stretch"
    )
    return (
        with_offsets.select("row", partition_id)
        .repartitionById(files, "stretch")
        .select("row.*")
    )


def _select_unclustered_files_and_small_runs(base: Snapshot) -> DataFrame:
    write_id = F.substring_index("file", "/", 1)
    run_id = F.when(write_id.startswith(CLUSTERING), write_id).otherwise("")
    files = base.files_overlapping().withColumn("run", run_id)
    runs = files.groupBy("partition", "run").agg(F.sum("rows").alias("rows"))
    partition_window = Window.partitionBy("partition")
    merge_order = partition_window.orderBy(F.col("run") != "", "rows", "run")
    preceding_rows = F.sum("rows").over(
        merge_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn(
        "is_due", (F.col("run") == "") | (F.col("rows") <= preceding_rows)
    )
    # A run only doubles in size if all smaller runs are merged with it.
    forward_window = merge_order.rowsBetween(0, Window.unboundedFollowing)
    selected_runs = flagged.withColumn(
        "is_taken", F.bool_or("is_due").over(forward_window)
    ).filter("is_taken")
    return files.join(selected_runs, ["partition", "run"], "left_semi")


def _untidy_files(base: Snapshot, target_bytes: int) -> DataFrame:
    deleted_counts = (
        base.deletions().groupBy("file").agg(F.sum(F.bit_count("bits")).alias("lost"))
    )
    is_small = (F.col("bytes") < target_bytes // 4) & (
        F.col("rows") < MAX_ROWS_PER_FILE // 4
    )
    small_file_counts = (
        base.files().filter(is_small).groupBy("zone", "partition").count()
    )
    files = (
        base.files()
        .join(deleted_counts, "file", "left")
        .join(small_file_counts, ["zone", "partition"], "left")
    )
    needs_purge = F.col("lost") > MAX_DELETED_RATIO * F.col("rows")
    return files.filter(needs_purge | (is_small & (F.col("count") > 1)))


def _prepare(
    transaction: Transaction,
    select_files: Callable[[Snapshot], DataFrame],
    repartition_fn: Callable[[Table, DataFrame, DataFrame, int], DataFrame],
    target_bytes: int,
) -> Transaction:
    table, base = transaction.table, transaction.base
    selected_files = transaction.materialize(select_files(base))
    agg_exprs = F.collect_set("partition"), sum_or_zero("bytes"), sum_or_zero("rows")
    partitions, total_bytes, total_rows = selected_files.agg(*agg_exprs).first()
    if not partitions:
        return transaction
    # The new manifest and deletion vectors also carry over the untouched files in these partitions.
    affected = base.of_parts(
        part for part in base.parts if part.partition in partitions
    )
    transaction.relies_on, transaction.replaces = (
        affected.parts,
        affected.parts.__contains__,
    )
    input_rows = affected.scan(selected_files)
    untouched_files = affected.files().join(
        selected_files.select("file"), "file", "left_anti"
    )
    num_files = math.ceil(
        max(total_bytes / target_bytes, total_rows / MAX_ROWS_PER_FILE)
    )
    transaction.add_rows(
        repartition_fn(base.table, selected_files, input_rows, num_files),
        beside=untouched_files,
    )
    if any(part.kind == DELETIONS for part in affected.parts):
        transaction.add_deletions(
            affected.deletions().join(untouched_files, "file", "left_semi")
        )

    reader = table.spark.read.schema(base.table.stored_schema).option(
        "recursiveFileLookup", True
    )
    if (
        reader.parquet(table.in_writes(transaction.write, DATA)).count()
        != input_rows.count()
    ):
        transaction.abort()
        raise RuntimeError(
            "the rewritten files have lost or gained rows; nothing was committed"
        )
    return transaction
