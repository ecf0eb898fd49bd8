"""Compact the small files that repeated appends leave in a plain partitioned Parquet dataset.

Compaction works on files, never on whole partitions, so batches can be appended concurrently:

1. List and bin-pack the small files, then merge each bin into a staging folder with one task.
2. Verify row counts and checksums per partition. On a mismatch, the table is left unchanged.
3. Write a journal that lists the merged files and the source files they replace.
4. Move the merged files into place and remove the source files.

If a run is interrupted, the next one replays the journal by file name. Only one compaction may run
at a time, and during step 4 a reader can see duplicate rows in a partition. The tables in
``spokelake.tables`` have neither limitation.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.functions.columns import column
from spokelake.sinks.partitioned import PartitionedTable
from spokelake.sources.listing import list_files
from spokelake.workspace import MAX_CONCURRENT_ACTIONS, map_concurrently, scratch_scope


class CompactionError(RuntimeError):
    """Raised when the merged files don't contain exactly the same rows as their source files."""


class _CompactionBin(NamedTuple):
    """Input ``files`` from one partition ``folder``, to be rewritten as ``pieces`` output files."""

    folder: str
    files: list[str]
    pieces: int


class _FileSwap(NamedTuple):
    """A partition ``folder``, the ``merged`` files to add, and the ``spent`` files to remove."""

    folder: str
    merged: list[str]
    spent: list[str]


def get_partition_sizes(table: PartitionedTable) -> DataFrame:
    """Return ``files``, ``bytes`` and ``largest_bytes`` per partition, from the file listing only."""
    files_df = list_files(table.spark, table.path)
    by_partition = files_df.groupBy(
        table.partition_of_folder(F.get("folders", 0)).alias(table.partition)
    )
    return by_partition.agg(
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest_bytes"),
    )


@dataclass(frozen=True)
class Compaction:
    """Rewrites the files of ``table`` to about ``target_bytes`` each.

    ``journal`` is a working folder on the same storage. Replaced files are deleted if they are in a
    folder that this application created; all others are backed up to ``<journal>/replaced``.
    """

    table: PartitionedTable
    journal: str
    target_bytes: int = 128 * 2**20
    files_per_pass: int = 100_000
    """Maximum number of file names held on the driver. Passes repeat until no candidates remain."""

    def run(self) -> list[str | None]:
        """Compact the partitions that need it, and return them. Others are left unchanged."""
        return list(
            dict.fromkeys(partition for partition, is_done in self.steps() if is_done)
        )

    def steps(self) -> Iterator[tuple[str | None, bool]]:
        """Compact stepwise, yielding ``(partition, is_done)`` before, during and after each swap."""
        for name in storage.list_subfolders(self.table.spark, f"{self.journal}/passes"):
            yield from self._finish(f"{self.journal}/passes/{name}")
        max_bytes = 2 * self.target_bytes
        while paths := self._untidy_files(max_bytes):
            pass_dir = f"{self.journal}/passes/{storage.generate_unique_name('pass')}"
            self._prepare(paths, pass_dir)
            yield from self._finish(pass_dir)
            # Merged files may still be small enough to need another pass. Files that are still
            # oversized can't be split further, so stop selecting them.
            if len(paths) < self.files_per_pass:
                max_bytes = math.inf

    def _untidy_files(self, max_bytes: float) -> list[str]:
        """List oversized files, and small files in partitions with more than one small file."""
        with scratch_scope(self.table.spark):
            files_df = list_files(self.table.spark, self.table.path).filter(
                "size(folders) = 1"
            )
            small_files_df = files_df.filter(
                F.col("bytes").between(1, self.target_bytes // 4 - 1)
            )
            fragmented_df = (
                small_files_df.groupBy("folders").count().filter("count > 1")
            )
            candidates_df = small_files_df.join(
                fragmented_df, "folders", "left_semi"
            ).select("path")
            candidates_df = candidates_df.union(
                files_df.filter(F.col("bytes") > max_bytes).select("path")
            )
            return [
                row.path
                for row in candidates_df.orderBy("path").take(
                    max(2, self.files_per_pass)
                )
            ]

    def _prepare(self, paths: list[str], pass_dir: str) -> None:
        """Merge and validate the files, and write the journal."""
        spark = self.table.spark
        source_files = _compute_file_checksums(
            self._read(*(f"{self.table.path}/{path}" for path in paths))
        )
        bins = self._pack(source_files)

        def write_bin(bin_index: int) -> None:
            self._merge(bins[bin_index]).write.parquet(
                f"{pass_dir}/merged/_bin={bin_index}"
            )

        max_workers = max(MAX_CONCURRENT_ACTIONS, spark.sparkContext.defaultParallelism)
        map_concurrently(spark, write_bin, range(len(bins)), max_workers)
        merged_files = (
            _compute_file_checksums(self._read(f"{pass_dir}/merged")) if bins else []
        )

        def get_target_folder(file: Row) -> str:
            return bins[int(_partition_folder(file).removeprefix("_bin="))].folder

        if _sum_by_folder(merged_files, get_target_folder) != _sum_by_folder(
            source_files, _partition_folder
        ):
            storage.delete_owned_path(spark, pass_dir)
            raise CompactionError(
                "merged files differ from their sources; nothing was replaced"
            )
        swaps = {}
        for folder, name in (path.split("/") for path in paths):
            swaps.setdefault(folder, _FileSwap(folder, [], [])).spent.append(name)
        for file in merged_files:
            swaps[get_target_folder(file)].merged.append(_relative_path(file))
        storage.write_text_atomically(
            spark, f"{pass_dir}/swaps.json", json.dumps([*swaps.values()])
        )

    def _pack(self, source_files: list[Row]) -> list[_CompactionBin]:
        """Pack files into bins of up to ``target_bytes``. A larger file gets its own bin."""
        bins = []
        for folder, files in groupby(
            sorted(source_files, key=_partition_folder), _partition_folder
        ):
            remaining_bytes = 0
            for file in sorted(files, key=lambda file: -file.bytes):
                if file.bytes > remaining_bytes:
                    bins.append(
                        _CompactionBin(
                            folder, [], math.ceil(file.bytes / self.target_bytes)
                        )
                    )
                    remaining_bytes = self.target_bytes
                remaining_bytes -= file.bytes
                bins[-1].files.append(f"{self.table.path}/{_relative_path(file)}")
        return bins

    def _merge(self, file_bin: _CompactionBin) -> DataFrame:
        """Read a bin's rows, with one Spark partition per output file.

        Decoded rows are many times larger than their Parquet files, so small files are coalesced
        with no shuffle or sort. Only a file that is being split is repartitioned.
        """
        df = self._read(*file_bin.files)
        return (
            df.coalesce(1) if file_bin.pieces == 1 else df.repartition(file_bin.pieces)
        )

    def _finish(self, pass_dir: str) -> Iterator[tuple[str | None, bool]]:
        """Apply the remaining swaps in a pass's journal, if one was written."""
        spark = self.table.spark
        journal_path = f"{pass_dir}/swaps.json"
        swaps_json = (
            storage.read_text(spark, journal_path)
            if storage.exists(spark, journal_path)
            else "[]"
        )
        for swap in map(_FileSwap._make, json.loads(swaps_json)):
            folder = f"{self.table.path}/{swap.folder}"
            partition = self.table.value_of(swap.folder)
            yield partition, False
            for path in swap.merged:
                # If a merged file is missing, the move fails before its source files are removed.
                if not storage.exists(
                    spark, target := f"{folder}/{_published_file_name(path)}"
                ):
                    storage.move(spark, f"{pass_dir}/merged/{path}", target)
            yield partition, False
            for name in swap.spent:
                self._retire(f"{folder}/{name}")
            yield partition, True
        self._retire(pass_dir)

    def _retire(self, path: str) -> None:
        if storage.is_owned_path(path):
            storage.delete_owned_path(self.table.spark, path)
        else:
            storage.move_to_backup(self.table.spark, path, f"{self.journal}/replaced")

    def _read(self, *paths: str) -> DataFrame:
        reader = self.table.spark.read.schema(self.table.file_schema())
        return reader.parquet(*paths, recursiveFileLookup=True)


def _compute_file_checksums(df: DataFrame) -> list[Row]:
    """Return each file's ``uri``, ``bytes``, ``rows`` and an order-independent sum of row hashes."""
    columns = [column(name) for name in df.columns]
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent null column.
    row_hash = F.xxhash64(*columns, *(col.isNull() for col in columns))
    file_columns = F.expr("_metadata.file_path AS uri"), F.expr(
        "_metadata.file_size AS bytes"
    )
    checksum = F.sum(row_hash.cast("decimal(38,0)")).alias("hashes")
    return df.groupBy(*file_columns).agg(F.count("*").alias("rows"), checksum).collect()


def _relative_path(file: Row) -> str:
    return unquote("/".join(file.uri.split("/")[-2:]))


def _partition_folder(file: Row) -> str:
    return _relative_path(file).partition("/")[0]


def _sum_by_folder(files: list[Row], get_folder: Callable[[Row], str]) -> Counter:
    totals = Counter()
    for file in files:
        totals[get_folder(file), "rows"] += file.rows
        totals[get_folder(file), "hashes"] += int(file.hashes)
    return totals


def _published_file_name(merged_path: str) -> str:
    """Return the file name with its bin index added, to avoid collisions between bins."""
    folder, _, name = merged_path.partition("/")
    return name.replace("part-", f"part-{folder.removeprefix('_bin=')}-", 1)
