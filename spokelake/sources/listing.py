"""List the files of a data lake of any size without holding the full listing in any one process.

The traversal frontier (the folders still to be listed) is a DataFrame distributed across tasks.
Each task does a bounded walk and streams out the files it finds and the subfolders left to list.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.operators.frames import (
    empty_dataframe,
    repartition_across_cores,
    union_all,
)
from spokelake.shipping import Batches, map_batches
from spokelake.storage import FileEntry
from spokelake.workspace import materialize, new_scratch_folder

TASK_SCHEMES_SETTING = "spark.spokelake.listInTasks"
FOLDERS_PER_WALK = 32
# A walk stops opening new folders once it has found this many files.
FILES_PER_VISIT = 5_000
ENTRIES_PER_BATCH = 50_000

_ENTRY_COLUMNS = "path string, bytes bigint, modified bigint"
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "bytes": pa.int64(), "modified": pa.int64()}
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the relative ``path``, ``folders``, ``bytes`` and ``modified`` time of every file.

    File contents are not read. Empty files are included; files and folders whose names start with
    an underscore or a dot are skipped. A missing root yields no rows.

    Python workers have no Hadoop client, so executors only list the schemes in
    ``TASK_SCHEMES_SETTING``: mounted storage by default, and optionally any storage that pyarrow
    can access with the executors' credentials. Other schemes are listed on the driver in bounded
    batches.
    """
    root = storage.qualify_path(spark, root).rstrip("/")
    schemes = spark.conf.get(TASK_SCHEMES_SETTING, "file").split(",")
    list_level = (
        _list_on_executors if root.partition(":")[0] in schemes else _list_on_driver
    )
    levels = [
        list_level(spark.range(1, numPartitions=1).selectExpr("'' AS path"), root)
    ]
    while not (frontier := levels[-1].filter("bytes IS NULL").select("path")).isEmpty():
        levels.append(list_level(repartition_across_cores(frontier, "path"), root))
    path_parts = F.split("path", "/")
    files = union_all(levels).filter("bytes IS NOT NULL")
    return files.select(
        "path",
        F.slice(path_parts, 1, F.size(path_parts) - 1).alias("folders"),
        "bytes",
        F.timestamp_millis("modified").alias("modified"),
    )


def _list_on_executors(frontier: DataFrame, root: str) -> DataFrame:
    list_folder = mounted_entries if root.startswith("file:") else remote_entries

    def list_partition(batches: Batches) -> Batches:
        folders = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(_walk(list_folder, root, folders))

    return materialize(map_batches(frontier, list_partition, _ENTRY_COLUMNS))


def _list_on_driver(frontier: DataFrame, root: str) -> DataFrame:
    spark = frontier.sparkSession
    scratch_path = new_scratch_folder(spark)
    folders = (row.path for row in frontier.toLocalIterator())
    empty_dataframe(spark, _ENTRY_COLUMNS).write.parquet(scratch_path)
    for batch in _to_record_batches(
        _walk(lambda path: storage.entries(spark, path), root, folders)
    ):
        spark.createDataFrame(pa.table(batch), _ENTRY_COLUMNS).write.parquet(
            scratch_path, "append"
        )
    return spark.read.schema(_ENTRY_COLUMNS).parquet(scratch_path)


def _walk(
    list_folder: Callable[[str], Iterator[FileEntry]], root: str, folders: Iterable[str]
) -> Iterator[FileEntry]:
    """Yield the files found by a bounded walk of each folder, and the subfolders left unvisited."""
    for start_folder in folders:
        pending = [start_folder]
        folder_budget = FOLDERS_PER_WALK
        file_count = 0
        while pending and file_count < FILES_PER_VISIT:
            folder = pending.pop()
            for entry in list_folder(f"{root}/{folder}"):
                if storage.is_hidden(entry.name):
                    continue
                if entry.bytes is not None:
                    yield entry._replace(name=folder + entry.name)
                    file_count += 1
                elif folder_budget:
                    pending.append(f"{folder}{entry.name}/")
                    folder_budget -= 1
                else:
                    yield FileEntry(f"{folder}{entry.name}/")
        yield from map(FileEntry, pending)


def _to_record_batches(entries: Iterator[FileEntry]) -> Batches:
    while batch := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_ENTRY_SCHEMA)


def mounted_entries(folder: str) -> Iterator[FileEntry]:
    """Stream the entries of a mounted folder, skipping any that are deleted during the listing."""
    with suppress(FileNotFoundError), os.scandir(
        folder.removeprefix("file:")
    ) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                status = entry.stat()
                metadata = (
                    ()
                    if entry.is_dir()
                    else (status.st_size, status.st_mtime_ns // 10**6)
                )
                yield FileEntry(entry.name, *metadata)


def remote_entries(folder: str) -> Iterator[FileEntry]:
    """Yield a folder's entries using pyarrow, which loads the folder's whole listing at once."""
    uri = quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    file_system, path = fs.FileSystem.from_uri(uri)
    for entry in file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        metadata = (entry.size, entry.mtime_ns // 10**6) if entry.is_file else ()
        yield FileEntry(entry.base_name, *metadata)
