"""Export delivery tables as raw files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.functions.columns import typed_literal
from spokelake.operators.frames import repartition_across_cores
from spokelake.shipping import Batches, map_batches
from spokelake.sources.feeds import Feed, Layout
from spokelake.sources.files import RawFiles
from spokelake.sources.tables import RawTables, filter_by_period
from spokelake.workspace import map_concurrently

_PLAIN_TEXT_OPTIONS = {"compression": "none", "lineSep": "\n"}


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write one file per ``file_id``, with its lines in order.

    Each file has a single writer, so this is the only place where a whole file is shuffled to one
    task. Its lines stream through a sort that spills to disk, and are never all held in memory.
    """
    if _is_mounted(lines.sparkSession, folder):
        _write_mounted_files(_line_texts(lines, F.lit(0)), [folder])
        return
    sorted_df = lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
    writer = (
        sorted_df.select("file_id", "line")
        .write.mode("overwrite")
        .partitionBy("file_id")
    )
    writer.options(
        maxRecordsPerFile=0, partitionOverwriteMode="static", **_PLAIN_TEXT_OPTIONS
    ).text(folder)


def write_document_files(documents: DataFrame, folder: str) -> None:
    """Write one file per ``body``, using all cores as file creation costs far more than a shuffle."""
    if _is_mounted(documents.sparkSession, folder):
        _write_mounted_files(_document_texts(documents, F.lit(0)), [folder])
        return
    # Without a partition column, the first task would write an empty file if it had no documents.
    tagged_df = repartition_across_cores(documents, "doc_id").select(
        F.spark_partition_id().alias("task"), "body"
    )
    writer = tagged_df.write.mode("overwrite").partitionBy("task")
    writer.options(
        maxRecordsPerFile=1, partitionOverwriteMode="static", **_PLAIN_TEXT_OPTIONS
    ).text(folder)


def _is_mounted(spark: SparkSession, folder: str) -> bool:
    return storage.qualify_path(spark, folder).startswith("file:")


def _line_texts(lines: DataFrame, folder_no: Column) -> DataFrame:
    file_key = "folder_no", "file_id"
    tagged_df = lines.select(folder_no.alias("folder_no"), "file_id", "line_no", "line")
    sorted_df = tagged_df.repartition(*file_key).sortWithinPartitions(
        *file_key, "line_no"
    )
    return sorted_df.select(*file_key, "line")


def _document_texts(documents: DataFrame, folder_no: Column) -> DataFrame:
    tagged_df = documents.select(folder_no.alias("folder_no"), "doc_id", "body")
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = tagged_df.repartition(
        max(num_cores, tagged_df.rdd.getNumPartitions()), "doc_id"
    )
    return repartitioned_df.select("folder_no", F.monotonically_increasing_id(), "body")


def _write_mounted_files(text_df: DataFrame, folders: Sequence[str]) -> None:
    """Write files directly from the tasks, backing up existing contents to ``_replaced``.

    The ``folders`` must share a parent. Each row of ``text_df`` holds an index into ``folders``, a
    file number and the next line of that file. All rows of a file must be in the same partition.

    This bypasses Hadoop, which on mounted storage adds a checksum file per file and, without its
    native library, spawns a process to set the permissions of both. Each task attempt writes to its
    own hidden directory and only attempts that Spark accepts are committed, so retries do not
    create duplicates.
    """
    spark = text_df.sparkSession
    folders = [storage.qualify_path(spark, folder) for folder in folders]
    parent_dir = folders[0].rpartition("/")[0]
    staging_dir = f"{parent_dir}/{storage.generate_unique_name('_landing')}"

    def write_batches(batches: Batches) -> Batches:
        attempt_id, attempt_dirs = uuid.uuid4().hex, {}
        for path, text in _join_lines_by_path(batches):
            folder_no, _, file_name = path.partition("/")
            if folder_no not in attempt_dirs:
                attempt_dirs[folder_no] = (
                    f"{staging_dir.removeprefix('file:')}/{folder_no}/{attempt_id}"
                )
                os.makedirs(attempt_dirs[folder_no])
            with open(f"{attempt_dirs[folder_no]}/{file_name}", "ab") as file:
                file.writelines((text, b"\n"))
        if attempt_dirs:
            yield pa.record_batch(
                {"attempt": [f"{folder_no}/{attempt_id}" for folder_no in attempt_dirs]}
            )

    contents_df = text_df.toDF("folder_no", "file_no", "text").selectExpr(
        "concat(folder_no, '/part-', ifnull(string(file_no), 'null'), '.txt') AS path",
        "ifnull(binary(text), x'') AS text",
    )
    try:
        for folder_no in range(len(folders)):
            storage.write_text(
                spark, f"{staging_dir}/accepted/{folder_no}/_SUCCESS", ""
            )
        for (attempt_path,) in map_batches(
            contents_df, write_batches, "attempt string"
        ).collect():
            storage.move(
                spark,
                f"{staging_dir}/{attempt_path}",
                f"{staging_dir}/accepted/{attempt_path}",
            )
        for folder_no, folder in enumerate(folders):
            storage.move_to_backup(spark, folder, f"{parent_dir}/_replaced")
            storage.move(spark, f"{staging_dir}/accepted/{folder_no}", folder)
    finally:
        storage.delete_owned_path(spark, staging_dir)


def _join_lines_by_path(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the ``path`` and newline-joined ``text`` of each run of same-path rows in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        lines = batch["text"]
        grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        joined = pc.binary_join(grouped, pa.scalar(b"\n", lines.type))
        yield from zip(runs.values.to_pylist(), (text.as_buffer() for text in joined))


def land_schemas(tables: RawTables, files: RawFiles) -> None:
    """Write every schema file to the raw zone of a lake."""
    for name, text in tables.schema_texts().items():
        storage.write_text(tables.spark, files.schema_path(name), text)


def land_deliveries(tables: RawTables, files: RawFiles, feeds: Sequence[Feed]) -> None:
    """Write every delivery of the feeds to its period's folder in the raw zone of a lake.

    On mounted storage, all periods of a feed are written in a single pass over its table.
    """

    def land_feed(feed: Feed) -> None:
        if periods := periods_by_source[feed.source]:
            build_text_df = (
                _document_texts if feed.layout is Layout.JSON_DOCUMENTS else _line_texts
            )
            folders = [files.folder(feed, period) for period in periods]
            folder_no = (
                F.array_position(
                    typed_literal(periods, "array<string>"), F.col("load_period")
                )
                - 1
            )
            _write_mounted_files(
                build_text_df(tables.deliveries(feed), folder_no), folders
            )

    def land_period(load: tuple[Feed, str]) -> None:
        feed, period = load
        write_files = (
            write_document_files
            if feed.layout is Layout.JSON_DOCUMENTS
            else write_line_files
        )
        write_files(
            filter_by_period(tables.deliveries(feed), period),
            files.folder(feed, period),
        )

    spark = tables.spark
    period_lists = map_concurrently(spark, tables.periods, feeds)
    periods_by_source = {
        feed.source: periods for feed, periods in zip(feeds, period_lists)
    }
    if _is_mounted(spark, files.lake.root):
        map_concurrently(spark, land_feed, feeds)
    else:
        loads = [
            (feed, period)
            for feed in feeds
            for period in periods_by_source[feed.source]
        ]
        map_concurrently(spark, land_period, loads)
