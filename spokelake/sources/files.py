"""Read raw files from any storage that Spark supports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spokelake import storage
from spokelake.operators.frames import union_all, repartition_if_few_splits
from spokelake.sinks.lake import RAW, Lake, to_path_segment
from spokelake.sources.csv_lines import parse_csv
from spokelake.sources.feeds import Feed, Layout
from spokelake.sources.json_documents import parse_documents
from spokelake.sources.json_lines import parse_json_lines
from spokelake.sources.schemas import (
    CORRUPT_RECORD_COLUMN,
    SchemaError,
    TextFormats,
    parse_schema,
    build_struct,
)

DOCUMENT_SPLITS_PER_TASK = 64


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema file. Raises :class:`SchemaError` if it is missing or invalid."""
    if not storage.exists(spark, path):
        raise SchemaError(f"there is no schema file {path}")
    rows = spark.read.text(path, wholetext=True).take(1)
    return parse_schema(rows[0].value if rows else "", path)


def coalesce_document_scan(documents: DataFrame) -> DataFrame:
    """Coalesce a whole-file scan to many splits per task, keeping enough tasks for every core.

    Spark estimates the cost of opening a file in megabytes, so a split holds only a few small
    documents. Launching a task per split and writing its output files would cost far more than
    parsing them.
    """
    num_splits = documents.rdd.getNumPartitions()
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(2 * num_cores, num_splits // DOCUMENT_SPLITS_PER_TASK)
    return documents.coalesce(num_tasks) if num_splits > num_tasks else documents


def read_text(
    spark: SparkSession, path: str, layout: Layout, schema: StructType
) -> DataFrame:
    """Read each document under ``path`` as ``body``, or each line as ``line``, skipping CSV headers.

    Large line-based files are split across tasks, so ``line_no`` is null. If line numbers are
    needed, import the files as a table first.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if layout is Layout.JSON_DOCUMENTS:
        return coalesce_document_scan(reader.text(path, wholetext=True).toDF("body"))
    if layout is Layout.CSV:
        # Only the CSV source can identify the header of a split file. With a delimiter that cannot
        # occur in a line, it returns the other lines unparsed and logs any unexpected header.
        header = ",".join(
            name for name in schema.names if name != CORRUPT_RECORD_COLUMN
        )
        reader = reader.schema(build_struct(**{header: StringType()}))
        lines = reader.csv(path, header=True, sep="\r", quote="")
    else:
        lines = reader.text(path)
    return lines.toDF("line").withColumn("line_no", F.lit(None).cast("bigint"))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    formats: TextFormats = TextFormats(),
) -> DataFrame:
    """Read valid and invalid records from the CSV files under ``path``. Each must have a header."""
    return parse_csv(read_text(spark, path, Layout.CSV, schema), schema, formats)


def scan_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    formats: TextFormats = TextFormats(),
) -> DataFrame:
    """Read valid and invalid records from the JSON lines files under ``path``."""
    return parse_json_lines(
        read_text(spark, path, Layout.JSON_LINES, schema), schema, formats
    )


def scan_documents(
    spark: SparkSession,
    path: str,
    schema: StructType,
    formats: TextFormats = TextFormats(),
) -> DataFrame:
    """Read valid and invalid elements from the JSON documents under ``path``, one document per file."""
    return parse_documents(
        read_text(spark, path, Layout.JSON_DOCUMENTS, schema), schema, formats
    )


@dataclass(frozen=True)
class RawFiles:
    """The raw zone of a lake: ``raw/<schema name>`` and ``raw/<feed source>/<period>/<files>``."""

    lake: Lake

    def schema(self, name: str) -> StructType:
        return read_schema(self.lake.spark, self.schema_path(name))

    def periods(self, feed: Feed) -> list[str]:
        """List the periods (months) that have deliveries for the feed."""
        folders = storage.list_subfolders(
            self.lake.spark, self.lake.folder(RAW, feed.source)
        )
        return [unquote(name) for name in folders]

    def deliveries(self, feed: Feed) -> DataFrame:
        """Read the feed's lines or documents, with a ``load_period`` column."""
        spark = self.lake.spark
        schema = self.schema(feed.schema_name)

        def read_period(period: str) -> DataFrame:
            text_df = read_text(spark, self.folder(feed, period), feed.layout, schema)
            return text_df.withColumn("load_period", F.lit(period))

        period_dfs = [read_period(period) for period in self.periods(feed)]
        return union_all(
            period_dfs or [feed.no_deliveries(spark, "load_period string")]
        )

    def scan(self, feed: Feed) -> tuple[DataFrame, Callable[[], list[str]]]:
        """Return the feed's deliveries and a callable that returns their periods."""
        periods = self.periods(feed)
        return (
            repartition_if_few_splits(self.deliveries(feed), "load_period"),
            lambda: periods,
        )

    def schema_path(self, name: str) -> str:
        return self.lake.folder(RAW, to_path_segment(name))

    def folder(self, feed: Feed, period: str) -> str:
        return self.lake.folder(RAW, feed.source, to_path_segment(period))
