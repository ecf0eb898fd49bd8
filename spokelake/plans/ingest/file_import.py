"""Import raw files as delivery tables so that any job can use them as input."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake import storage
from spokelake.functions.times import to_utc_ntz
from spokelake.operators.frames import empty_dataframe, union_all
from spokelake.operators.lookup import LookupTable
from spokelake.sinks.lake import RAW
from spokelake.sources.feeds import Feed, Layout
from spokelake.sources.files import RawFiles, coalesce_document_scan
from spokelake.sources.tables import TABLE_COLUMNS
from spokelake.workspace import materialize


def _read(spark: SparkSession, path: str, whole: bool) -> DataFrame:
    return spark.read.text(path, wholetext=whole, recursiveFileLookup=True)


def _file_metadata_columns() -> list[Column]:
    modified_at = to_utc_ntz("_metadata.file_modification_time")
    return [
        F.xxhash64("_metadata.file_path").alias("file_id"),
        modified_at.alias("delivered_at"),
    ]


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` under ``path`` with its ``line_no``, ``file_id`` and ``delivered_at``.

    Large files are read in blocks by multiple tasks. Lines are numbered within each block and
    offset by the line counts of the preceding blocks, so they are never shuffled or sorted.
    """
    block_key = ["file_id", "block"]
    lines = materialize(
        _read(spark, path, whole=False).select(
            *_file_metadata_columns(),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line"),
        )
    )
    block_stats = lines.groupBy(*block_key).agg(
        F.min("counter").alias("first"), F.count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("size")
    offsets = LookupTable.of(
        block_stats.select(
            *block_key, (lines_before + 1 - F.col("first")).alias("shift")
        )
    )
    return offsets.join(lines, block_key, "inner").select(
        "file_id",
        (F.col("counter") + F.col("shift")).alias("line_no"),
        "delivered_at",
        "line",
    )


def build_delivery_table(raw_files: RawFiles, feed: Feed) -> DataFrame:
    """Read a feed's files into the schema of its delivery table. Each file is identified by a
    hash of its path and treated as revision 1 of its month, with the feed's own schema name.
    """
    spark = raw_files.lake.spark
    schema = StructType.fromDDL(TABLE_COLUMNS[feed.source])

    def read_month(period: str) -> DataFrame:
        path = raw_files.folder(feed, period)
        if feed.layout is Layout.JSON_DOCUMENTS:
            df = coalesce_document_scan(
                _read(spark, path, whole=True).select(
                    *_file_metadata_columns(), "value"
                )
            )
            df = df.withColumnsRenamed({"file_id": "doc_id", "value": "body"})
        else:
            df = read_numbered_lines(spark, path)
        metadata = {
            "load_period": period,
            "revision": 1,
            "schema_name": feed.schema_name,
        }
        return df.withColumns({name: F.lit(value) for name, value in metadata.items()})

    monthly_dfs = [
        read_month(period).select(*schema.names) for period in raw_files.periods(feed)
    ]
    return union_all([empty_dataframe(spark, schema), *monthly_dfs])


def import_raw_zone(
    raw_files: RawFiles, feeds: Sequence[Feed], target_dir: str
) -> None:
    """Write the schema files and each feed's deliveries as Parquet tables under ``target_dir``."""
    spark = raw_files.lake.spark
    raw_dir = raw_files.lake.folder(RAW)
    schema_dfs = [
        spark.read.text(f"{raw_dir}/{name}", wholetext=True).select(
            F.lit(unquote(name)).alias("schema_name"), F.col("value").alias("body")
        )
        for name in storage.list_file_names(spark, raw_dir)
    ]
    schemas = union_all(
        [empty_dataframe(spark, TABLE_COLUMNS["schema_files"]), *schema_dfs]
    )
    schemas.write.parquet(f"{target_dir}/schema_files.parquet", mode="overwrite")
    for feed in feeds:
        deliveries = build_delivery_table(raw_files, feed)
        deliveries.write.parquet(
            f"{target_dir}/{feed.source}.parquet", "overwrite", "load_period"
        )
