"""Ingestion of feeds that deliver each month as a single, very large JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.sinks.lake import RAW, Lake, PartitionedSplit
from spokelake.sources.feeds import Feed
from spokelake.sources.files import RawFiles
from spokelake.sources.large_documents import scan_large_documents
from spokelake.workspace import scratch_scope


def ingest_large_documents(raw: RawFiles, lake: Lake, feed: Feed) -> PartitionedSplit:
    """Overwrite each delivered month in ``<dataset>_listed`` and its error dataset; return both.

    Every record keeps its ``element_no``. If a file can't be parsed, none of its elements are
    published and the file is reported in the error dataset.
    """
    spark = lake.spark
    source_dir = raw.lake.folder(RAW, feed.source)
    schema = raw.schema(feed.schema_name)
    periods = raw.periods(feed)
    output_schema = feed.stored_type(spark, schema, "load_period string").add(
        "element_no", "long"
    )
    datasets = lake.partitioned_split(
        f"{feed.dataset}_listed", output_schema, "load_period"
    )
    if periods:
        with scratch_scope(spark):
            elements_df = scan_large_documents(spark, source_dir, schema, feed.formats)
            records = feed.reshape(
                _with_period(elements_df, storage.qualify_path(spark, source_dir))
            )
            datasets.replace(records.select(*output_schema.names), periods)
    return datasets


def _with_period(elements_df: DataFrame, source_dir: str) -> DataFrame:
    # Decode twice: the period is URL-encoded in its directory name and again in the URI.
    encoded_period = F.get(F.split("uri", "/"), source_dir.count("/") + 1)
    return elements_df.withColumn(
        "load_period", F.url_decode(F.url_decode(encoded_period))
    ).drop("uri")
