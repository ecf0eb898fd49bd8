"""Detect files and documents that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.operators.fingerprints import fingerprint_duplicate_candidates
from spokelake.operators.frames import union_all
from spokelake.operators.lookup import LookupTable
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

_DELIVERY_KEY = ["channel", "delivery_id"]


def find_duplicate_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return deliveries that duplicate an earlier one on the same channel, with the original's id.

    ``lines_df`` has ``channel``, ``delivery_id``, ``line_no``, ``line`` and ``delivered_at``. The
    original is the copy whose last line arrived first; ties are broken by the smallest id.
    """
    arrivals_df = lines_df.groupBy(*_DELIVERY_KEY).agg(
        F.max("delivered_at").alias("arrived_at")
    )
    deliveries_df = materialize(
        fingerprint_duplicate_candidates(lines_df, _DELIVERY_KEY).join(
            arrivals_df, _DELIVERY_KEY
        )
    )
    content_key = ["channel", "fingerprint"]
    originals_df = deliveries_df.groupBy(*content_key).agg(
        F.min_by("delivery_id", F.struct("arrived_at", "delivery_id")).alias(
            "original_id"
        ),
        F.count("*").alias("copy_count"),
    )
    copies_df = LookupTable.of(originals_df.filter(F.col("copy_count") > 1)).join(
        deliveries_df, content_key, "inner"
    )
    return copies_df.filter(F.col("delivery_id") != F.col("original_id")).select(
        *_DELIVERY_KEY, "original_id", "copy_count"
    )


def duplicate_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Find files and documents that exactly duplicate an earlier one and need not be loaded."""
    documents_df = read_table(spark, source, "station_docs").select(
        F.col("doc_id").alias("file_id"),
        F.lit(1).alias("line_no"),
        F.col("body").alias("line"),
        "delivered_at",
    )
    lines_by_channel = {
        "csv": read_table(spark, source, "trip_lines"),
        "json": read_table(spark, source, "trip_json_lines"),
        "station": documents_df,
    }
    return find_duplicate_deliveries(
        union_all(
            lines_df.select(
                F.lit(channel).alias("channel"),
                F.col("file_id").alias("delivery_id"),
                "line_no",
                "line",
                "delivered_at",
            )
            for channel, lines_df in lines_by_channel.items()
        )
    )
