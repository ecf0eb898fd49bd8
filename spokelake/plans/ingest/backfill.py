"""Backfill station fields that the original schema omitted by reparsing the raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from spokelake.bikeshare import STATION_FEED, open_lake, build_station_schema
from spokelake.operators.split import split
from spokelake.sinks.lake import CANONICAL, Lake
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import read_table
from spokelake.workspace import cached

EXTENDED_STATION_SCHEMA = build_station_schema(
    own={"area": StringType()},
    extra={"ebikes": IntegerType(), "payment": ArrayType(StringType())},
)


def backfill_station_fields(
    documents: DataFrame, lake: Lake, name: str = "stationdata_wide"
) -> DataFrame:
    """Publish one row per valid station element and payment method, with the document's ``area``.

    An element without payment methods produces a single row with ``payment_no`` 0.
    """
    records = STATION_FEED.records(
        documents, EXTENDED_STATION_SCHEMA, ["doc_id", "element_no", "area"]
    )
    with cached(records):
        valid_df, invalid_df = split(records)
        exploded_df = valid_df.select(
            "*", F.posexplode_outer("payment").alias("place", "method")
        )
        flattened_df = exploded_df.withColumns(
            {
                "payment_no": F.coalesce(F.col("place") + 1, F.lit(0)),
                "payment": F.col("method"),
            }
        )
        published_df = lake.write(
            flattened_df.drop("place", "method", CORRUPT_RECORD_COLUMN), CANONICAL, name
        )
        lake.quarantine(invalid_df, name)
    return published_df


def station_field_backfill(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Reprocess the station documents to backfill area, e-bike count and payment methods."""
    published_df = backfill_station_fields(
        read_table(spark, source, "station_docs"), open_lake(spark, root)
    )
    polled_at = F.col("timestamp").alias("polled_at")
    return published_df.select(
        "doc_id",
        "element_no",
        "payment_no",
        "area",
        "id",
        polled_at,
        "ebikes",
        "payment",
    )
