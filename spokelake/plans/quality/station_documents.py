"""Audits of the raw station feed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import STATION_FEED, STATION_SCHEMA
from spokelake.functions.times import to_utc_ntz
from spokelake.sources import json_documents
from spokelake.sources.json_documents import (
    get_records_field,
    read_documents,
    explode_variant_elements,
)
from spokelake.sources.json_text import json_kind
from spokelake.sources.schemas import get_field_paths
from spokelake.sources.tables import RawTables, read_table


def audit_documents(documents_df: DataFrame) -> DataFrame:
    """Return each document's status, element counts, and valid elements' id count and time range."""
    status = (
        F.when(F.col("status") == json_documents.LISTED, "ok")
        .when(F.col("status") == json_documents.EMPTY, "no_stations")
        .when(F.col("status") == json_documents.MISTYPED, "not_array")
        .otherwise("unparseable")
    )
    elements = F.coalesce("elements", F.array())
    parsed_df = read_documents(
        documents_df, STATION_SCHEMA, STATION_FEED.formats
    ).select(
        "doc_id",
        status.alias("status"),
        F.size(elements).cast("long").alias("element_count"),
        F.filter(elements, lambda element: element["fault"].isNull())["value"].alias(
            "good"
        ),
    )
    return parsed_df.select(
        "doc_id",
        "status",
        "element_count",
        (F.col("element_count") - F.size("good")).alias("bad_elements"),
        F.size(F.array_distinct(F.array_compact("good.id")))
        .cast("long")
        .alias("distinct_ids"),
        to_utc_ntz(F.array_min("good.timestamp")).alias("first_polled"),
        to_utc_ntz(F.array_max("good.timestamp")).alias("last_polled"),
    )


def profile_json_keys(
    documents_df: DataFrame, declared_paths: Collection[str]
) -> DataFrame:
    """Count occurrences of each station key, including those in ``extra``, by month and JSON type."""
    top_level_df = explode_variant_elements(
        documents_df, "stations", ["load_period", "doc_id"]
    ).selectExpr(
        "load_period",
        "doc_id",
        "explode(try_cast(element AS map<string,variant>)) AS (path, value)",
    )
    # Emit one row per top-level key, plus one for each key nested in ``extra``.
    nested_entries = (
        "if(path = 'extra', map_entries(try_cast(value AS map<string,variant>)), NULL)"
    )
    top_level_entry = "array(struct(NULL AS key, value))"
    keys_df = top_level_df.selectExpr(
        "load_period",
        "doc_id",
        "path",
        f"inline(concat({top_level_entry}, coalesce({nested_entries}, array())))",
    )
    path = F.concat_ws(".", "path", "key").alias("path")
    return (
        keys_df.groupBy("load_period", path, json_kind("value").alias("kind"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("doc_id").alias("doc_count"),
        )
        .withColumn("declared", F.col("path").isin(list(declared_paths)))
    )


def station_feed_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit every station document so that malformed and empty polls aren't silently dropped."""
    return audit_documents(read_table(spark, source, "station_docs"))


def json_key_drift(spark: SparkSession, source: str) -> DataFrame:
    """Show which keys and JSON types in the station feed are dropped or rejected by its schema."""
    raw_tables = RawTables(spark, source)
    station_schema = get_records_field(
        raw_tables.schema(STATION_FEED.schema_name)
    ).dataType.elementType
    return profile_json_keys(
        raw_tables.deliveries(STATION_FEED), get_field_paths(station_schema)
    )
