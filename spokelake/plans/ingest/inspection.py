"""Utilities for previewing a load before publishing and for inspecting the files in a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import ALL_FEEDS, parse_csv_trips, open_lake, polled_stations
from spokelake.functions.columns import column, typed_literal
from spokelake.operators.frames import union_all
from spokelake.operators.split import split
from spokelake.sinks.lake import CANONICAL, ERROR, error_dataset_name
from spokelake.sinks.raw_files import land_deliveries
from spokelake.sources.files import RawFiles
from spokelake.sources.listing import list_files
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import RawTables, read_table
from spokelake.workspace import map_concurrently

PREVIEW_ROWS = 20

_RIDERS_BY_VIEW_SQL = """
    SELECT view_name, load_period, usertype,
           count(*) AS row_count, sum(tripduration) AS duration_sum
    FROM (
        SELECT 'tripdata' AS view_name, load_period, usertype, tripduration FROM tripdata
        UNION ALL
        SELECT 'tripdata_err', load_period, usertype, tripduration FROM tripdata_err
    )
    GROUP BY view_name, load_period, usertype
"""


def register_temp_views(records: DataFrame, name: str) -> None:
    """Register valid records as the temp view ``name`` and invalid records as ``<name>_err``."""
    valid_df, invalid_df = split(records)
    valid_df.createOrReplaceTempView(name)
    invalid_df.createOrReplaceTempView(error_dataset_name(name))


def preview(records: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``rows`` records per ``zone``, serialized as JSON.

    Records are collected eagerly with ``take``, which scans one input split and reads more only if
    needed. A limit inside a larger plan would launch a task for every split of the load.
    """
    spark = records.sparkSession
    record_struct = F.struct(
        *[column(name) for name in records.columns if name != CORRUPT_RECORD_COLUMN]
    )
    zone_dfs = [
        df.select(F.to_json(record_struct).alias("record"), CORRUPT_RECORD_COLUMN)
        for df in split(records)
    ]
    samples = map_concurrently(spark, lambda df: df.take(rows), zone_dfs)
    preview_rows = [
        {"zone": zone, "row_no": row_no, **row.asDict()}
        for zone, sample in zip((CANONICAL, ERROR), samples)
        for row_no, row in enumerate(sample, start=1)
    ]
    data_type = f"array<struct<zone: string, row_no: int, record: string, {CORRUPT_RECORD_COLUMN}: string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(preview_rows, data_type))
    )


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return data file counts and sizes under ``root``, grouped by the first four directory levels."""
    levels = ["product", "zone", "dataset", "load_period"]
    return (
        list_files(spark, root)
        .groupBy(
            *[
                F.get("folders", depth).alias(level)
                for depth, level in enumerate(levels)
            ]
        )
        .agg(
            F.count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.min("bytes").alias("smallest_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )


def session_view_query(spark: SparkSession, source: str) -> DataFrame:
    """Register trips as the temp views ``tripdata`` and ``tripdata_err``; aggregate both in SQL."""
    register_temp_views(
        parse_csv_trips(read_table(spark, source, "trip_lines"), ["load_period"]),
        "tripdata",
    )
    return spark.sql(_RIDERS_BY_VIEW_SQL)


def load_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return up to 20 valid and 20 invalid records from each of the trip and station loads."""
    loads = {
        "trips": parse_csv_trips(read_table(spark, source, "trip_lines")),
        "stations": polled_stations(read_table(spark, source, "station_docs")),
    }
    previews = map_concurrently(spark, preview, loads.values())
    return union_all(
        preview_df.select(F.lit(name).alias("dataset"), "*")
        for name, preview_df in zip(loads, previews)
    )


def lake_inventory(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Land all deliveries as files in the raw zone and return the lake's file inventory."""
    lake = open_lake(spark, root)
    land_deliveries(RawTables(spark, source), RawFiles(lake), ALL_FEEDS)
    return inventory(spark, lake.root)
