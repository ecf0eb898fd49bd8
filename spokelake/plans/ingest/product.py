"""Data product ingestion: publishes one canonical and one error dataset per feed and month."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    APP_TRIP_FEED,
    PRODUCT_FEEDS,
    STATION_FEED,
    CSV_TRIP_FEED,
    open_lake,
)
from spokelake.operators.frames import (
    count_rows_per_dataframe,
    empty_dataframe,
    union_all,
)
from spokelake.sinks.lake import (
    CANONICAL,
    ERROR,
    Lake,
    to_path_segment,
    error_dataset_name,
)
from spokelake.sources.feeds import Feed
from spokelake.sources.files import RawFiles
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN, SchemaError
from spokelake.sources.tables import RawTables
from spokelake.storage import list_subfolders
from spokelake.workspace import map_concurrently, materialize


@dataclass(frozen=True)
class PublishedDataset:
    """A dataset written by a run, with its rows as read back from storage."""

    feed: Feed
    load_period: str
    zone: str
    name: str
    rows: DataFrame


def ingest_feed(
    raw: RawTables | RawFiles, lake: Lake, feed: Feed
) -> list[PublishedDataset]:
    """Overwrite the feed's canonical and error datasets for every month in the raw zone.

    The schema is loaded and validated before any write. A single scan then stages all months and
    both zones, and each dataset is renamed into place. Nothing is cached, and a feed is shuffled
    only if it is too small to use the whole cluster.
    """
    schema = raw.schema(feed.schema_name)
    deliveries, get_periods = raw.scan(feed)

    def publish_month(period: str) -> list[PublishedDataset]:
        name = f"{feed.dataset}{to_path_segment(period)}"
        valid_df, invalid_df = lake.adopt(staging, name, period)
        return [
            PublishedDataset(feed, period, CANONICAL, name, valid_df),
            PublishedDataset(feed, period, ERROR, error_dataset_name(name), invalid_df),
        ]

    with lake.staged(
        feed.records(deliveries, schema, ["load_period"]), "load_period"
    ) as staging:
        monthly_datasets = map_concurrently(lake.spark, publish_month, get_periods())
    return [dataset for datasets in monthly_datasets for dataset in datasets]


def run_product(
    raw: RawTables | RawFiles, lake: Lake, feeds: Sequence[Feed] = PRODUCT_FEEDS
) -> list[PublishedDataset]:
    """Ingest the feeds in order, raising on the first failure.

    Completed datasets stay readable. Every write is an idempotent overwrite, so a failed run can
    be recovered by rerunning it.
    """
    return [dataset for feed in feeds for dataset in ingest_feed(raw, lake, feed)]


def ingest_and_read_feed(
    raw: RawTables | RawFiles, lake: Lake, feed: Feed
) -> DataFrame:
    """Ingest one feed and return the union of its datasets, with ``load_period`` and ``zone``."""
    published = ingest_feed(raw, lake, feed)
    if not published:
        label_schema = "load_period string, zone string"
        schema = feed.stored_type(
            lake.spark, raw.schema(feed.schema_name), label_schema
        )
        return empty_dataframe(lake.spark, schema)
    return union_all(
        dataset.rows.select(
            F.lit(dataset.load_period).alias("load_period"),
            F.lit(dataset.zone).alias("zone"),
            "*",
        )
        for dataset in published
    )


def compute_control_totals(
    lake: Lake, published: Sequence[PublishedDataset]
) -> DataFrame:
    """Return each dataset's path, row counts and control sum, computed from its stored files."""

    def select_metrics(dataset: PublishedDataset) -> tuple[tuple, DataFrame]:
        path = lake.relative(lake.path(dataset.zone, dataset.name))
        metrics_df = dataset.rows.selectExpr(
            f"int({CORRUPT_RECORD_COLUMN} IS NOT NULL) AS marked_rows",
            f"{dataset.feed.control_column or 0} AS value_sum",
        )
        return (dataset.name, dataset.zone, dataset.load_period, path), metrics_df

    label_schema = "dataset string, zone string, load_period string, path string"
    return count_rows_per_dataframe(
        lake.spark,
        [*map(select_metrics, published)],
        label_schema,
        "marked_rows",
        "value_sum",
    )


def get_catalog_entries(lake: Lake, names: Sequence[str]) -> DataFrame:
    """Return each table's catalog metadata and its row count, queried through the catalog."""

    def describe_table(name: str) -> tuple[tuple, DataFrame]:
        table = lake.table_name(name)
        metadata = json.loads(
            lake.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        column_names = ",".join(
            column["name"].lower() for column in metadata["columns"]
        )
        is_external = metadata["type"] == "EXTERNAL"
        location = lake.relative(metadata["location"])
        return (
            metadata["table_name"],
            is_external,
            location,
            column_names,
        ), lake.spark.table(table)

    label_schema = (
        "table_name string, is_external boolean, location string, column_names string"
    )
    return count_rows_per_dataframe(
        lake.spark, map_concurrently(lake.spark, describe_table, names), label_schema
    )


def count_stored_rows(lake: Lake) -> DataFrame:
    """Return the current ``row_count`` of every ``dataset`` in the canonical and error zones."""
    reader = lake.spark.read.schema(f"{CORRUPT_RECORD_COLUMN} string")
    datasets = [
        ((folder.removesuffix(".parquet"),), reader.parquet(lake.folder(zone, folder)))
        for zone in (CANONICAL, ERROR)
        for folder in list_subfolders(lake.spark, lake.folder(zone))
    ]
    return materialize(count_rows_per_dataframe(lake.spark, datasets, "dataset string"))


def trip_ingest(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Publish trip CSV files as ``tripdata<month>`` and its error dataset; return all records."""
    return ingest_and_read_feed(
        RawTables(spark, source), open_lake(spark, root), CSV_TRIP_FEED
    )


def jsonl_ingest(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish app JSON Lines as ``apptripdata<month>`` and its error dataset; return all records."""
    return ingest_and_read_feed(
        RawTables(spark, source), open_lake(spark, root), APP_TRIP_FEED
    )


def station_ingest(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish one flattened row per listed station as ``stationdata<month>`` and its error dataset."""
    return ingest_and_read_feed(
        RawTables(spark, source), open_lake(spark, root), STATION_FEED
    )


def product_run(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Refresh trips and then stations under ``root``; return each dataset's control totals."""
    lake = open_lake(spark, root)
    return compute_control_totals(lake, run_product(RawTables(spark, source), lake))


def product_run_catalog(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    database: str = "bike_data",
) -> DataFrame:
    """Refresh the product as external tables in ``database``; return their catalog entries."""
    lake = open_lake(spark, root, database)
    published = run_product(RawTables(spark, source), lake)
    return get_catalog_entries(lake, [dataset.name for dataset in published])


def product_run_restart(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    station_schemas: Sequence[str] = ("trip_list.json", STATION_FEED.schema_name),
) -> DataFrame:
    """Exercise recovery by running the product on the same lake once per station schema.

    The first default schema is invalid. Returns the stored row counts after each attempt, to show
    that a restart needs no cleanup.
    """
    raw = RawTables(spark, source)
    lake = open_lake(spark, root)
    attempt_dfs = []
    for attempt, schema_name in enumerate(station_schemas, start=1):
        try:
            run_product(
                raw,
                lake,
                [CSV_TRIP_FEED, replace(STATION_FEED, schema_name=schema_name)],
            )
            outcome = "succeeded"
        except SchemaError:
            outcome = "failed"
        attempt_dfs.append(
            count_stored_rows(lake).select(
                F.lit(attempt).alias("attempt"),
                "dataset",
                F.lit(outcome).alias("outcome"),
                "row_count",
            )
        )
    return union_all(attempt_dfs)
