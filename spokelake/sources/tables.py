"""Input tables: raw deliveries with one row per line or document, and published history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake.operators.frames import (
    collect_distinct_values,
    repartition_if_few_splits,
)
from spokelake.sources.feeds import Feed
from spokelake.sources.schemas import SchemaError, parse_schema

TABLE_COLUMNS = {
    "trip_lines": """
        file_id bigint, line_no bigint, load_period string, revision int, schema_name string,
        delivered_at timestamp_ntz, line string""",
    "trip_json_lines": """
        file_id bigint, line_no bigint, load_period string, schema_name string,
        delivered_at timestamp_ntz, line string""",
    "station_docs": "doc_id bigint, load_period string, delivered_at timestamp_ntz, body string",
    "schema_files": "schema_name string, body string",
    "trips": """
        load_period string, tripduration int, starttime timestamp_ntz, stoptime timestamp_ntz,
        startstationid bigint, startstationname string, startstationlatitude double,
        startstationlongitude double, endstationid bigint, endstationname string,
        endstationlatitude double, endstationlongitude double, bikeid bigint, usertype string,
        birthyear int, gender int""",
    "station_status": """
        stationid bigint, id string, name string, address string, latitude double,
        longitude double, free_bikes int, empty_slots int, is_renting int, is_returning int,
        last_updated timestamp_ntz, polled_at timestamp_ntz""",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, which may be a file or a (partitioned) folder."""
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(f"{source}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """A raw zone stored as Parquet tables in the ``source`` folder."""

    spark: SparkSession
    source: str

    def schema_texts(self) -> dict[str, str]:
        """Collect all schema files by name. There is one per layout, regardless of data volume."""
        files = read_table(self.spark, self.source, "schema_files")
        return {file.schema_name: file.body for file in files.collect()}

    def schema(self, name: str) -> StructType:
        schema_texts = self.schema_texts()
        if name not in schema_texts:
            raise SchemaError(f"there is no schema file {name}")
        return parse_schema(schema_texts[name], name)

    def periods(self, feed: Feed) -> list[str]:
        """Return the load periods (months) that have data for the feed."""
        return collect_distinct_values(self.deliveries(feed), "load_period")

    def deliveries(self, feed: Feed) -> DataFrame:
        """Read the feed's lines or documents, each with its ``load_period``."""
        return read_table(self.spark, self.source, feed.source)

    def scan(self, feed: Feed) -> tuple[DataFrame, Callable[[], list[str]]]:
        """Return the deliveries and a callable that gives their periods after an action has run."""
        observation = Observation()
        periods = F.collect_set("load_period").alias("periods")
        deliveries = repartition_if_few_splits(self.deliveries(feed), "load_period")
        return deliveries.observe(observation, periods), lambda: sorted(
            observation.get["periods"]
        )


def filter_by_period(df: DataFrame, period: str) -> DataFrame:
    """Filter to one month. The predicate is pushed down through any parsing to the scan."""
    return df.filter(F.col("load_period") == period)
