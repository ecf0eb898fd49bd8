"""Load raw deliveries into a star schema with a trip fact table and a station dimension."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    ROUTE_KEY,
    TRIP_COLUMNS,
    TRIP_KEY,
    app_trips,
    parse_csv_trips,
    open_lake,
    polled_stations,
)
from spokelake.functions.columns import all_not_null
from spokelake.operators.lookup import LookupTable
from spokelake.operators.split import bad_records, good_records, is_bad
from spokelake.sinks.lake import CANONICAL, Lake
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import read_table
from spokelake.workspace import cached, materialize

FACTS = "trip_facts"
STATIONS = "station_dimension"

_LINEAGE_COLUMNS = ["load_period", "delivered_at", "file_id", "line_no"]
_TRIP_ENDPOINTS = ("start", "end")


class IntegrityError(ValueError):
    """Raised when a station key does not match exactly one row in the station dimension."""


class StarSchema(NamedTuple):
    facts: DataFrame
    stations: DataFrame


def station_key(uid: Column) -> Column:
    """Hash ``uid`` into a surrogate key that is stable across reruns and needs no lookup."""
    return F.xxhash64(uid.cast("string"))


def parse_delivered_trips(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Parse and union the CSV and JSON trips, using only each period's latest CSV revision.

    Trips missing a bike id or start time are flagged as corrupt and retain their raw line.
    """
    latest_revisions = csv_lines.groupBy("load_period").agg(
        F.max("revision").alias("revision")
    )
    latest_lines = LookupTable.of(latest_revisions).join(
        csv_lines, ["load_period", "revision"], "left_semi"
    )
    csv_df = parse_csv_trips(
        latest_lines,
        [F.lit("csv").alias("channel"), *_LINEAGE_COLUMNS, "line", F.lit(0)],
    )
    json_df = app_trips(
        json_lines,
        [F.lit("json").alias("channel"), *_LINEAGE_COLUMNS, "line", "record_no"],
    )
    corrupt_record = F.when(is_bad() | ~all_not_null(*TRIP_KEY), F.col("line"))
    return (
        json_df.union(csv_df)
        .withColumn(CORRUPT_RECORD_COLUMN, corrupt_record)
        .drop("line")
    )


def trip_facts(trips: DataFrame) -> DataFrame:
    """Build one fact per bike and start minute, preferring CSV, then the latest delivery."""
    precedence = F.struct(F.col("channel") == "csv", *_LINEAGE_COLUMNS[1:], "record_no")
    start_minute = F.timestamp_add("second", -F.second("starttime"), "starttime")
    preferred_record = F.max_by(
        F.struct("channel", "load_period", *TRIP_COLUMNS), precedence
    )
    facts = (
        trips.groupBy("bikeid", start_minute)
        .agg(preferred_record.alias("trip"))
        .select("trip.*")
    )
    return facts.withColumns(
        {
            f"{endpoint}_key": station_key(F.col(f"{endpoint}stationid"))
            for endpoint in _TRIP_ENDPOINTS
        }
    )


def station_dimension(polls: DataFrame, facts: DataFrame) -> DataFrame:
    """Build the station dimension, with one row per ``uid`` and its latest name from the feed.

    Stations that appear only in trips get a null name. Trips without a station id all reference
    the row whose ``uid`` is null.
    """
    timestamped_name = F.when(
        all_not_null("timestamp", "name"), F.struct("timestamp", "name")
    )
    feed_stations = polls.filter(F.col("uid").isNotNull()).select(
        "uid", timestamped_name.alias("latest")
    )
    trip_stations = facts.select(
        F.explode(F.array(*ROUTE_KEY).cast("array<string>")).alias("uid")
    )
    stations_by_uid = feed_stations.unionByName(
        trip_stations, allowMissingColumns=True
    ).groupBy("uid")
    return stations_by_uid.agg(F.max("latest")["name"].alias("name")).select(
        station_key(F.col("uid")).alias("station_key"), "uid", "name"
    )


def validate_referential_integrity(star: StarSchema) -> None:
    """Raise :class:`IntegrityError` unless each station key matches exactly one dimension row."""
    foreign_keys = star.facts.select(
        F.explode(F.array("start_key", "end_key")).alias("station_key")
    )
    all_keys = star.stations.selectExpr("station_key", "1 AS listed").union(
        foreign_keys.selectExpr("*", "0")
    )
    station_counts = all_keys.groupBy("station_key").agg(
        F.sum("listed").alias("stations")
    )
    if violation := station_counts.filter("stations != 1").first():
        raise IntegrityError(
            f"the key {violation.station_key} has {violation.stations} stations"
        )


def load_warehouse(trips: DataFrame, polls: DataFrame, lake: Lake) -> StarSchema:
    """Quarantine bad trip and station records, then build, validate and publish the star schema."""
    with cached(trips), cached(polls):
        lake.quarantine(bad_records(trips), FACTS)
        lake.quarantine(bad_records(polls), STATIONS)
        facts = materialize(trip_facts(good_records(trips)))
        stations = materialize(station_dimension(good_records(polls), facts))
    validate_referential_integrity(StarSchema(facts, stations))
    # Write the dimension first so that published facts never reference a missing station.
    stations = lake.write(stations, CANONICAL, STATIONS)
    return StarSchema(lake.write(facts, CANONICAL, FACTS), stations)


def with_station_names(star: StarSchema) -> DataFrame:
    """Join the facts to the station dimension to add ``start_name`` and ``end_name``."""
    station_lookup = LookupTable.of(star.stations.select("station_key", "name"))
    facts = star.facts
    for endpoint in _TRIP_ENDPOINTS:
        endpoint_lookup = station_lookup.derive(
            lambda df: df.toDF(f"{endpoint}_key", f"{endpoint}_name")
        )
        facts = endpoint_lookup.join(facts, f"{endpoint}_key", "inner")
    return facts


def trip_warehouse_load(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Load both trip channels and the station feed into a star schema; return the joined facts."""
    trips = parse_delivered_trips(
        read_table(spark, source, "trip_lines"),
        read_table(spark, source, "trip_json_lines"),
    )
    polls = polled_stations(
        read_table(spark, source, "station_docs"), ["load_period", "doc_id"]
    )
    return with_station_names(
        load_warehouse(trips, polls, open_lake(spark, root))
    ).select(
        *TRIP_KEY,
        "channel",
        "load_period",
        "tripduration",
        "usertype",
        "startstationid",
        "start_name",
        "endstationid",
        "end_name",
    )
