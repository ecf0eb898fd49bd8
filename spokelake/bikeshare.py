"""Feeds, schemas and shared business logic for the bike-share data product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from spokelake.functions.columns import all_not_null
from spokelake.functions.geo import distance_metres, is_valid_position
from spokelake.functions.times import epoch_to_text
from spokelake.operators.reshape import hoist_struct, instants_in_utc, replace_column
from spokelake.sinks.lake import Lake
from spokelake.sources.feeds import Feed, Layout
from spokelake.sources.schemas import TextFormats, build_struct
from spokelake.workspace import new_shared_path

PRODUCT = "bike-data"

# Version 1 of each source schema. Publishing jobs load their schemas from the raw zone instead.
TRIP_SCHEMA = build_struct(
    tripduration=IntegerType(),
    starttime=TimestampType(),
    stoptime=TimestampType(),
    startstationid=IntegerType(),
    startstationname=StringType(),
    startstationlatitude=DoubleType(),
    startstationlongitude=DoubleType(),
    endstationid=IntegerType(),
    endstationname=StringType(),
    endstationlatitude=DoubleType(),
    endstationlongitude=DoubleType(),
    bikeid=IntegerType(),
    usertype=StringType(),
    birthyear=IntegerType(),
    gender=IntegerType(),
)


def build_station_schema(
    own: dict | None = None, extra: dict | None = None
) -> StructType:
    """Build the station feed schema, adding any top-level (``own``) or nested ``extra`` fields."""
    station_type = build_struct(
        empty_slots=IntegerType(),
        extra=build_struct(
            address=StringType(),
            last_updated=LongType(),
            renting=IntegerType(),
            returning=IntegerType(),
            uid=StringType(),
            **(extra or {}),
        ),
        free_bikes=IntegerType(),
        id=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        name=StringType(),
        timestamp=TimestampType(),
    )
    return build_struct(**(own or {}), stations=ArrayType(station_type))


STATION_SCHEMA = build_station_schema()
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
TRIP_KEY = ("bikeid", "starttime")
ROUTE_KEY = ("startstationid", "endstationid")
START_POSITION_COLUMNS = ("startstationlatitude", "startstationlongitude")
END_POSITION_COLUMNS = ("endstationlatitude", "endstationlongitude")
POLL_KEY = ("stationid", "polled_at")
STATION_POSITION_COLUMNS = ("latitude", "longitude")
VALID_AGE_RANGE = (5, 100)


def flatten_stations(elements: DataFrame) -> DataFrame:
    """Flatten station elements, format ``last_updated`` as text and convert timestamps to UTC."""
    return (
        elements.transform(hoist_struct, "extra")
        .transform(replace_column, "last_updated", epoch_to_text)
        .transform(instants_in_utc)
    )


CSV_TRIP_FEED = Feed(
    dataset="tripdata",
    source="trip_lines",
    layout=Layout.CSV,
    schema_name="trip_v1.json",
    formats=TextFormats(timestamp="M/d/yy H:mm", date="M/d/yyyy"),
    control_column="tripduration",
)
APP_TRIP_FEED = Feed(
    dataset="apptripdata",
    source="trip_json_lines",
    layout=Layout.JSON_LINES,
    schema_name="trip_v1.json",
    formats=TextFormats(timestamp="M/d/yyyy h:mm:ss a", date="M/d/yy"),
)
STATION_FEED = Feed(
    dataset="stationdata",
    source="station_docs",
    layout=Layout.JSON_DOCUMENTS,
    schema_name="station_v1.json",
    formats=TextFormats(
        timestamp="yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS][XXX][XX]",
        date="M/d/yy",
        zoned=True,
    ),
    control_column="free_bikes",
    reshape=flatten_stations,
)
PRODUCT_FEEDS = (CSV_TRIP_FEED, STATION_FEED)
ALL_FEEDS = (STATION_FEED, CSV_TRIP_FEED, APP_TRIP_FEED)
TRIP_FEEDS_BY_CHANNEL = {"csv": CSV_TRIP_FEED, "json": APP_TRIP_FEED}


def open_lake(
    spark: SparkSession, root: str | None = None, database: str | None = None
) -> Lake:
    """Open the product's lake at ``root``, defaulting to a new lake in the shared directory."""
    return Lake(spark, root or new_shared_path(spark, "lake"), PRODUCT, database)


def parse_csv_trips(lines: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Parse raw CSV lines into trip records, both valid and invalid."""
    return CSV_TRIP_FEED.records(lines, TRIP_SCHEMA, keep)


def app_trips(lines: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Parse the app's JSON lines into trip records, both valid and invalid."""
    return APP_TRIP_FEED.records(lines, TRIP_SCHEMA, keep)


def polled_stations(
    documents: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse feed documents into flattened station records, both valid and invalid."""
    return STATION_FEED.records(documents, STATION_SCHEMA, keep)


def rider_age() -> Column:
    return F.year("starttime").cast("long") - F.col("birthyear")


def trip_duration_seconds() -> Column:
    """Return the trip duration if it is positive, otherwise null."""
    return F.when(F.col("tripduration") > 0, F.col("tripduration"))


def has_valid_positions() -> Column:
    return is_valid_position(START_POSITION_COLUMNS) & is_valid_position(
        END_POSITION_COLUMNS
    )


def trip_distance_metres() -> Column:
    """Return the distance from a trip's start to its end, or null if either position is invalid."""
    return F.when(
        has_valid_positions(),
        distance_metres(START_POSITION_COLUMNS, END_POSITION_COLUMNS),
    )


def trip_ends(trips: DataFrame, *fields: str) -> DataFrame:
    """Unpivot trips into departure and arrival rows with ``departs``, ``stationid`` and ``fields``.
    Supported fields: ``time``, ``name``, ``latitude``, ``longitude``. Unused columns aren't read.
    """

    def endpoint_columns(prefix: str, time_column: str) -> str:
        return ", ".join(
            time_column if name == "time" else f"{prefix}station{name}"
            for name in ("id", *fields)
        )

    stack_expr = f"stack(2, true, {endpoint_columns('start', 'starttime')}, false, {endpoint_columns('end', 'stoptime')})"
    return trips.selectExpr(
        f"{stack_expr} AS (departs, stationid, {', '.join(fields)})"
    )


def is_valid_reading() -> Column:
    """Check that a row has a station ID, a poll time and non-negative bike and dock counts."""
    return (
        all_not_null(*POLL_KEY)
        & (F.col("free_bikes") >= 0)
        & (F.col("empty_slots") >= 0)
    )


def readings(status_df: DataFrame) -> DataFrame:
    """Deduplicate valid readings by station and poll time, taking the maximum of each count."""
    return (
        status_df.filter(is_valid_reading())
        .groupBy(*POLL_KEY)
        .agg(
            F.max("free_bikes").alias("free_bikes"),
            F.max("empty_slots").alias("empty_slots"),
        )
    )


def station_state() -> Column:
    """Classify a reading as ``empty`` (no bikes), else ``full`` (no free docks), else ``normal``."""
    return (
        F.when(F.col("free_bikes") == 0, "empty")
        .when(F.col("empty_slots") == 0, "full")
        .otherwise("normal")
    )
