"""Table layouts that minimise the files read by lookups and avoid shuffles in joins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import open_lake
from spokelake.functions.columns import sum_or_zero
from spokelake.functions.times import timestamp_ntz_literal
from spokelake.operators.curves import cluster_by_hilbert_curve
from spokelake.sinks.bucketed import BucketedTable, SaltedTablePair, choose_bucket_count
from spokelake.sinks.lake import Lake
from spokelake.sources.tables import read_table
from spokelake.tables.skipping import find_overlapping_files
from spokelake.tables.table import Snapshot, Table
from spokelake.tables.transaction import prepare_overwrite
from spokelake.workspace import materialize, run_concurrently

# Data skipping needs enough files to be effective, even while the table is small.
MIN_FILES = 64
ROWS_PER_FILE = 4_000_000

_LOOKUP_COLUMNS = ["startstationid", "start_date"]


def write_clustered_trips(
    trips: DataFrame, lake: Lake, name: str = "trips_by_place_and_time"
) -> Table:
    """Write trips clustered so that each file covers a narrow start station and time range."""
    table = lake.table(name, trips.schema, ranged=["startstationid", "starttime"])
    num_files = max(MIN_FILES, trips.count() // ROWS_PER_FILE)
    prepare_overwrite(
        table, cluster_by_hilbert_curve(trips, *table.ranged, num_files)
    ).commit()
    return table


def find_trips(
    table: Table, station: int | None = None, day: date | None = None
) -> DataFrame:
    """Return the trips for a start station, a day, or both, skipping files by min/max stats."""
    ranges = {}
    if station is not None:
        ranges["startstationid"] = (station, station)
    if day is not None:
        ranges["starttime"] = (
            timestamp_ntz_literal(f"{day} 00:00:00"),
            timestamp_ntz_literal(f"{day} 23:59:59.999999"),
        )
    return table.snapshot().lookup(**ranges)


def compute_lookup_costs(snapshot: Snapshot) -> DataFrame:
    """Return the trip totals, files read and share of rows scanned for each non-empty lookup."""
    files = snapshot.files()
    total_files, total_rows = files.agg(F.count("*"), F.sum("rows")).first()
    grouped_trips = snapshot.scan(files).groupBy(
        "file", "row.startstationid", F.to_date("row.starttime").alias("start_date")
    )
    daily_totals = grouped_trips.agg(
        F.count("*").alias("trips"), F.sum("row.tripduration").alias("seconds")
    )
    lookup_kinds_expr = """stack(3,
        startstationid IS NOT NULL, 'station', startstationid, date(NULL),
        start_date IS NOT NULL, 'date', bigint(NULL), start_date,
        startstationid IS NOT NULL AND start_date IS NOT NULL, 'both', startstationid, start_date
    ) AS (is_asked, kind, startstationid, start_date)"""
    file_matches = materialize(
        daily_totals.selectExpr("file", "trips", "seconds", lookup_kinds_expr)
        .filter("is_asked")
        .groupBy("file", F.struct("kind", *_LOOKUP_COLUMNS).alias("lookup"))
        .agg(F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds"))
    )
    ranges = {
        "startstationid": (F.col("low.startstationid"), F.col("high.startstationid")),
        "start_date": (F.to_date("low.starttime"), F.to_date("high.starttime")),
    }
    scanned_files = find_overlapping_files(
        file_matches.select("lookup").distinct().select("*", "lookup.*"), files, ranges
    )
    return (
        scanned_files.join(file_matches, ["file", "lookup"], "left")
        .groupBy("kind", *_LOOKUP_COLUMNS)
        .agg(
            sum_or_zero("trips").alias("trip_count"),
            sum_or_zero("seconds").alias("duration_sum"),
            F.count("*").alias("file_count"),
            (F.sum("rows") / (total_rows or 1)).alias("read_share"),
            F.lit(total_files).cast("long").alias("files_total"),
        )
    )


def join_daily_station_counts(trips: DataFrame, status: DataFrame) -> DataFrame:
    """Inner-join the departure counts and status feed row counts per station and day.

    Needs no shuffle or broadcast if both tables are bucketed identically by station.
    """
    departures = trips.groupBy(
        "startstationid", F.to_date("starttime").alias("start_day")
    )
    status_counts = status.groupBy(
        "stationid", F.to_date("polled_at").alias("day")
    ).agg(
        F.count("*").alias("feed_rows"),
        F.count_if(F.col("free_bikes") == 0).alias("empty_rows"),
    )
    # Keep the day out of the equi-join keys, or Spark would shuffle both sides by station and day.
    join_condition = F.expr(
        "stationid = startstationid AND day - start_day = INTERVAL 0 DAYS"
    )
    joined = status_counts.hint("merge").join(
        departures.agg(F.count("*").alias("trip_count")), join_condition
    )
    return joined.select("stationid", "day", "trip_count", "feed_rows", "empty_rows")


def trip_lookup_layout(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Cluster trips by station and time, and return each lookup's totals and read cost."""
    table = write_clustered_trips(
        read_table(spark, source, "trips"), open_lake(spark, root)
    )
    return compute_lookup_costs(table.snapshot())


def join_ready_publish(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    database: str = "bike_data",
) -> DataFrame:
    """Publish trips and station status bucketed by station, with statistics; join them by day."""
    lake = open_lake(spark, root, database)
    trips, status = (
        read_table(spark, source, name) for name in ("trips", "station_status")
    )
    trips_table, status_table = (
        BucketedTable(lake, f"{name}_by_station") for name in ("trips", "status")
    )
    num_buckets = choose_bucket_count(
        max(run_concurrently(spark, trips.count, status.count))
    )
    run_concurrently(
        spark,
        lambda: trips_table.publish(
            trips, "startstationid", num_buckets, ["starttime"]
        ),
        lambda: status_table.publish(status, "stationid", num_buckets, ["polled_at"]),
    )
    row_counts = {
        "trip_table_rows": trips_table.row_count(),
        "status_table_rows": status_table.row_count(),
    }
    daily_counts = join_daily_station_counts(trips_table.read(), status_table.read())
    return daily_counts.withColumns(
        {name: F.lit(count).cast("long") for name, count in row_counts.items()}
    )


def hot_station_join_publish(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    database: str = "bike_data",
) -> DataFrame:
    """Publish trips and station profiles with skewed station keys salted, then left-join them."""
    lake = open_lake(spark, root, database)
    trips, status = (
        read_table(spark, source, name) for name in ("trips", "station_status")
    )
    profiles = status.groupBy(F.col("stationid").alias("startstationid")).agg(
        F.count("*").alias("feed_rows"),
        F.count_if(F.col("free_bikes") == 0).alias("empty_rows"),
        F.max("free_bikes").alias("most_bikes"),
    )
    tables = (BucketedTable(lake, f"{name}_by_slice") for name in ("trips", "profiles"))
    salted_pair = SaltedTablePair(*tables, "startstationid")
    salted_pair.publish(
        trips, profiles, choose_bucket_count(trips.count()), ["starttime", "bikeid"]
    )
    return salted_pair.joined("left").select(*trips.columns, *profiles.columns[1:])
