"""Data quality checks for published station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import POLL_KEY, trip_ends
from spokelake.functions.columns import all_not_null
from spokelake.functions.times import HOUR, whole_seconds_between
from spokelake.operators.frames import union_all
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import lower_median
from spokelake.operators.sequences import with_lag_lead
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

STALE_SECONDS = HOUR
GAP_FACTOR = 3


def crosscheck_stations(trips_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Count each station's departures, arrivals and feed rows, and flag which datasets contain it."""
    events_df = union_all(
        [trip_ends(trips_df, "time"), status_df.select(*POLL_KEY)]
    ).filter(all_not_null("stationid"))
    is_departure = F.col("departs")
    in_trips = F.count(is_departure) > 0
    in_feed = F.count_if(is_departure.isNull()) > 0
    presence = (
        F.when(in_trips & in_feed, "both")
        .when(in_trips, "trips_only")
        .otherwise("feed_only")
    )
    return events_df.groupBy("stationid").agg(
        presence.alias("presence"),
        F.count_if(is_departure).alias("departures"),
        F.count_if(~is_departure).alias("arrivals"),
        F.count_if(is_departure.isNull()).alias("feed_rows"),
        F.max(F.when(is_departure, F.col("time"))).alias("last_departure"),
        F.max("polled_at").alias("last_polled"),
    )


def compute_daily_staleness(
    status_df: DataFrame, stale_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Count polls with a stale or missing report time, or a closed status, per station and day."""
    is_closed = (F.col("is_renting") == 0) | (F.col("is_returning") == 0)
    polls_df = (
        status_df.filter(all_not_null(*POLL_KEY))
        .groupBy(*POLL_KEY)
        .agg(
            F.max("last_updated").alias("reported_at"),
            F.bool_or(is_closed).alias("is_closed"),
        )
        .withColumn("lag", whole_seconds_between("reported_at", "polled_at"))
    )
    return polls_df.groupBy("stationid", F.to_date("polled_at").alias("poll_date")).agg(
        F.count("*").alias("poll_count"),
        F.count_if(F.col("lag") > stale_seconds).alias("stale_polls"),
        F.count_if(F.col("lag").isNull()).alias("undated_polls"),
        F.count_if("is_closed").alias("closed_polls"),
        F.max("lag").alias("max_lag"),
    )


def find_polling_gaps(status_df: DataFrame, factor: int = GAP_FACTOR) -> DataFrame:
    """Return the polling intervals that exceed ``factor`` times the station's median interval."""
    polls_df = status_df.filter(all_not_null(*POLL_KEY)).select(*POLL_KEY).distinct()
    intervals_df = materialize(
        with_lag_lead(polls_df, ["stationid"], ["polled_at"], following=["polled_at"])
        .filter(all_not_null("next_polled_at"))
        .select(
            "stationid",
            F.col("polled_at").alias("gap_start"),
            F.col("next_polled_at").alias("gap_end"),
            whole_seconds_between("polled_at", "next_polled_at").alias("gap_seconds"),
        )
    )
    medians_df = lower_median(
        intervals_df.groupBy("stationid", "gap_seconds").count(),
        ["stationid"],
        "gap_seconds",
    )
    joined_df = LookupTable.of(
        medians_df.withColumnRenamed("median", "usual_seconds")
    ).join(intervals_df, "stationid", "inner")
    return joined_df.filter(F.col("gap_seconds") > factor * F.col("usual_seconds"))


def station_crosscheck(spark: SparkSession, source: str) -> DataFrame:
    """Find stations that appear in trips but not in the feed, and vice versa."""
    return crosscheck_stations(
        read_table(spark, source, "trips"), read_table(spark, source, "station_status")
    )


def station_staleness_report(spark: SparkSession, source: str) -> DataFrame:
    """Find stations that are still in the feed but have stopped reporting or are out of service."""
    return compute_daily_staleness(read_table(spark, source, "station_status"))


def feed_gap_report(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each station's polling history, relative to its median polling interval."""
    return find_polling_gaps(read_table(spark, source, "station_status"))
