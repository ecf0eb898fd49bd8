"""Bike and dock availability at stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import readings, station_state
from spokelake.functions.columns import all_not_null, sum_or_zero
from spokelake.functions.times import HOUR, add_seconds, whole_seconds_between
from spokelake.operators.asof import join_as_of
from spokelake.operators.intervals import split_at_midnight
from spokelake.operators.sequences import find_consecutive_runs, with_lag_lead
from spokelake.sources.tables import read_table

MAX_READING_AGE_SECONDS = 6 * HOUR


def with_start_reading(trips: DataFrame, status: DataFrame) -> DataFrame:
    """As-of join each trip to its start station's latest reading, if at most six hours old."""
    station_readings = readings(status).withColumnRenamed("stationid", "startstationid")
    return join_as_of(
        trips,
        station_readings,
        ["startstationid"],
        "starttime",
        "polled_at",
        MAX_READING_AGE_SECONDS,
    )


def find_outage_intervals(status: DataFrame) -> DataFrame:
    """Return each station's runs of empty or full readings. Ongoing outages have a null end time."""
    states = readings(status).withColumn("state", station_state())
    outages = find_consecutive_runs(
        states, ["stationid"], "polled_at", ["state"]
    ).filter(F.col("state") != "normal")
    return outages.select(
        "stationid",
        "started_at",
        "state",
        "ended_at",
        F.col("row_count").alias("reading_count"),
        whole_seconds_between("started_at", "ended_at").alias("duration_seconds"),
    )


def compute_daily_availability(status: DataFrame) -> DataFrame:
    """Compute time-weighted mean bikes and the fractions of time empty and full per station and day.

    A reading is valid until the next one, for at most six hours. The last reading has no duration.
    """
    with_next_poll = with_lag_lead(
        readings(status), ["stationid"], ["polled_at"], following=["polled_at"]
    )
    intervals = with_next_poll.filter(all_not_null("next_polled_at")).withColumns(
        {
            "start": F.col("polled_at"),
            "stop": F.least(
                "next_polled_at", add_seconds("polled_at", MAX_READING_AGE_SECONDS)
            ),
        }
    )
    # Integer microseconds sum exactly, so a fully covered day is exactly 86,400 seconds.
    duration_micros = F.expr("cast((stop - start) * 1000000 AS bigint)")
    covered_micros = F.sum("micros")

    def time_fraction(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("micros"))) / covered_micros

    return (
        split_at_midnight(intervals)
        .withColumn("micros", duration_micros)
        .groupBy("stationid", F.col("day").alias("service_date"))
        .agg(
            (covered_micros / 10**6).alias("covered_seconds"),
            (
                F.sum(F.col("free_bikes").cast("double") * F.col("micros"))
                / covered_micros
            ).alias("mean_free_bikes"),
            time_fraction(F.col("free_bikes") == 0).alias("empty_share"),
            time_fraction(F.col("empty_slots") == 0).alias("full_share"),
        )
    )


def trip_start_availability(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each trip with the last known bike and dock counts of its start station."""
    trips = read_table(spark, source, "trips").select(
        "bikeid", "starttime", "startstationid"
    )
    enriched = with_start_reading(trips, read_table(spark, source, "station_status"))
    return enriched.select(*trips.columns, "polled_at", "free_bikes", "empty_slots")


def station_outage_spells(spark: SparkSession, source: str) -> DataFrame:
    """List the intervals during which a station had no bikes or no free docks."""
    return find_outage_intervals(read_table(spark, source, "station_status"))


def station_daily_availability(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate irregular polls into time-weighted daily availability metrics per station."""
    return compute_daily_availability(read_table(spark, source, "station_status"))
