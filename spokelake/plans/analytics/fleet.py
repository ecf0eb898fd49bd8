"""Fleet analytics: bike relocations between trips and peak concurrent usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import ROUTE_KEY, TRIP_KEY
from spokelake.functions.columns import all_not_null
from spokelake.functions.times import SECONDS_PER_DAY, add_seconds, seconds_between
from spokelake.operators.intervals import (
    daily_peak_concurrency,
    split_at_midnight,
    remove_overlaps,
)
from spokelake.operators.sequences import with_lag_lead
from spokelake.sources.tables import read_table

MAX_RIDE_SECONDS = SECONDS_PER_DAY


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count, per station pair, how often a bike ended a trip at one and next started at the other."""
    order_by = ["starttime", "stoptime", *ROUTE_KEY]
    rides = trips.filter(all_not_null(*TRIP_KEY)).select("bikeid", *order_by).distinct()
    with_next_trip = with_lag_lead(
        rides,
        ["bikeid"],
        order_by,
        following=["starttime", "startstationid"],
        slice_seconds=SECONDS_PER_DAY,
    )
    is_relocated = (F.col("endstationid") != F.col("next_startstationid")) & (
        F.col("next_starttime") >= F.col("stoptime")
    )
    per_bike = (
        with_next_trip.filter(is_relocated)
        .groupBy(
            F.col("endstationid").alias("from_station"),
            F.col("next_startstationid").alias("to_station"),
            "bikeid",
        )
        .agg(
            F.count("*").alias("moves"),
            F.sum(seconds_between("stoptime", "next_starttime")).alias("idle"),
        )
    )
    return per_bike.groupBy("from_station", "to_station").agg(
        F.sum("moves").alias("move_count"),
        F.count("*").alias("bike_count"),
        (F.sum("idle").cast("double") / F.sum("moves")).alias("mean_idle_seconds"),
    )


def compute_daily_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Compute each day's peak number of bikes in use, the time of the peak, and total ride time.

    A bike counts once even if its trips overlap. Trips longer than a day are dropped as invalid.
    """
    is_within_max_duration = F.col("stoptime") <= add_seconds(
        "starttime", MAX_RIDE_SECONDS
    )
    rides = trips.filter(all_not_null("bikeid") & is_within_max_duration).select(
        "bikeid", F.col("starttime").alias("start"), F.col("stoptime").alias("stop")
    )
    return daily_peak_concurrency(
        remove_overlaps(split_at_midnight(rides), "bikeid")
    ).select(
        F.col("day").alias("use_date"),
        F.col("peak").alias("peak_bikes"),
        "peak_at",
        F.floor("seconds").cast("long").alias("bike_seconds"),
    )


def bike_relocations(spark: SparkSession, source: str) -> DataFrame:
    """Infer operator relocations from where each bike's consecutive trips end and start."""
    return count_relocations(read_table(spark, source, "trips"))


def peak_bikes_in_use(spark: SparkSession, source: str) -> DataFrame:
    """Find each day's peak number of bikes in concurrent use, for fleet sizing."""
    return compute_daily_bikes_in_use(read_table(spark, source, "trips"))
