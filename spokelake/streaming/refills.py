"""Match the stream of empty-station polls against the stream of bike returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokelake.bikeshare import POLL_KEY, open_lake
from spokelake.functions.columns import all_not_null, sum_or_zero
from spokelake.functions.times import SECONDS_PER_MINUTE, add_seconds
from spokelake.operators.frames import union_all
from spokelake.sinks.lake import CANONICAL, STATE, Lake
from spokelake.sources.tables import read_table
from spokelake.streaming.runner import ReplaySource, replay, build_batch_writer

REFILL_WINDOW_SECONDS = 30 * SECONDS_PER_MINUTE


def build_refill_events(status: DataFrame, trips: DataFrame) -> DataFrame:
    """Union empty-station polls (null ``bikeid``) with bike returns, keyed by the poll ``day``.

    A return just after midnight can match polls from two days, so it is emitted once for each.
    """
    polls = status.filter(all_not_null(*POLL_KEY) & (F.col("free_bikes") == 0)).select(
        "stationid",
        F.col("polled_at").alias("time"),
        F.to_date("polled_at").alias("day"),
    )
    poll_days = F.array_distinct(
        F.array(
            F.to_date("stoptime"),
            F.to_date(add_seconds("stoptime", -REFILL_WINDOW_SECONDS)),
        )
    )
    returns = trips.filter(all_not_null("bikeid", "endstationid", "stoptime")).select(
        F.col("endstationid").alias("stationid"),
        F.col("stoptime").alias("time"),
        F.explode(poll_days).alias("day"),
        "bikeid",
    )
    return union_all([polls, returns])


def match_refills(events: DataFrame) -> DataFrame:
    """Compute the return count and first return time in the 30 minutes after each empty poll.

    Avoids a range join by keeping a running count of returns per station and day in descending
    time order. A poll's match count is the count at poll time minus the count 30 minutes later.
    """
    event_counts = (
        events.distinct()
        .groupBy("stationid", "day", "time")
        .agg(
            F.count("bikeid").alias("returns"),
            F.bool_or(F.col("bikeid").isNull()).alias("is_polled"),
        )
    )
    partition_cols = ["stationid", "day"]
    returns = event_counts.filter(F.col("returns") > 0).select(
        *partition_cols, "time", "returns"
    )
    boundaries = F.array(
        F.struct("time", F.lit(1).alias("sign")),
        F.struct(
            add_seconds("time", REFILL_WINDOW_SECONDS).alias("time"),
            F.lit(-1).alias("sign"),
        ),
    )
    polls = event_counts.filter("is_polled").select(
        *partition_cols, F.col("time").alias("polled_at"), F.inline(boundaries)
    )

    # Boundary rows sort before returns with the same timestamp, so only later returns are counted.
    reverse_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc("time"), F.col("sign").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = union_all([polls, returns]).withColumns(
        {
            "to_come": F.sum("returns").over(reverse_window),
            "next_return": F.min(F.when(F.col("sign").isNull(), F.col("time"))).over(
                reverse_window
            ),
        }
    )
    match_count = sum_or_zero(F.col("sign") * F.col("to_come"))
    return (
        running_totals.filter(all_not_null("sign"))
        .groupBy(*partition_cols, "polled_at")
        .agg(
            match_count.alias("return_count"),
            F.when(match_count > 0, F.min("next_return")).alias("first_return"),
        )
    )


class RefillMatcher:
    """Maintains the refill matches for each empty poll, regardless of which stream lags."""

    def __init__(self, lake: Lake, name: str = "refills") -> None:
        self.lake, self.name = lake, name
        event_schema = "stationid bigint, time timestamp_ntz, bikeid bigint, day date"
        match_schema = """stationid bigint, polled_at timestamp_ntz, return_count bigint,
            first_return timestamp_ntz, day date"""
        self.sighted = lake.partitioned(STATE, f"{name}_sightings", event_schema, "day")
        self.matches = lake.partitioned(CANONICAL, name, match_schema, "day")

    def __call__(self, status: DataFrame, trips: DataFrame) -> DataStreamWriter:
        return build_batch_writer(
            build_refill_events(status, trips), self.write, self.lake, self.name
        )

    def write(self, events: DataFrame, batch_id: int) -> None:
        # Matching deduplicates events, so reprocessing a batch is idempotent.
        affected_days = self.sighted.append(self.sighted.compacted(events))
        days = self.matches.partitions_of(
            self.sighted.read(affected_days).filter("bikeid IS NULL")
        )
        if days:
            self.matches.replace(
                self.matches.compacted(match_refills(self.sighted.read(days)))
            )


def stream_refill_matches(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Measure how soon a bike is returned to a station after a poll reports it empty."""
    job = RefillMatcher(open_lake(spark, root))
    status = read_table(spark, source, "station_status").select(*POLL_KEY, "free_bikes")
    trips = read_table(spark, source, "trips").select(
        "bikeid", "endstationid", "stoptime"
    )
    replay(job, ReplaySource(status, "polled_at"), ReplaySource(trips, "stoptime"))
    return job.matches.read().drop("day")
