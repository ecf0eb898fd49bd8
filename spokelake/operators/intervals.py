"""Operators on half-open time intervals, from ``start`` (inclusive) to ``stop`` (exclusive)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokelake.functions.times import (
    SECONDS_PER_MINUTE,
    start_of_day,
    seconds_between,
    time_bucket,
)


def split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split each interval into one row per ``day``, clipping ``start`` and ``stop`` to that day."""
    day_offsets = F.sequence(
        F.lit(0), F.datediff(F.to_date("stop"), F.to_date("start"))
    )
    return (
        intervals.filter(F.col("stop") > F.col("start"))
        .withColumn("day", F.explode(day_offsets))
        .withColumn("day", F.date_add(F.to_date("start"), "day"))
        .withColumns(
            {
                "start": F.greatest("start", start_of_day("day")),
                "stop": F.least("stop", start_of_day(F.date_add("day", 1))),
            }
        )
        .filter(F.col("stop") > F.col("start"))
    )


def remove_overlaps(daily_intervals: DataFrame, key: str) -> DataFrame:
    """Return non-overlapping intervals that cover the same time for each key and ``day``."""
    longest = daily_intervals.groupBy(key, "day", "start").agg(
        F.max("stop").alias("stop")
    )
    preceding_window = (
        Window.partitionBy(key, "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = longest.withColumn(
        "start", F.greatest("start", F.max("stop").over(preceding_window))
    )
    return trimmed.filter(F.col("stop") > F.col("start"))


def daily_peak_concurrency(daily_intervals: DataFrame) -> DataFrame:
    """Return, per ``day``, the ``peak`` number of concurrent intervals, the time it was first
    reached as ``peak_at``, and the total duration of the intervals in ``seconds``.

    Starts and stops are netted per timestamp, and a running sum is computed within each minute.
    The task for a day then only has to accumulate the per-minute totals.
    """
    boundary_events = F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("stop").alias("moment"), F.lit(-1).alias("step")),
    )
    net_deltas = (
        daily_intervals.select("day", F.inline(boundary_events))
        .groupBy("day", "moment")
        .agg(F.sum("step").alias("step"))
    )

    minute_window = Window.partitionBy("day", "minute").orderBy("moment")
    seconds_since_midnight = seconds_between(start_of_day("day"), "moment").cast(
        "decimal(11,6)"
    )
    minute_stats = (
        net_deltas.withColumn("minute", time_bucket("moment", SECONDS_PER_MINUTE))
        .withColumn("level", F.sum("step").over(minute_window))
        .groupBy("day", "minute")
        .agg(
            F.sum("step").alias("step"),
            F.min(F.struct((-F.col("level")).alias("depth"), "moment")).alias("top"),
            F.sum(-F.col("step") * seconds_since_midnight).alias("seconds"),
        )
    )
    starting_concurrency = F.sum("step").over(
        Window.partitionBy("day").orderBy("minute")
    ) - F.col("step")
    return (
        minute_stats.withColumn("level", starting_concurrency - F.col("top.depth"))
        .groupBy("day")
        .agg(
            F.max("level").alias("peak"),
            F.min_by("top.moment", F.struct(-F.col("level"), "minute")).alias(
                "peak_at"
            ),
            F.sum("seconds").alias("seconds"),
        )
    )
