"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import ROUTE_KEY, open_lake
from spokelake.functions.columns import all_not_null
from spokelake.sinks.lake import CANONICAL
from spokelake.sources.tables import read_table

# 2^13 registers give a standard error of about 1 percent.
HLL_REGISTER_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001
HEAVY_HITTER_MIN_SHARE = 0.001

_TRACKED_ITEMS_PER_HEAVY_HITTER = 20
_MERGE_TASKS = 256


def build_monthly_bike_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of ``bikes`` per start station and month."""
    return (
        trips.filter(all_not_null("startstationid", "bikeid"))
        .groupBy("startstationid", "load_period")
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg("bikeid", HLL_REGISTER_BITS).alias("bikes"),
        )
    )


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate each station's monthly and overall (``all``) distinct bikes from sketches alone."""
    station_totals = sketches.groupBy("startstationid").agg(
        F.lit("all").alias("load_period"),
        F.sum("trip_count").alias("trip_count"),
        F.hll_union_agg("bikes").alias("bikes"),
    )
    return (
        sketches.unionByName(station_totals)
        .withColumn("bike_estimate", F.hll_sketch_estimate("bikes"))
        .drop("bikes")
    )


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trip duration per start station, within 0.1 percent rank error."""
    estimates = F.percentile_approx(
        "tripduration", list(QUANTILES.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    return (
        trips.filter(all_not_null("startstationid") & (F.col("tripduration") > 0))
        .groupBy("startstationid")
        .agg(
            F.count("*").alias("trip_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitter_routes(
    trips: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find every route with at least ``min_share`` of the trips, using a frequent-items sketch.

    The sketch overestimates by less than a fifth of that share and never underestimates, so no
    heavy hitter is missed. Per-task sketches are merged in two stages to keep each merge small.
    """
    max_heavy_hitters = round(1 / min_share)
    max_items_tracked = F.lit(_TRACKED_ITEMS_PER_HEAVY_HITTER * max_heavy_hitters)
    route = F.concat_ws(" ", *ROUTE_KEY)
    partial_sketches = (
        trips.filter(all_not_null(*ROUTE_KEY))
        .withColumn("group", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_accumulate", route, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("trips"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than a row with no sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("trips").alias("total_trips"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * max_heavy_hitters)
    )
    station_ids = F.split("item", " ").cast("array<bigint>")
    return (
        merged_sketch.select(F.inline(top_k), "total_trips")
        .filter(F.col("count") * max_heavy_hitters >= F.col("total_trips"))
        .select(
            *[station_ids[index].alias(name) for index, name in enumerate(ROUTE_KEY)],
            F.col("count").alias("trip_estimate"),
            "total_trips",
        )
    )


def approx_distinct_bikes(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate the distinct bikes leaving each station."""
    sketches = build_monthly_bike_sketches(read_table(spark, source, "trips"))
    return estimate_distinct_bikes(
        open_lake(spark, root).write(sketches, CANONICAL, "bike_sketches")
    )


def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and the upper percentiles of trip duration at every start station."""
    return estimate_duration_quantiles(read_table(spark, source, "trips"))


def approx_heavy_routes(spark: SparkSession, source: str) -> DataFrame:
    """Find routes with at least 0.1 percent of all trips, without counting every station pair."""
    return find_heavy_hitter_routes(read_table(spark, source, "trips"))
