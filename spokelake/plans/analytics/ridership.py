"""Ridership analytics by date, rider segment, station and route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    VALID_AGE_RANGE,
    ROUTE_KEY,
    rider_age,
    trip_duration_seconds,
    trip_ends,
    trip_distance_metres,
)
from spokelake.functions.columns import all_not_null
from spokelake.functions.times import start_of_day
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import lower_median, top_per_key
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

ROUTES_PER_STATION = 5


def _aggregate_per_bike(trips: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate trips by group and bike, so distinct bike counts are spread across tasks."""
    return trips.groupBy(*group_cols, "bikeid").agg(
        F.count("*").alias("trips"),
        F.sum(trip_duration_seconds()).alias("seconds"),
        F.count(trip_duration_seconds()).alias("timed"),
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.sum("trips").alias("trip_count"),
        F.count("bikeid").alias("bike_count"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
    ]


def compute_daily_ridership(trips: DataFrame) -> DataFrame:
    """Compute trips, bikes, mean duration and rolling 7-day trips per start date and user type."""
    dated_trips = trips.filter(all_not_null("starttime")).withColumn(
        "trip_date", F.to_date("starttime")
    )
    daily_usage = (
        _aggregate_per_bike(dated_trips, "trip_date", "usertype")
        .groupBy("trip_date", "usertype")
        .agg(*_usage_aggregates())
    )
    window_7d = (
        Window.partitionBy("usertype")
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-6, 0)
    )
    return daily_usage.withColumn("trips_7d", F.sum("trip_count").over(window_7d))


def build_segment_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trips, bikes and mean duration by user type, gender and age decade."""
    dimensions = {
        "usertype": F.when(
            F.col("usertype").isin("Subscriber", "Customer"), F.col("usertype")
        ),
        "gender": F.when(F.col("gender").isin(1, 2), F.col("gender")),
        "age_decade": F.when(
            rider_age().between(*VALID_AGE_RANGE), rider_age() - rider_age() % 10
        ),
    }
    segmented_trips = trips.withColumns(
        {
            name: F.coalesce(value.cast("string"), F.lit("unknown"))
            for name, value in dimensions.items()
        }
    )
    # Subtotals expand each row into eight, so pre-aggregate the trips first.
    with_subtotals = _aggregate_per_bike(segmented_trips, *dimensions)
    for name in dimensions:
        with_subtotals = with_subtotals.withColumn(
            name, F.explode(F.array(name, F.lit("all")))
        )
    per_bike = with_subtotals.groupBy(*dimensions, "bikeid").agg(
        *[F.sum(name).alias(name) for name in ("trips", "seconds", "timed")]
    )
    return per_bike.groupBy(*dimensions).agg(*_usage_aggregates())


def compute_hourly_flow(trips: DataFrame) -> DataFrame:
    """Compute hourly departures, arrivals and cumulative net flow since midnight per station."""
    hourly_counts = (
        trip_ends(trips, "time")
        .filter(all_not_null("stationid", "time"))
        .groupBy(
            "stationid", F.to_date("time").alias("day"), F.hour("time").alias("hour")
        )
        .agg(
            F.count_if("departs").alias("departures"),
            F.count_if(~F.col("departs")).alias("arrivals"),
        )
    )
    net_flow = F.col("arrivals") - F.col("departures")
    return hourly_counts.select(
        "stationid",
        F.timestamp_add("HOUR", "hour", start_of_day("day")).alias("hour_start"),
        "departures",
        "arrivals",
        net_flow.alias("net"),
        F.sum(net_flow)
        .over(Window.partitionBy("stationid", "day").orderBy("hour"))
        .alias("day_balance"),
    )


def find_busiest_routes(
    trips: DataFrame, routes_per_station: int = ROUTES_PER_STATION
) -> DataFrame:
    """Return each station's top destinations with trip share, median duration and mean distance.

    The exact median is expensive, so it is only computed for the top routes.
    """
    route_key = list(ROUTE_KEY)
    valid_trips = trips.filter(all_not_null(*route_key))
    route_stats = materialize(
        valid_trips.groupBy(*route_key).agg(
            F.count("*").alias("trip_count"),
            F.avg(trip_distance_metres()).alias("mean_metres"),
        )
    )
    departures = route_stats.groupBy("startstationid").agg(
        F.sum("trip_count").alias("departures")
    )
    ranked_routes = top_per_key(
        route_stats,
        ["startstationid"],
        [F.desc("trip_count"), "endstationid"],
        routes_per_station,
        "route_rank",
    )
    top_routes_lookup = LookupTable.of(ranked_routes.join(departures, "startstationid"))

    top_route_trips = top_routes_lookup.join(
        valid_trips.filter(F.col("tripduration") > 0), route_key, "left_semi"
    )
    medians = lower_median(
        top_route_trips.groupBy(*route_key, "tripduration").count(),
        route_key,
        "tripduration",
    )
    return top_routes_lookup.rows.join(medians, route_key, "left").select(
        "startstationid",
        "route_rank",
        "endstationid",
        "trip_count",
        (F.col("trip_count") / F.col("departures")).alias("share"),
        F.col("median").alias("median_duration"),
        "mean_metres",
    )


def daily_ridership(spark: SparkSession, source: str) -> DataFrame:
    """Report daily trips, bikes used, mean duration and a rolling 7-day total per user type."""
    return compute_daily_ridership(read_table(spark, source, "trips"))


def rider_segment_cube(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the trips for every combination of user type, gender and age decade."""
    return build_segment_cube(read_table(spark, source, "trips"))


def station_hourly_flow(spark: SparkSession, source: str) -> DataFrame:
    """Report the hourly net inflow or outflow of bikes at each station."""
    return compute_hourly_flow(read_table(spark, source, "trips"))


def top_routes(spark: SparkSession, source: str) -> DataFrame:
    """List the five most frequent destinations for each station."""
    return find_busiest_routes(read_table(spark, source, "trips"))
