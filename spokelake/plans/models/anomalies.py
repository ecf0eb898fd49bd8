"""Anomaly scoring for trips, to detect bad records that pass parsing and validation.

Each score component is a surprisal in nats: the logarithm of how much less likely the observation
is than in a typical trip. Components are summed, and the largest is reported as the reason.

``duration``  the duration, against the expected value for the route and rider, and the timestamps
``route``     the start and end positions, against the median positions of those stations
``hour``      the hour and day type for this user type, and the month for this load period
``rider``     the combination of user type, gender and age, within this load period
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    END_POSITION_COLUMNS,
    ROUTE_KEY,
    START_POSITION_COLUMNS,
    STATION_POSITION_COLUMNS,
    TRIP_KEY,
    has_valid_positions,
    rider_age,
    trip_duration_seconds,
    trip_ends,
    trip_distance_metres,
)
from spokelake.functions.geo import distance_metres, is_valid_position
from spokelake.functions.times import is_weekend
from spokelake.operators.lookup import LookupTable
from spokelake.plans.models.learning import fit_linear_regression
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize, run_concurrently

SCORE_COMPONENTS = ("duration", "route", "hour", "rider")

# At this many trips, a route's observed durations weigh as much as the distance-based prior.
_PRIOR_TRIPS = 5
# Baselines are fitted on rides within these bounds, with residuals clipped, so that the anomalies
# themselves don't bias them.
_NORMAL_DURATION_RANGE_SECONDS = (30, 6 * 3600)
_MAX_NORMAL_DISTANCE_METRES = 100_000
_CLIP_THRESHOLD = 1.0
# Residuals are modelled with a Student's t-distribution, whose heavy tails allow for slow rides.
_DEGREES_OF_FREEDOM = 4
_MIN_SPREAD = 0.05
_POSITION_SPREAD_METRES = 50
_CLOCK_SPREAD_SECONDS = 120
# Maps each feature scored by rarity to the grouping columns within which its frequency is measured.
_CONTEXT_COLUMNS = {
    "hour": ["usertype"],
    "month": ["load_period"],
    "rider": ["load_period"],
}


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Add ``expected_seconds``, the component scores, their sum and the ``reason`` to ``trips``."""
    features_df = _extract_features(trips)
    (features_df, route_baselines), station_positions, rarity_scores = run_concurrently(
        trips.sparkSession,
        lambda: _with_route_baselines(features_df),
        lambda: _median_station_positions(trips),
        lambda: _compute_rarity_scores(features_df),
    )
    network_stats = route_baselines.metrics
    enriched_df = _with_displacement(
        route_baselines.join(features_df, "route"), station_positions
    )
    enriched_df = rarity_scores.join(enriched_df, "case")

    expected_log_seconds = F.expr(f"by_distance + offset / (timed + {_PRIOR_TRIPS})")
    spread = F.when(F.col("is_loop"), network_stats["loop_spread"]).otherwise(
        network_stats["ride_spread"]
    )
    duration_mismatch = F.expr(
        "abs(tripduration - cast(stoptime - starttime AS bigint))"
    )
    scores = {
        "duration": _surprisal(
            (F.col("log_seconds") - expected_log_seconds) / spread,
            network_stats["untimed"],
        )
        + _surprisal(F.floor(duration_mismatch / _CLOCK_SPREAD_SECONDS), 0.0),
        "route": _surprisal(
            F.col("displacement") / _POSITION_SPREAD_METRES, network_stats["unplaced"]
        ),
        "hour": F.col("time_rarity"),
        "rider": F.col("rider_rarity"),
    }
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in SCORE_COMPONENTS
    )
    return enriched_df.select(
        *trips.columns,
        F.exp(expected_log_seconds).alias("expected_seconds"),
        *[scores[name].alias(f"{name}_score") for name in SCORE_COMPONENTS],
    ).selectExpr(
        "*",
        " + ".join(f"{name}_score" for name in SCORE_COMPONENTS) + " AS score",
        f"greatest({score_structs}).name AS reason",
    )


def _extract_features(trips: DataFrame) -> DataFrame:
    age_band = F.floor(rider_age() / 5)
    features_df = trips.withColumn("metres", trip_distance_metres()).withColumns(
        {
            "route": F.expr("xxhash64(startstationid, 'to', endstationid)"),
            "is_loop": F.expr("coalesce(startstationid = endstationid, false)"),
            "log_seconds": F.log(trip_duration_seconds()),
            "reach": F.expr(
                f"if(metres < {_MAX_NORMAL_DISTANCE_METRES}, log1p(metres / 100), NULL)"
            ),
            "hour": F.hour("starttime") + 24 * is_weekend("starttime").cast("int"),
            "month": F.trunc(F.to_date("starttime"), "month"),
            "rider": F.xxhash64(
                "usertype", F.lit("gender"), "gender", F.lit("age"), age_band
            ),
        }
    )
    return features_df.withColumn("case", F.xxhash64("load_period", *_CONTEXT_COLUMNS))


def _with_route_baselines(features_df: DataFrame) -> tuple[DataFrame, LookupTable]:
    """Return trips with a predicted log duration (``by_distance``), and per-route residual sums.

    The lookup table's metrics hold the network-wide baselines.
    """
    feature_exprs = [
        "if(is_loop, 0, reach)",
        "reach IS NULL",
        "is_loop",
        "usertype = 'Customer'",
    ]
    training_df = features_df.filter(
        F.col("tripduration").between(*_NORMAL_DURATION_RANGE_SECONDS)
    )
    predicted_log_seconds = fit_linear_regression(
        training_df, [*map(F.expr, feature_exprs)], F.col("log_seconds"), math.log(600)
    )
    features_df = features_df.withColumn("by_distance", predicted_log_seconds)
    residual = "log_seconds - by_distance"
    clipped_residual = f"if(abs({residual}) > {_CLIP_THRESHOLD}, {_CLIP_THRESHOLD} * sign({residual}), {residual})"

    def estimate_stddev(condition: str) -> Column:
        # Convert the mean absolute error to a standard deviation, assuming a normal distribution.
        mean_abs_error = f"try_divide(sum(if({condition}, deviation, 0)), sum(if({condition}, timed, 0)))"
        return F.expr(f"greatest(sqrt(pi() / 2) * {mean_abs_error}, {_MIN_SPREAD}D)")

    def missing_value_surprisal(count_column: str) -> Column:
        return F.expr(
            f"coalesce(ln((sum(trips) + 1) / (sum(trips - {count_column}) + 1)), 0D)"
        )

    route_stats = features_df.groupBy("route").agg(
        F.expr("max(is_loop) AS loops"),
        F.expr("count(*) AS trips"),
        F.expr("count(log_seconds) AS timed"),
        F.expr("count(reach) AS placed"),
        F.expr(f"coalesce(sum({clipped_residual}), 0D) AS offset"),
        F.expr(f"sum(abs({clipped_residual})) AS deviation"),
    )
    return features_df, LookupTable.of(
        route_stats,
        loop_spread=estimate_stddev("loops"),
        ride_spread=estimate_stddev("NOT loops"),
        untimed=missing_value_surprisal("timed"),
        unplaced=missing_value_surprisal("placed"),
    )


def _median_station_positions(trips: DataFrame) -> LookupTable:
    """Return each station's median position, which is robust to a few outliers."""
    endpoints = trip_ends(trips, *STATION_POSITION_COLUMNS).filter(
        is_valid_position(STATION_POSITION_COLUMNS)
    )
    medians = [
        F.percentile_approx(coord, 0.5, 100).alias(coord)
        for coord in STATION_POSITION_COLUMNS
    ]
    return LookupTable.of(endpoints.groupBy("stationid").agg(*medians))


def _with_displacement(trips: DataFrame, station_positions: LookupTable) -> DataFrame:
    """Add ``displacement``, the summed distance in metres from each endpoint to its station."""
    trips = trips.withColumn("displacement", F.when(has_valid_positions(), 0.0))
    for join_key, position_columns in zip(
        ROUTE_KEY, (START_POSITION_COLUMNS, END_POSITION_COLUMNS)
    ):
        endpoint_lookup = station_positions.derive(
            lambda df: df.withColumnRenamed("stationid", join_key)
        )
        displacement = F.col("displacement") + distance_metres(
            position_columns, STATION_POSITION_COLUMNS
        )
        trips = (
            endpoint_lookup.join(trips, join_key)
            .withColumn("displacement", displacement)
            .drop(*STATION_POSITION_COLUMNS)
        )
    return trips


def _compute_rarity_scores(features_df: DataFrame) -> LookupTable:
    """Return rarity scores per ``case``, a combination of load period, hour, month and rider.

    A value's rarity is the log ratio of the most frequent value's count in its context to its own.
    """
    case_counts = materialize(
        features_df.groupBy(
            "case", "load_period", "usertype", *_CONTEXT_COLUMNS
        ).count()
    )
    scored_cases = case_counts
    for feature, context_columns in _CONTEXT_COLUMNS.items():
        join_key = F.struct(*context_columns, feature).alias("key")
        value_counts = case_counts.groupBy(*context_columns, feature).agg(
            F.sum("count").alias("count")
        )
        max_count = F.max("count").over(Window.partitionBy(*context_columns))
        rarities = value_counts.select(
            join_key, F.log(max_count / F.col("count")).alias(f"{feature}_rarity")
        )
        scored_cases = (
            scored_cases.select("*", join_key).join(rarities, "key").drop("key")
        )
    return LookupTable.of(
        scored_cases.selectExpr(
            "case", "hour_rarity + month_rarity AS time_rarity", "rider_rarity"
        )
    )


def _surprisal(scaled_residual: Column, default: float) -> Column:
    nats = (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(F.pow(scaled_residual, 2) / _DEGREES_OF_FREEDOM)
    )
    return F.coalesce(nats, F.lit(default))


def trip_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every published trip by how anomalous it is for its route, hour and rider."""
    score_columns = [f"{name}_score" for name in SCORE_COMPONENTS]
    return score_anomalies(read_table(spark, source, "trips")).select(
        "load_period",
        *TRIP_KEY,
        *ROUTE_KEY,
        "tripduration",
        "expected_seconds",
        *score_columns,
        "score",
        "reason",
    )
