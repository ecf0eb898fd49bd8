"""Ride-level models: duration regression and user type classification."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    ROUTE_KEY,
    TRIP_KEY,
    has_valid_positions,
    rider_age,
    trip_duration_seconds,
    trip_distance_metres,
)
from spokelake.functions.columns import all_not_null
from spokelake.functions.times import is_weekend, timestamp_ntz_literal
from spokelake.operators.lookup import LookupTable
from spokelake.plans.models.learning import (
    fit_linear_regression,
    fit_logistic_regression,
)
from spokelake.sources.tables import read_table

TRAIN_BEFORE = "2023-06-17"
MODELLED_DURATION_RANGE_SECONDS = (60, 7200)

# Below this distance a ride is a loop, whose length can't be inferred from the station positions.
_MIN_RIDE_METRES = 30
# Above this distance a position is invalid, and the outlier would distort the fit.
_MAX_RIDE_METRES = 50_000
_TYPICAL_SECONDS = 600
_TYPICAL_SPEED = 3.0
# At this many trips, a station's own customer share weighs as much as the prior.
_PRIOR_TRIPS = 20


def _is_rush_hour() -> Column:
    hour = F.hour("starttime")
    return ~is_weekend("starttime") & (hour.between(7, 9) | hour.between(16, 18))


def _is_plausible_ride() -> Column:
    return F.col("metres").between(_MIN_RIDE_METRES, _MAX_RIDE_METRES)


def _clamp_duration(seconds: Column) -> Column:
    min_seconds, max_seconds = MODELLED_DURATION_RANGE_SECONDS
    return F.least(F.greatest(seconds, F.lit(min_seconds)), F.lit(max_seconds))


def predict_durations(trips: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Train on rides before ``train_before`` and return the rest with ``predicted_seconds``.

    Duration errors are multiplicative rather than additive, so the model is linear in log duration
    and predicts the median, which minimises the absolute error. It uses distances rather than
    station ids, so it needs no lookup table and generalises to unseen stations.
    """
    is_modelled = (
        F.col("tripduration").between(*MODELLED_DURATION_RANGE_SECONDS)
        & has_valid_positions()
    )
    rides = trips.filter(is_modelled).withColumn("metres", trip_distance_metres())
    is_loop = F.col("metres") < _MIN_RIDE_METRES
    is_customer = F.lower("usertype") == "customer"
    log_km = F.when(_is_plausible_ride(), F.log(F.col("metres") / 1000))
    features = [
        log_km,
        F.pow(log_km, 2),
        is_loop,
        is_customer,
        is_customer & is_loop,
        is_customer.cast("int") * log_km,
        is_weekend("starttime"),
        _is_rush_hour(),
        F.when(rider_age().between(10, 90), (rider_age() - 40) / 10),
        F.col("gender") == 2,
    ]
    is_training = F.col("starttime") < timestamp_ntz_literal(train_before)
    log_seconds = fit_linear_regression(
        rides.filter(is_training),
        features,
        F.log("tripduration"),
        math.log(_TYPICAL_SECONDS),
    )
    predicted_seconds = _clamp_duration(F.exp(log_seconds))
    return (
        rides.filter(~is_training)
        .withColumn("predicted_seconds", predicted_seconds)
        .drop("metres")
    )


def predict_customers(trips: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Return ``customer_probability`` for unlabelled rides and rides from ``train_before`` on.

    The model is trained on the time, location and speed of earlier labelled rides. Birth year and
    gender are excluded: casual customers don't provide them, so they would leak the label.
    """
    is_customer = F.col("usertype") == "Customer"
    is_training = F.coalesce(
        F.col("usertype").isin("Customer", "Subscriber")
        & (F.col("starttime") < timestamp_ntz_literal(train_before)),
        F.lit(False),
    )
    rides = trips.filter(all_not_null("starttime"))
    station_stats = LookupTable.of(
        rides.filter(is_training)
        .groupBy("startstationid")
        .agg(F.count("*").alias("rides"), F.count_if(is_customer).alias("customers")),
        share=F.try_divide(F.sum("customers"), F.sum("rides")),
    )
    rides = station_stats.join(rides, "startstationid").withColumn(
        "metres", trip_distance_metres()
    )

    # Use leave-one-out target encoding, or a station's share would leak each training ride's label.
    prior = station_stats.metrics["share"] or 0.0
    left_out_count = is_training.cast("int")
    other_customers = F.col("customers") - F.when(
        is_training & is_customer, 1
    ).otherwise(0)
    station_encoding = (other_customers + _PRIOR_TRIPS * prior) / (
        F.col("rides") - left_out_count + _PRIOR_TRIPS
    ) - prior

    seconds = F.when(
        trip_duration_seconds().isNotNull(), _clamp_duration(F.col("tripduration"))
    )
    hour = F.hour("starttime")
    features = [
        F.log(seconds / _TYPICAL_SECONDS),
        F.when(_is_plausible_ride(), F.log(F.col("metres") / seconds / _TYPICAL_SPEED)),
        F.col("startstationid") == F.col("endstationid"),
        is_weekend("starttime"),
        _is_rush_hour(),
        hour.between(10, 15),
        ~hour.between(7, 20),
        station_encoding,
    ]
    probability = fit_logistic_regression(
        rides.filter(is_training), features, is_customer
    )
    return rides.filter(~is_training).select(
        *trips.columns, probability.alias("customer_probability")
    )


def trip_duration_model(spark: SparkSession, source: str) -> DataFrame:
    """Train the ride duration model and score the last two weeks of trips."""
    scored_df = predict_durations(read_table(spark, source, "trips"))
    return scored_df.select(*TRIP_KEY, *ROUTE_KEY, "tripduration", "predicted_seconds")


def usertype_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Classify recent and unlabelled trips as casual customer or subscriber by riding behaviour."""
    scored_df = predict_customers(read_table(spark, source, "trips"))
    return scored_df.select(
        *TRIP_KEY, "startstationid", "usertype", "customer_probability"
    )
