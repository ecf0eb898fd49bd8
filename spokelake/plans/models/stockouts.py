"""Predict whether a station will be out of bikes at its next poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import POLL_KEY, readings
from spokelake.functions.columns import all_not_null
from spokelake.functions.times import timestamp_ntz_literal
from spokelake.operators.sequences import with_lag_lead
from spokelake.plans.models.learning import fit_logistic_regression
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

TEST_FROM = "2023-06-25"


def predict_stockouts(status_df: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Predict ``empty_probability`` for readings from ``test_from`` on that have a next reading.

    Features come from the current and previous readings. The model is trained only on readings
    whose label was known before ``test_from``. ``next_empty`` holds the actual outcome.
    """
    lag_lead_df = with_lag_lead(
        readings(status_df),
        ["stationid"],
        ["polled_at"],
        previous=["free_bikes"],
        following=["polled_at", "free_bikes"],
    )
    labeled_df = materialize(
        lag_lead_df.filter(all_not_null("next_polled_at")).withColumn(
            "next_empty", F.col("next_free_bikes") == 0
        )
    )

    bikes = F.col("free_bikes")
    previous_bikes = F.coalesce("previous_free_bikes", "free_bikes")
    features = [
        bikes == 0,
        bikes == 1,
        bikes == 2,
        F.log1p(bikes),
        F.least(bikes, F.lit(10)),
        F.log1p(previous_bikes) - F.log1p(bikes),
        (bikes == 0) & (previous_bikes == 0),
        (bikes == 0) & (F.col("empty_slots") == 0),
    ]
    split_time = timestamp_ntz_literal(test_from)
    probability = fit_logistic_regression(
        labeled_df.filter(F.col("next_polled_at") < split_time),
        features,
        F.col("next_empty"),
    )
    return labeled_df.filter(F.col("polled_at") >= split_time).select(
        *POLL_KEY, "free_bikes", "next_empty", probability.alias("empty_probability")
    )


def station_stockout_model(spark: SparkSession, source: str) -> DataFrame:
    """Train a model to predict stockouts at a station's next poll, and score the last six days."""
    return predict_stockouts(read_table(spark, source, "station_status"))
