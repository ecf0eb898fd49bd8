"""Data quality checks for published trips: validation rules, column profiles and drift."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    VALID_AGE_RANGE,
    ROUTE_KEY,
    TRIP_COLUMNS,
    has_valid_positions,
    open_lake,
    rider_age,
)
from spokelake.functions.columns import all_not_null, typed_literal, sum_or_zero
from spokelake.functions.times import epoch_seconds
from spokelake.operators.value_counts import VALUE_COLUMN_TYPES, value_counts
from spokelake.sinks.lake import CANONICAL, Lake
from spokelake.sources.tables import read_table
from spokelake.workspace import run_concurrently

DRIFT_FEATURES = ("usertype", "gender", "birthyear", "startstationid", "start_hour")


def trip_validation_rules() -> dict[str, Column]:
    """Return each rule's violation condition by name. A null result is not a violation."""
    duration = F.col("tripduration")
    return {
        "no_duration": duration.isNull(),
        "no_time": ~all_not_null("starttime", "stoptime"),
        "no_id": ~all_not_null("bikeid", *ROUTE_KEY),
        "not_positive": duration <= 0,
        "stop_before_start": F.col("stoptime") < F.col("starttime"),
        "duration_mismatch": F.expr(
            "abs(stoptime - starttime - tripduration * INTERVAL 1 SECOND) > INTERVAL 60 SECONDS"
        ),
        "bad_position": ~has_valid_positions(),
        "odd_age": ~rider_age().between(*VALID_AGE_RANGE),
    }


def validate_and_publish(
    df: DataFrame, rules: dict[str, Column], lake: Lake, name: str
) -> DataFrame:
    """Publish the valid rows; quarantine and return the rest with their ``broken_rules``."""
    violations = F.concat_ws(
        ",", *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    is_valid = ~F.coalesce(reduce(or_, rules.values()), F.lit(False))
    _, rejected_df = run_concurrently(
        lake.spark,
        lambda: lake.write(df.filter(is_valid), CANONICAL, name),
        lambda: lake.quarantine(
            df.filter(~is_valid).withColumn("broken_rules", violations), name
        ),
    )
    return rejected_df


def profile_columns(trips_df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and min/max per month and column.

    Min/max uses the value for numbers, epoch seconds for timestamps and the length for strings.
    All metrics are derived from value counts, which distributes each month across all tasks.
    """
    is_null = F.expr(
        " AND ".join(f"{value_column} IS NULL" for value_column in VALUE_COLUMN_TYPES)
    )
    numeric_value = F.coalesce(
        F.col("whole").cast("double"),
        F.when(~F.isnan("fraction"), F.col("fraction")),
        epoch_seconds("moment").cast("double"),
        F.char_length("text").cast("double"),
    )
    counts_df = value_counts(trips_df, ["load_period"], TRIP_COLUMNS)
    return counts_df.groupBy("load_period", "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def compute_monthly_drift(trips_df: DataFrame) -> DataFrame:
    """Compute the total variation distance from the previous month, per month and feature, and
    count the values that appeared or disappeared. Null counts as a value."""
    row_counts = dict(trips_df.groupBy("load_period").count().collect())
    months = sorted(row_counts)

    def lookup_by_month(mapping: dict[str, object], value_type: str) -> Column:
        return F.try_element_at(
            typed_literal(mapping, f"map<string,{value_type}>"), "load_period"
        )

    features_df = trips_df.withColumn("start_hour", F.hour("starttime"))
    counts_df = value_counts(features_df, ["load_period"], DRIFT_FEATURES).withColumns(
        {
            "share": F.col("count") / lookup_by_month(row_counts, "bigint"),
            "next_period": lookup_by_month(dict(pairwise(months)), "string"),
        }
    )
    # Emit each share twice: as its own month's value, and as the next month's baseline.
    stack_expr = "stack(2, load_period, share, 0D, next_period, 0D, share) AS (load_period, now, before)"
    shares_df = (
        counts_df.selectExpr("column_name AS feature", *VALUE_COLUMN_TYPES, stack_expr)
        .filter(F.col("load_period").isin(months[1:]))
        .groupBy("load_period", "feature", *VALUE_COLUMN_TYPES)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    previous_months = {
        month: previous_month for previous_month, month in pairwise(months)
    }
    return shares_df.groupBy("load_period", "feature").agg(
        lookup_by_month(previous_months, "string").alias("previous_period"),
        F.least(F.sum(F.abs(F.col("now") - F.col("before"))) / 2, F.lit(1.0)).alias(
            "distance"
        ),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("now") == 0).alias("lost_values"),
    )


def trip_rule_validation(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Quarantine parsed trips that fail validation, and return them with the rules they violate."""
    rejected_df = validate_and_publish(
        read_table(spark, source, "trips"),
        trip_validation_rules(),
        open_lake(spark, root),
        "validtrips",
    )
    return rejected_df.select(
        "load_period", "bikeid", "starttime", "tripduration", "broken_rules"
    )


def trip_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of each published month."""
    return profile_columns(read_table(spark, source, "trips"))


def period_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of riders, start hours and stations."""
    return compute_monthly_drift(read_table(spark, source, "trips"))
