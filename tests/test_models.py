"""Tests for model accuracy on held-out data and for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokelake import sql
from spokelake.functions.times import timestamp_ntz_literal
from spokelake.plans.models import anomalies, demand, rides, stockouts
from spokelake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    query,
    records,
    to_sorted_tuples,
    write_tables,
)

MODELS = {
    rides.trip_duration_model: ("predicted_seconds", 60, 7200),
    rides.usertype_classifier: ("customer_probability", 0, 1),
    stockouts.station_stockout_model: ("empty_probability", 0, 1),
    demand.station_demand_forecast: ("predicted", 0, math.inf),
    demand.station_usage_clusters: ("squared_distance", 0, 2),
    anomalies.trip_anomaly_scores: ("score", 0, math.inf),
}


@pytest.fixture
def trips(spark, sample):
    return read_table(spark, sample, "trips")


def overwrite_column_from_day(trips_df, start_day, column_name, value):
    """Set ``column_name`` to ``value`` for trips that start on or after ``start_day``."""
    return trips_df.withColumn(
        column_name,
        F.when(F.col("starttime") >= timestamp_ntz_literal(start_day), value).otherwise(
            F.col(column_name)
        ),
    )


def area_under_roc(scores, labels):
    positives = np.asarray(scores)[labels][:, None]
    negatives = np.asarray(scores)[~labels]
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def test_duration_model_beats_median_baseline_without_test_set_leakage(
    spark, sample, trips
):
    valid_trips_sql = f"""FROM ({sql.load_statement("located_trips")})
        WHERE is_located AND tripduration BETWEEN 60 AND 7200"""
    ((median,),) = to_sorted_tuples(
        query(
            sample,
            f"SELECT median(tripduration) {valid_trips_sql} AND starttime < '2023-06-17'",
        )
    )
    scored_df = rides.trip_duration_model(spark, sample)
    expected_sql = f"SELECT {', '.join(scored_df.columns[:-1])} {valid_trips_sql} AND starttime >= '2023-06-17'"
    assert_same_rows(scored_df.drop("predicted_seconds"), query(sample, expected_sql))
    actual, predicted = np.array(
        to_sorted_tuples(scored_df.select("tripduration", "predicted_seconds"))
    ).T
    assert np.abs(predicted - actual).mean() < 0.6 * np.abs(median - actual).mean()

    masked_duration = F.when(F.col("tripduration").between(60, 7200), 61)
    rescored_df = rides.predict_durations(
        overwrite_column_from_day(trips, "2023-06-17", "tripduration", masked_duration)
    )
    assert_same_rows(
        *[
            df.select("bikeid", "starttime", "predicted_seconds")
            for df in (scored_df, rescored_df)
        ]
    )


def test_usertype_classifier_identifies_customers_without_label_age_or_gender(
    spark, sample, trips
):
    scored_df = rides.usertype_classifier(spark, sample)
    expected_sql = """SELECT bikeid, starttime, startstationid, usertype FROM trips
        WHERE starttime >= '2023-06-17'
           OR starttime IS NOT NULL AND coalesce(usertype, '') NOT IN ('Customer', 'Subscriber')"""
    assert_same_rows(
        scored_df.drop("customer_probability"), query(sample, expected_sql)
    )
    labelled_rows = [
        row
        for row in records(scored_df)
        if row["usertype"] in ("Customer", "Subscriber")
    ]
    labels = np.array([row["usertype"] == "Customer" for row in labelled_rows])
    assert (
        area_under_roc([row["customer_probability"] for row in labelled_rows], labels)
        > 0.8
    )

    masked_df = overwrite_column_from_day(
        trips, "2023-06-17", "usertype", "Customer"
    ).withColumns({"birthyear": F.lit(0), "gender": F.lit(0)})
    columns = ["bikeid", "starttime", "customer_probability"]
    assert_same_rows(
        rides.predict_customers(masked_df).select(*columns), scored_df.select(*columns)
    )


def test_stockout_model_beats_baselines_without_lookahead(spark, sample):
    labelled_sql = f"""SELECT stationid, polled_at, free_bikes, lead(free_bikes) OVER w = 0 AS next_empty,
        lead(polled_at) OVER w AS next_at FROM ({sql.load_statement('station_readings')})
        WINDOW w AS (PARTITION BY stationid ORDER BY polled_at) QUALIFY next_at IS NOT NULL"""
    ((base_rate,),) = to_sorted_tuples(
        query(
            sample,
            f"SELECT avg(next_empty::INT) FROM ({labelled_sql}) WHERE next_at < '2023-06-25'",
        )
    )
    scored_df = stockouts.station_stockout_model(spark, sample)
    expected_sql = f"SELECT * EXCLUDE (next_at) FROM ({labelled_sql}) WHERE polled_at >= '2023-06-25'"
    assert_same_rows(scored_df.drop("empty_probability"), query(sample, expected_sql))
    free_bikes, labels, probabilities = np.array(
        to_sorted_tuples(scored_df.select(*scored_df.columns[2:]))
    ).T
    baseline_brier_scores = [
        np.mean((prediction - labels) ** 2)
        for prediction in (base_rate, free_bikes == 0)
    ]
    assert np.mean((probabilities - labels) ** 2) < 0.95 * min(baseline_brier_scores)

    is_before_cutoff = F.col("polled_at") < timestamp_ntz_literal("2023-06-27")
    status_df = read_table(spark, sample, "station_status")
    masked_df = status_df.withColumn(
        "free_bikes",
        F.when(
            is_before_cutoff | (F.col("free_bikes") < 0), F.col("free_bikes")
        ).otherwise(0),
    )
    pre_cutoff_dfs = [
        df.filter(is_before_cutoff).drop("next_empty")
        for df in (scored_df, stockouts.predict_stockouts(masked_df))
    ]
    assert set(
        to_sorted_tuples(pre_cutoff_dfs[0].select("stationid", "polled_at"))
    ) == set(to_sorted_tuples(pre_cutoff_dfs[1].select("stationid", "polled_at")))
    assert_same_rows(*pre_cutoff_dfs)


def test_demand_forecast_beats_mean_baseline_without_lookahead(spark, sample, trips):
    forecast_df = demand.station_demand_forecast(spark, sample)
    hourly_grid_sql = """
        WITH known AS (
            SELECT startstationid AS stationid, count(*) / 2016 AS flat,
                   range(TIMESTAMP '2023-06-24', TIMESTAMP '2023-07-01', INTERVAL 1 HOUR) AS hours
            FROM trips
            WHERE stationid IS NOT NULL AND starttime >= '2023-04-01' AND starttime < '2023-06-24'
            GROUP BY stationid)
        SELECT stationid, hour_start, count(starttime) AS actual, flat
        FROM (SELECT *, unnest(hours) AS hour_start FROM known)
        LEFT JOIN trips ON startstationid = stationid AND date_trunc('hour', starttime) = hour_start
        GROUP BY ALL"""
    expected = query(sample, hourly_grid_sql)
    assert_same_rows(forecast_df.drop("predicted"), expected.drop_columns("flat"))
    squared_errors = [
        sum((row[3] - row[2]) ** 2 for row in to_sorted_tuples(rows))
        for rows in (forecast_df, expected)
    ]
    assert squared_errors[0] < 0.95 * squared_errors[1]

    train_only_forecast_df = demand.forecast_week(
        trips.filter(F.to_date("starttime") < date(2023, 6, 24))
    )
    assert_same_rows(train_only_forecast_df.drop("actual"), forecast_df.drop("actual"))


def compute_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 3, replace=False)
    for _ in range(30):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
        )
    return distances.min(axis=1).sum()


def test_usage_clustering_converges_and_is_deterministic(trips):
    profiles_df = demand.build_hourly_profiles(trips)
    rows = records(demand.cluster_profiles(profiles_df))
    points, clusters = (
        np.array([row[name] for row in rows]) for name in ("profile", "cluster")
    )
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).all()
    assert [row["squared_distance"] for row in rows] == pytest.approx(
        distances.min(axis=1)
    )
    assert distances.min(axis=1).sum() < 1.02 * min(
        compute_k_means_cost(points, seed) for seed in range(100)
    )
    assert [row["peak_hour"] for row in rows] == points.argmax(axis=1).tolist()

    repartitioned_rows = records(demand.cluster_profiles(profiles_df.repartition(5)))
    assert {row["stationid"]: row["cluster"] for row in repartitioned_rows} == {
        row["stationid"]: row["cluster"] for row in rows
    }


@pytest.mark.parametrize(
    "hours, clusters", [([8, 8, 8], 1), ([8, 8, 17], 2), ([8] * 30 + [9, 17], 3)]
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours, clusters):
    departures = [
        {
            "startstationid": station_id,
            "starttime": at("2023-06-01") + timedelta(hours=hour),
        }
        for station_id, hour in enumerate(hours)
    ]
    profiles_df = demand.build_hourly_profiles(
        create_df(spark, "trips", departures * 20 + [{"startstationid": 99}])
    )
    actual = to_sorted_tuples(
        demand.cluster_profiles(profiles_df).select("cluster", "squared_distance")
    )
    assert len(actual) == len(hours) and set(actual) == {
        (cluster, 0.0) for cluster in range(clusters)
    }


def test_anomalies_that_pass_validation_get_highest_scores(trips):
    # Inject one of four synthetic anomalies into about 1% of trips.
    anomaly_bucket = F.pmod(F.xxhash64("bikeid", "starttime"), F.lit(400))
    anomalous_values = {
        "tripduration": F.col("tripduration") * 9,
        "startstationlatitude": F.col("startstationlatitude") + 0.5,
        "starttime": F.expr("starttime - INTERVAL 400 DAYS"),
        "birthyear": F.lit(1930),
    }
    injected_df = trips.withColumn("fault", anomaly_bucket).withColumns(
        {
            name: F.when(F.col("fault") == n, value).otherwise(F.col(name))
            for n, (name, value) in enumerate(anomalous_values.items())
        }
    )
    scored_rows = records(anomalies.score_anomalies(injected_df))
    assert len(scored_rows) == trips.count()
    buckets, scores = (
        np.array([row[name] for row in scored_rows]) for name in ("fault", "score")
    )
    for bucket, component in enumerate(["duration", "route", "hour", "rider"]):
        component_scores = np.array([row[f"{component}_score"] for row in scored_rows])
        mask = (buckets == bucket) | (buckets >= len(anomalous_values))
        assert area_under_roc(component_scores[mask], buckets[mask] == bucket) > 0.95
    assert area_under_roc(scores, buckets < len(anomalous_values)) > 0.95


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_scores_stay_in_range_on_edge_cases_and_without_training_data(
    spark, awkward, tmp_path, model
):
    score_column, min_score, max_score = MODELS[model]
    coordinates = dict.fromkeys(
        [
            "startstationlatitude",
            "startstationlongitude",
            "endstationlatitude",
            "endstationlongitude",
        ],
        1.0,
    )
    holdout_only_source = write_tables(
        tmp_path,
        trips=[
            {
                "load_period": "202306",
                "starttime": at("2023-06-29"),
                "tripduration": 99,
                **coordinates,
            }
        ],
        station_status=[
            {
                "stationid": 1,
                "polled_at": at(f"2023-06-2{n}"),
                "free_bikes": 1,
                "empty_slots": 1,
            }
            for n in (7, 8)
        ],
    )
    for source in (awkward, holdout_only_source):
        assert all(
            min_score <= value <= max_score
            for (value,) in to_sorted_tuples(model(spark, source).select(score_column))
        )
