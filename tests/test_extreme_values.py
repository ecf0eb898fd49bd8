"""Tests that min/max years, integer type limits and infinities do not cause overflows."""

import math

import pytest

from spokelake import sql
from spokelake.jobs import discover_jobs
from tests.awkward import make_extreme_value_tables
from tests.support import assert_same_rows, query, to_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **make_extreme_value_tables()
    )


@pytest.mark.parametrize(
    "name",
    [
        "trip_rule_validation",
        "trip_column_profile",
        "station_staleness_report",
        "station_daily_availability",
        "trip_start_availability",
        "stream_station_state_changes",
        "stream_refill_matches",
    ],
)
def test_job_matches_reference_sql(spark, extreme, name):
    assert_same_rows(
        discover_jobs()[name](spark, extreme), query(extreme, sql.load_statement(name))
    )


@pytest.mark.parametrize(
    "name, score",
    [("trip_duration_model", "predicted_seconds"), ("trip_anomaly_scores", "score")],
)
def test_model_scores_are_finite(spark, extreme, name, score):
    scores = to_sorted_tuples(discover_jobs()[name](spark, extreme).select(score))
    assert scores and all(math.isfinite(value) for (value,) in scores)
