"""Tests that job results are unchanged under repeated simulated executor loss."""

import pytest

from spokelake import sql
from spokelake.jobs import discover_jobs
from tests.support import assert_same_rows, query

JOBS = [
    "trip_upsert",
    "feed_gap_report",
    "stream_station_departures",
    "concurrent_publish",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_tolerates_executor_loss(spark, sample, salted, losses, name):
    assert_same_rows(
        discover_jobs()[name](spark, sample), query(sample, sql.load_statement(name))
    )
