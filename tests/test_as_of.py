"""Tests for the results and shuffle behaviour of the as-of join."""

from datetime import timedelta

import pytest

from spokelake.operators.asof import join_as_of
from spokelake.operators.lookup import ROWS_PER_SALT_CONF
from tests.support import (
    NO_BROADCAST_CONF,
    NO_COALESCE_CONF,
    at,
    create_df,
    sort_rows,
    settings,
    to_sorted_tuples,
)

START = at("2023-06-10")
TOLERANCE = timedelta(hours=6)
SALTING_CONF = {ROWS_PER_SALT_CONF: "20"}


def hour(number):
    return START + timedelta(hours=number)


def joined(spark, events, observations):
    return join_as_of(
        create_df(spark, "key int, time timestamp_ntz, name string", events),
        create_df(spark, "key bigint, seen timestamp_ntz, value int", observations),
        ["key"],
        "time",
        "seen",
        TOLERANCE.seconds,
    )


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of rows written by each shuffle in its plan."""
    df.collect()

    def collect_shuffle_counts(node):
        if node.nodeName().endswith("QueryStage"):
            return collect_shuffle_counts(node.plan())
        children = node.children()
        counts = [
            n
            for i in range(children.size())
            for n in collect_shuffle_counts(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    return collect_shuffle_counts(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )


@pytest.mark.parametrize(
    "options", [{}, SALTING_CONF, NO_BROADCAST_CONF], ids=["plain", "crowds", "salted"]
)
def test_keeps_all_events_and_joins_latest_observation_within_tolerance(spark, options):
    observations = [
        (1, hour(2), 5),
        (1, hour(3), None),
        (1, hour(23), 7),
        (2, hour(100), 8),
    ]
    observations += [(None, hour(2), 9), (1, None, 9)]
    times = [None, hour(9) + timedelta(microseconds=1)]
    times += map(hour, (-500, 1, 2, 3, 9, 23, 24, 29, 30, 60, 100, 500))
    events = [
        (key, time, name)
        for key in (1, 2, None)
        for time in times
        for name in ("a", None)
    ]
    events += [(1, hour(offset), "copy") for offset in (1, 4, 12)] * 30

    def get_latest_observation(key, time):
        candidates = [
            (obs_time, value)
            for obs_key, obs_time, value in observations
            if None not in (key, time, obs_time)
            and obs_key == key
            and time - TOLERANCE <= obs_time <= time
        ]
        return max(candidates, default=(None, None))

    with settings(spark, options):
        joined_df = joined(spark, events, observations)
        assert to_sorted_tuples(joined_df) == sort_rows(
            (*event, *get_latest_observation(*event[:2])) for event in events
        )
    assert joined_df.columns == ["key", "time", "name", "seen", "value"]
    assert dict(joined_df.dtypes)["key"] == "int"


def test_handles_empty_input_on_either_side(spark):
    assert to_sorted_tuples(joined(spark, [(1, START, "a")], [])) == [
        (1, START, "a", None, None)
    ]
    assert to_sorted_tuples(joined(spark, [], [(1, START, 5)])) == []


def test_shuffles_only_matchable_events_and_only_once(spark):
    matchable_events = [(key, hour(2), "covered") for key in range(50)]
    unmatchable_events = [(key, hour(-500), "early") for key in range(300)] + [
        (None, hour(2), "keyless")
    ] * 300
    observations = [(key, hour(1), key) for key in range(10)]
    assert count_shuffled_rows(
        joined(spark, matchable_events + unmatchable_events, observations)
    ) == [60]


def test_hot_key_events_at_same_timestamp_are_not_shuffled_to_one_task(spark):
    events = [(0, hour(2), str(i)) for i in range(500)] + [(1, hour(2), "alone")]
    with settings(spark, SALTING_CONF | NO_COALESCE_CONF):
        assert count_shuffled_rows(
            joined(spark, events, [(0, hour(1), 5), (1, hour(1), 6)])
        ) == [2]
