"""Tests that compare the operators with plain Python implementations on data with a skewed key."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from spokelake.operators import sampling
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import lower_median, top_per_key
from spokelake.operators.sequences import (
    find_consecutive_runs,
    with_lag_lead,
    with_row_position,
)
from spokelake.operators.similarity import find_closest_matches
from tests.support import (
    NO_COALESCE_CONF,
    at,
    create_df,
    sort_rows,
    get_query_plan,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END"
    return spark.range(0, 3000, 1, 12).selectExpr(
        f"cast({key_expr} AS int) AS key", "id"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, facts, salted, how):
    lookup_df = create_df(
        spark, "key bigint, label string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    assert to_sorted_tuples(
        LookupTable.of(lookup_df).join(facts, "key", how)
    ) == to_sorted_tuples(facts.join(lookup_df, "key", how))


def test_small_lookup_is_broadcast_without_shuffling_facts(spark, facts):
    plan = get_query_plan(
        LookupTable.of(create_df(spark, "key int", [(0,)])).join(facts, "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_spreads_skewed_key_across_partitions(spark, facts, salted):
    joined_df = LookupTable.of(create_df(spark, "key int", [(0,)])).join(
        facts, "key", "inner"
    )
    with settings(spark, NO_COALESCE_CONF):
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in to_sorted_tuples(
                joined_df.select(F.spark_partition_id())
            )
        )
    assert (
        partition_sizes.total()
        == facts.filter("key = 0").count()
        > 2 * max(partition_sizes.values())
    )


@pytest.fixture(scope="module")
def series():
    """Return (timestamp, value) pairs per key. Some values span many time buckets; others change often."""
    rng, rows_by_key = random.Random(3), {}
    for key, row_count, resample_probability in [
        (1, 600, 0.5),
        (2, 200, 0.02),
        (3, 30, 1.0),
        (4, 1, 0),
    ]:
        timestamp, value, rows_by_key[key] = at("1969-12-30"), 0, []
        for _ in range(row_count):
            timestamp += timedelta(seconds=rng.choice([0.5, 600, 3600, 3600, 200_000]))
            value = (
                rng.choice([0, 1, None])
                if rng.random() < resample_probability
                else value
            )
            rows_by_key[key].append((timestamp, value))
    return rows_by_key


def series_to_df(spark, series):
    rows = [(key, *row) for key, entries in series.items() for row in entries]
    return create_df(spark, "key int, at timestamp_ntz, value int", rows)


@pytest.mark.parametrize("slice_seconds", [60, 6 * 3600])
def test_lag_and_lead_cross_time_bucket_boundaries(spark, series, slice_seconds):
    expected = []
    for key, rows in series.items():
        padded = [(None, None), *rows, (None, None)]
        expected += [
            (key, *row, prev_row[1], *next_row)
            for prev_row, row, next_row in zip(padded, rows, padded[2:])
        ]
    result_df = with_lag_lead(
        series_to_df(spark, series),
        ["key"],
        ["at"],
        ["value"],
        ["at", "value"],
        slice_seconds,
    )
    assert Counter(to_sorted_tuples(result_df)) == Counter(expected)


@pytest.mark.parametrize("slice_seconds", [60, 6 * 3600, 30 * 86_400])
def test_consecutive_runs_are_merged_across_time_buckets(spark, series, slice_seconds):
    expected = []
    for key, rows in series.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], n + 1, run[0][0], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]
    runs_df = find_consecutive_runs(
        series_to_df(spark, series), ["key"], "at", ["value"], slice_seconds
    )
    assert Counter(to_sorted_tuples(runs_df)) == Counter(expected)


def test_row_positions_are_consecutive_for_sparse_sequence_numbers(spark):
    numbers = [1, 2, 65_535, 65_536, 10**6, 10**12]
    df = create_df(
        spark, "key int, n bigint", [(1, n) for n in numbers] + [(2, 70_000)]
    )
    expected = [(1, n, position) for position, n in enumerate(numbers, 1)] + [
        (2, 70_000, 1)
    ]
    assert to_sorted_tuples(with_row_position(df, ["key"], "n")) == sort_rows(expected)


def test_lower_median_is_exact_across_value_buckets(spark):
    rng = random.Random(5)
    groups = {
        1: [rng.randint(-(10**6), 10**9) for _ in range(1000)] + [7] * 400,
        2: [9, -4],
        3: [2**40],
    }
    df = create_df(
        spark,
        "key int, n bigint",
        [(key, n) for key, values in groups.items() for n in values],
    )
    expected = [
        (key, sorted(values)[math.ceil(len(values) / 2) - 1])
        for key, values in groups.items()
    ]
    assert (
        to_sorted_tuples(lower_median(df.groupBy("key", "n").count(), ["key"], "n"))
        == expected
    )


def test_top_per_key_applies_limit_before_shuffle(facts):
    plan = get_query_plan(top_per_key(facts, ["key"], ["id"], 5, "place"))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 3])
def test_find_closest_matches_agrees_with_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abé🚲 "

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 5)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    candidates = sorted(
        {
            "".join(rng.choices(alphabet, k=rng.choice([0, 2, 4, 7, 12, 30])))
            for _ in range(90)
        }
    )
    queries = sorted({apply_random_edits(rng.choice(candidates)) for _ in range(400)})
    expected = []
    for query in queries:
        distances = {text: edit_distance(query, text) for text in candidates}
        min_distance = min(distances.values())
        expected += [
            (query, text, n)
            for text, n in distances.items()
            if n == min_distance <= max_edits
        ]
    matches_df = find_closest_matches(
        create_df(spark, "query string", [(text,) for text in queries]),
        create_df(spark, "known string", [(text,) for text in candidates]),
        max_edits,
    )
    assert to_sorted_tuples(matches_df) == sort_rows(expected)


def test_find_closest_matches_scales_with_common_prefix(spark):
    ids_df = spark.range(10_000, 30_000)
    candidates_df = ids_df.selectExpr("concat('Central Station Dock ', id) AS known")
    queries_df = ids_df.filter("id % 10 = 0").selectExpr(
        "concat('Central Statoin Dock ', id) AS query"
    )
    matches = to_sorted_tuples(find_closest_matches(queries_df, candidates_df, 3))
    assert len(matches) == 2000
    assert all(
        query[-5:] == text[-5:] and distance == 2 for query, text, distance in matches
    )


def test_stratified_sample_is_exact_unbiased_for_duplicates_and_order_independent(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 500)
    rows = (
        [("a", n) for n in range(8000)]
        + [("a", -1)] * 4001
        + [(None, None)] * 11
        + [("b", 1)]
    )

    def draw_sample(rows, **options):
        df = create_df(spark, "stratum string, n int", rows)
        return to_sorted_tuples(
            sampling.stratified_sample(df, ["stratum"], one_in=10, **options)
        )

    sample = draw_sample(rows)
    by_stratum = defaultdict(list)
    for stratum, n, size in sample:
        by_stratum[stratum, size].append(n)
    assert {key: len(values) for key, values in by_stratum.items()} == {
        ("a", 12_001): 1201,
        (None, 11): 2,
        ("b", 1): 1,
    }
    counts = Counter(by_stratum["a", 12_001])
    assert abs(counts.pop(-1) - 400) < 70 and set(counts.values()) == {1}
    assert abs(sum(n < 4000 for n in counts) - 400) < 70
    # With no margin, the initial candidate set is too small and has to be expanded.
    assert draw_sample(rows[::-1], margin=0.0) == sample
