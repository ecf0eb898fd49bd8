"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import Counter

import pytest

from spokelake.plans.analytics import sketches
from spokelake.plans.curation.trips import trip_stratified_sample
from tests.support import create_df, query, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_bike_estimates_are_close_and_trip_counts_are_exact(spark, source):
    exact_sql = """SELECT startstationid, coalesce(load_period, 'all'), count(*), count(DISTINCT bikeid)
        FROM trips WHERE startstationid IS NOT NULL AND bikeid IS NOT NULL
        GROUP BY startstationid, ROLLUP (load_period)"""
    expected = {row[:3]: row[3] for row in to_sorted_tuples(query(source, exact_sql))}
    actual = {
        row[:3]: row[3]
        for row in to_sorted_tuples(sketches.approx_distinct_bikes(spark, source))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=1)


def test_merged_sketches_do_not_double_count_at_high_cardinality(spark):
    trips_df = spark.range(300_000).selectExpr(
        "1L AS startstationid", "string(id % 2) AS load_period", "id DIV 3 AS bikeid"
    )
    estimates = to_sorted_tuples(
        sketches.estimate_distinct_bikes(sketches.build_monthly_bike_sketches(trips_df))
    )
    assert [row[3] for row in estimates] == pytest.approx([100_000] * 3, rel=0.04)


def test_quantiles_are_observed_values_within_rank_error(spark, source):
    exact_sql = """SELECT startstationid, list_sort(list(tripduration)) FROM trips
        WHERE startstationid IS NOT NULL AND tripduration > 0 GROUP BY 1"""
    durations = dict(to_sorted_tuples(query(source, exact_sql)))
    actual = to_sorted_tuples(sketches.approx_duration_quantiles(spark, source))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in durations.items()
    }
    for station_id, n, *estimates in actual:
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = math.floor((quantile - 0.002) * n)
            max_rank = math.ceil((quantile + 0.002) * n) + 1
            assert estimate in durations[station_id][max(min_rank - 1, 0) : max_rank]


def assert_heavy_routes(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(start, end): estimate for start, end, estimate, _ in actual}
    assert {row[3] for row in actual} == {total}
    assert {route for route, n in exact_counts.items() if n >= 0.001 * total} <= set(
        estimates
    )
    assert all(
        0 <= estimate - exact_counts[route] <= 0.0002 * total
        for route, estimate in estimates.items()
    )
    assert all(estimate >= 0.001 * total for estimate in estimates.values())


def test_heavy_hitter_routes_are_within_error_bounds(spark, source):
    exact_sql = """SELECT startstationid, endstationid, count(*) FROM trips
        WHERE startstationid IS NOT NULL AND endstationid IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2] for row in to_sorted_tuples(query(source, exact_sql))
    }
    assert_heavy_routes(
        to_sorted_tuples(sketches.approx_heavy_routes(spark, source)), exact_counts
    )


def test_finds_heavy_hitter_routes_when_cardinality_exceeds_sketch_capacity(spark):
    start_station_expr = (
        "CASE WHEN id < 200000 THEN -1 WHEN id % 40 = 0 THEN id % 640 ELSE id END"
    )
    trips_df = spark.range(0, 600_000, 1, 5).selectExpr(
        f"{start_station_expr} AS startstationid", "7L AS endstationid"
    )
    assert_heavy_routes(
        to_sorted_tuples(sketches.find_heavy_hitter_routes(trips_df)),
        Counter(to_sorted_tuples(trips_df)),
    )
    assert (
        to_sorted_tuples(
            sketches.find_heavy_hitter_routes(
                create_df(spark, "trips", [{"load_period": "202306"}])
            )
        )
        == []
    )


def test_stratified_sample_takes_one_percent_of_each_stratum(spark, source):
    trips = to_sorted_tuples(query(source, "FROM trips"))
    sampled_trips = to_sorted_tuples(trip_stratified_sample(spark, source))
    stratum_sizes = Counter((row[0], row[13]) for row in trips)
    quotas = {(*stratum, n): math.ceil(n / 100) for stratum, n in stratum_sizes.items()}
    assert Counter((row[0], row[13], row[16]) for row in sampled_trips) == quotas

    def count_normalised_rows(rows):
        return Counter(
            repr(
                [value + 0 if isinstance(value, float) else value for value in row[:16]]
            )
            for row in rows
        )

    assert count_normalised_rows(sampled_trips) <= count_normalised_rows(trips)
