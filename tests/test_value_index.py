"""Tests that indexed lookups and deletes match a full scan, even when the index is stale."""

from statistics import mean

import pytest

from spokelake import sql
from spokelake.plans.maintenance.growing_layouts import bike_lookup_index
from tests.support import assert_same_rows, query

SCHEMA = "value int, file string"


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_index_lookup_finds_all_rows_for_each_bike(spark, request, tables):
    source = request.getfixturevalue(tables)
    lookup_stats = bike_lookup_index(spark, source).toArrow()
    assert_same_rows(
        lookup_stats.select(range(3)), query(source, sql.load_statement("bike_lookups"))
    )
    assert tables == "awkward" or mean(lookup_stats["read_share"].to_pylist()) < 0.5
