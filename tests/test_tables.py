"""Tests for tables with a transaction log: row-level changes, concurrent writers and vacuuming."""

import subprocess
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.tables import keyed_state
from spokelake.tables.row_changes import read_change_feed
from spokelake.tables.table import Table
from tests.support import create_df, to_sorted_tuples

SCHEMA = f"n bigint, part string, {CORRUPT_RECORD_COLUMN} string"


@pytest.fixture
def table(lake):
    return lake.table("numbers", SCHEMA, "part", ranged=["n"])


@pytest.fixture
def rows(spark):
    """Return a factory for one partition's rows in a single file. Negative values mark corrupt records."""

    def make_df(partition, *values):
        data = [(n, partition, "bad" if n < 0 else None) for n in values]
        return create_df(spark, SCHEMA, data).coalesce(1)

    return make_df


def numbers(table, version=None):
    snapshot = Table.open(table.spark.newSession(), table.path).snapshot(version)
    return sorted(
        n for (n,) in snapshot.scan(snapshot.files()).select("row.n").collect()
    )


def test_keyed_state_writes_only_updated_keys_and_compacts_at_threshold(
    spark, lake, monkeypatch
):
    def upsert_batch(batch_id, num_keys):
        increments_df = spark.range(num_keys).selectExpr("id", "1L AS total")
        total_agg = F.sum("total").alias("total")
        keyed_state.upsert_aggregates(
            state_table,
            increments_df,
            ["id"],
            lambda df: df.groupBy("id").agg(total_agg),
            batch_id,
        )

    monkeypatch.setattr(keyed_state, "MOST_PARTS", 3)
    monkeypatch.setattr(keyed_state, "KEPT_VERSIONS", 1)
    state_table = lake.table("totals", "id bigint, total bigint")
    upsert_batch(0, 3)
    upsert_batch(1, 1)
    assert state_table.snapshot().files().agg(F.sum("rows")).first()[0] == 3 + 1
    upsert_batch(2, 2)
    assert to_sorted_tuples(state_table.read()) == [(0, 3), (1, 2), (2, 1)]
    assert len(list(Path(state_table.in_writes()).iterdir())) == 1


def commit_concurrently(writers):
    barrier = threading.Barrier(len(writers))

    def commit(writer):
        barrier.wait()
        return writer.commit()

    with ThreadPoolExecutor(len(writers)) as pool:
        return list(pool.map(commit, writers))
