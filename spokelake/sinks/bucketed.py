"""Catalog tables that are hash-bucketed by a key, so that joins on that key need no shuffle."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.functions.columns import column, quoted, sum_or_zero
from spokelake.sinks.lake import CANONICAL, Lake
from spokelake.workspace import (
    materialize_with_metrics,
    run_concurrently,
    scratch_scope,
)

ROWS_PER_BUCKET = 20_000_000
# A key is salted if its rows alone exceed 1 / SALTS_PER_BUCKET of an average bucket.
SALTS_PER_BUCKET = 8
SALT_COLUMN = "key_slice"

# The largest power of two that Spark accepts by default.
_MAX_BUCKETS = 2**16


def choose_bucket_count(max_rows: int, min_buckets: int = 8) -> int:
    """Return a power-of-two bucket count for up to ``max_rows`` rows. Joined tables must share it."""
    required_buckets = max(min_buckets, math.ceil(max_rows / ROWS_PER_BUCKET))
    return min(_MAX_BUCKETS, 2 ** (required_buckets - 1).bit_length())


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed external table called ``name``. The lake must have a database."""

    lake: Lake
    name: str

    def publish(
        self,
        df: DataFrame,
        key: str | Sequence[str],
        num_buckets: int,
        sort_columns: Sequence[str] = (),
    ) -> None:
        """Overwrite the table, and store its size, row count and column statistics for ``key``.

        Rows are rebalanced by bucket first; otherwise every task would write a file per bucket. A
        bucket with a hot key is still written by several tasks, though a join reads it in one.
        """
        keys = [key] if isinstance(key, str) else list(key)
        bucket_id = F.pmod(F.hash(*map(column, keys)), F.lit(num_buckets)).alias(
            "bucket"
        )
        rebalanced_df = df.select(F.struct("*").alias("row"), bucket_id).hint(
            "rebalance", "bucket"
        )
        writer = (
            rebalanced_df.select("row.*")
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys, *sort_columns)
        )
        self.lake.save_table(writer, CANONICAL, self.name)
        quoted_keys = ", ".join(map(quoted, keys))
        self.lake.spark.sql(
            f"ANALYZE TABLE {self._table()} COMPUTE STATISTICS FOR COLUMNS {quoted_keys}"
        )

    def read(self) -> DataFrame:
        return self.lake.spark.table(self._table())

    def describe(self) -> dict:
        """Return the table's catalog metadata: layout, location and statistics."""
        metadata_df = self.lake.spark.sql(f"DESCRIBE EXTENDED {self._table()} AS JSON")
        return json.loads(metadata_df.first()[0])

    def row_count(self) -> int:
        """Return the row count from the catalog statistics, without reading any files."""
        return self.describe()["statistics"]["num_rows"]

    def _table(self) -> str:
        return self.lake.table_name(self.name)


@dataclass(frozen=True)
class SaltedTablePair:
    """A fact table and its dimension, salted and bucketed to join without a shuffle or skew.

    Fact rows with a hot key, including null, are spread across salt values, and the key's few
    dimension rows are replicated for each salt. Both tables are bucketed by ``key`` and
    ``key_slice``, and must be joined on both. Their salts only match if they were published
    together, so rerun :meth:`publish` if it is interrupted.
    """

    facts: BucketedTable
    dimension: BucketedTable
    key: str

    def publish(
        self,
        facts_df: DataFrame,
        dimension_df: DataFrame,
        num_buckets: int,
        sort_columns: Sequence[str] = (),
    ) -> None:
        """Overwrite both tables. Facts are salted by input partition id and ``sort_columns``."""
        if SALT_COLUMN in (*facts_df.columns, *dimension_df.columns):
            raise ValueError(f"the column name {SALT_COLUMN} is taken")
        if facts_df.schema[self.key].dataType != dimension_df.schema[self.key].dataType:
            raise ValueError(
                f"{self.key} must have one type, or equal keys get different buckets"
            )
        spark = facts_df.sparkSession
        keys = [self.key, SALT_COLUMN]
        num_salts = F.col("slices")
        # The partition id spreads exact duplicates and, unlike a random salt, is stable on retry.
        salt = F.pmod(
            F.xxhash64(
                F.spark_partition_id(), *(F.col("row")[name] for name in sort_columns)
            ),
            num_salts,
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        with scratch_scope(spark):
            hot_keys_df = self._hot_keys(facts_df, num_buckets)
            salted_df = self._with_slices(facts_df, hot_keys_df).select(
                "row.*", salt.alias(SALT_COLUMN)
            )
            replicated_df = self._with_slices(dimension_df, hot_keys_df).select(
                "row.*", all_salts.alias(SALT_COLUMN)
            )
            run_concurrently(
                spark,
                lambda: self.facts.publish(salted_df, keys, num_buckets, sort_columns),
                lambda: self.dimension.publish(replicated_df, keys, num_buckets),
            )

    def joined(self, how: str = "inner") -> DataFrame:
        """Join the facts to the dimension: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would show the dimension's copies")
        dimension_df = self.dimension.read().hint("merge")
        return (
            self.facts.read()
            .join(dimension_df, [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def plain_dimension(self) -> DataFrame:
        """Return the original dimension, without the salt column or replicated rows."""
        return self.dimension.read().filter(F.col(SALT_COLUMN) == 0).drop(SALT_COLUMN)

    def _hot_keys(self, facts_df: DataFrame, num_buckets: int) -> DataFrame:
        """Return each hot ``key`` with its salt count, ``slices``.

        There are always fewer than ``SALTS_PER_BUCKET * num_buckets`` hot keys.
        """
        key_counts_df = facts_df.groupBy(column(self.key).alias("key")).count()
        materialized_df, metrics = materialize_with_metrics(
            key_counts_df, total=sum_or_zero("count")
        )
        max_rows_per_salt = max(
            1, math.ceil(metrics["total"] / (num_buckets * SALTS_PER_BUCKET))
        )
        num_salts = F.ceil(F.col("count") / max_rows_per_salt).alias("slices")
        return materialized_df.filter(F.col("count") > max_rows_per_salt).select(
            "key", num_salts
        )

    def _with_slices(self, df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
        is_hot = F.col("row")[self.key].eqNullSafe(F.col("key"))
        joined_df = df.select(F.struct("*").alias("row")).join(
            F.broadcast(hot_keys_df), is_hot, "left"
        )
        return joined_df.fillna({"slices": 1})
