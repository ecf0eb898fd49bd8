"""Helpers for creating, combining, repartitioning and counting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake.functions.columns import typed_literal, sum_or_zero


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognise as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores, for work that is expensive relative to input size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_few_splits(scan: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`repartition_across_cores` only if ``scan`` would use at most 25% of cores."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(scan, *keys)
        if 0 < 4 * scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def collect_distinct_values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the distinct values of one column, or tuples of several, sorted with nulls first.

    Use only for columns whose cardinality stays low as the data grows, such as months or days.
    """
    distinct_rows = df.select(*columns).distinct().collect()
    distinct_rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return distinct_rows if len(columns) > 1 else [row[0] for row in distinct_rows]


def count_rows_per_dataframe(
    spark: SparkSession,
    labelled_dfs: Sequence[tuple[tuple, DataFrame]],
    label_ddl: str,
    *sum_columns: str,
) -> DataFrame:
    """Return one row per DataFrame, even if empty, with its labels, ``row_count`` and column sums.

    ``label_ddl`` is the DDL schema of the label tuple paired with each DataFrame. All DataFrames
    are aggregated in a single stage, regardless of how many there are.
    """
    label_schema = StructType.fromDDL(label_ddl)
    label_records = [
        dict(zip(label_schema.names, values)) for values, _ in labelled_dfs
    ]
    zeros = [f"0L AS {name}" for name in ("row_count", *sum_columns)]
    parts = [
        spark.range(len(labelled_dfs), numPartitions=1).selectExpr(
            "int(id) AS place", *zeros
        ),
        *(
            df.selectExpr(str(index), "1L", *sum_columns)
            for index, (_, df) in enumerate(labelled_dfs)
        ),
    ]
    totals = [F.sum(name).alias(name) for name in ("row_count", *sum_columns)]
    counts = (
        reduce(lambda left, right: left.union(right), parts)
        .groupBy("place")
        .agg(*totals)
    )
    label = F.get(
        typed_literal(label_records, f"array<{label_schema.simpleString()}>"), "place"
    ).alias("label")
    return counts.select(label, *counts.columns[1:]).select(
        "label.*", *counts.columns[1:]
    )


def count_rows_by_key(
    groups: DataFrame, keys: Sequence[str], **named_dfs: DataFrame
) -> DataFrame:
    """Count each named DataFrame's rows by ``keys``, with 0 for unmatched keys in ``groups``.

    Uses a single partial aggregation over a union, which avoids joining on skewed keys.
    """
    indicator_dfs = [
        df.select(*keys, F.lit(1).alias(name)) for name, df in named_dfs.items()
    ]
    return (
        union_all([groups.select(*keys), *indicator_dfs])
        .groupBy(*keys)
        .agg(*[sum_or_zero(name).alias(name) for name in named_dfs])
    )
