"""K-d tree sharding: shards are balanced by bytes, and each covers a bounding box of metadata.

A node is split at the weighted median of its widest dimension. All nodes of a level are split
together, and exact medians are found by iterative histogram refinement, so no level shuffles rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from spokelake.functions.columns import column, sum_or_zero
from spokelake.llm.tables import text_key
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import select_row_at_rank
from spokelake.workspace import materialize, materialize_with_metrics

MAX_SHARDS = 2**20
HISTOGRAM_BINS = 2048

# A row's position along a dimension packs its coordinate, then text and id hashes as tiebreakers.
_COORDINATE_BITS = 18
_TEXT_BITS = 28
_MEMBER_BITS = 16
_TIEBREAK_BITS = _TEXT_BITS + _MEMBER_BITS


@dataclass
class _SplitNode:
    """A tree node that is being split, identified by its first shard."""

    first: int
    shards: int
    dimension: int
    low: int
    high: int
    """``low`` and ``high`` are inclusive bounds on the position of the median."""
    wanted: int
    """Bytes still needed by the left child, after counting the rows before ``low``."""
    cut: int | None = None


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 2**30,
    shards: int | None = None,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``size``, ``shard`` and consecutive in-shard ``slot``.

    The size is the text's UTF-8 byte length plus 1. Leaves are split until they reach
    ``target_bytes``, or until there are ``shards`` of them; a node with an odd shard count is split
    proportionally. Numeric ``dimensions`` are min-max scaled, and others are hashed, which
    co-locates equal values. Nulls, NaN and infinities sort first, and null text counts as empty.

    Duplicate texts are co-located at the minimum of their metadata, so a group of any size shares
    a shard unless a median falls inside it. Rows with the same text and ``doc_id`` always share a
    shard. Slots are ordered by ``doc_id``. With fewer rows than shards, some shards are empty.
    ``keep`` columns named ``size``, ``shard`` or ``slot`` are overwritten.
    """
    is_numeric = [
        isinstance(documents.schema[x].dataType, NumericType) for x in dimensions
    ]
    values = F.array(*map(_number, dimensions, is_numeric))
    min_max_aggregates = {
        f"{name}{axis}": aggregate(F.col("values")[axis])
        for axis in range(len(dimensions))
        for name, aggregate in (("low", F.min), ("high", F.max))
    }
    points, metrics = materialize_with_metrics(
        documents.select(
            F.struct(*keep).alias("kept"),
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias(
                "size"
            ),
            text_key().alias("text_key"),
            values.alias("values"),
        ),
        bytes=sum_or_zero("size"),
        **min_max_aggregates,
    )
    shards = (
        max(1, math.ceil(metrics["bytes"] / target_bytes)) if shards is None else shards
    )
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be between 1 and {MAX_SHARDS} shards")

    ranges = [
        (metrics[f"low{axis}"], metrics[f"high{axis}"])
        for axis in range(len(dimensions))
    ]
    df = _with_positions(points, ranges)
    pending_nodes = {0: shards}
    while pending_nodes := {
        first_shard: count for first_shard, count in pending_nodes.items() if count > 1
    }:
        df = materialize(df)
        nodes = _find_medians(
            df, _choose_split_dimensions(df, pending_nodes, len(dimensions))
        )
        splits = [
            (node.first, node.dimension, node.cut, node.shards // 2) for node in nodes
        ]
        joined = _join_node_attributes(
            df, splits, "dimension int, cut bigint, step int", "left"
        )
        shard_offset = F.when(
            F.expr("positions[dimension] > cut"), F.col("step")
        ).otherwise(0)
        df = joined.withColumn("shard", F.col("shard") + shard_offset).select(
            df.columns
        )
        pending_nodes = {
            first_shard: count
            for node in nodes
            for first_shard, count in (
                (node.first, node.shards // 2),
                (node.first + node.shards // 2, node.shards - node.shards // 2),
            )
        }
    output_row = F.col("kept")
    for name in ("size", "shard", "slot"):
        output_row = output_row.withField(name, F.col(name))
    return (
        _assign_slots(df.drop("positions"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _number(name: str, is_numeric: bool) -> Column:
    if not is_numeric:
        return F.when(column(name).isNotNull(), F.xxhash64(column(name)).cast("double"))
    value = column(name).cast("double")
    return F.when(F.abs(value) < math.inf, value / 2)


def _with_positions(points: DataFrame, ranges: list[tuple]) -> DataFrame:
    """Compute each row's ``positions`` along all dimensions, and initialise ``shard`` to 0."""
    text_groups = points.groupBy("text_key").agg(
        F.min("values").alias("shared"), F.count("*").alias("copies")
    )
    joined = LookupTable.of(text_groups.filter("copies > 1").drop("copies")).join(
        points, "text_key"
    )
    tiebreaker = F.shiftleft(
        F.pmod(F.xxhash64("text_key"), F.lit(2**_TEXT_BITS)), _MEMBER_BITS
    )
    tiebreaker += F.pmod(F.xxhash64("doc_id"), F.lit(2**_MEMBER_BITS))

    def compute_position(axis: int) -> Column:
        low, high = ranges[axis]
        scaled = F.try_divide(
            F.coalesce("shared", "values")[axis] - low, F.lit(high) - low
        )
        coordinate = F.coalesce(
            (scaled * (2**_COORDINATE_BITS - 2)).cast("long") + 1, F.lit(0)
        )
        return F.shiftleft(coordinate, _TIEBREAK_BITS) + tiebreaker

    positions = F.array(*map(compute_position, range(len(ranges)))).alias("positions")
    return joined.select("kept", "doc_id", "size", positions, F.lit(0).alias("shard"))


def _join_node_attributes(
    df: DataFrame, nodes: list[tuple], columns_ddl: str, how: str
) -> DataFrame:
    """Broadcast join per-node attributes to ``df``. There are fewer than ``MAX_SHARDS`` nodes."""
    schema = StructType.fromDDL(f"shard int, {columns_ddl}")
    table = pa.table(
        {name: [node[i] for node in nodes] for i, name in enumerate(schema.names)}
    )
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(table, schema)), "shard", how
    )


def _choose_split_dimensions(
    df: DataFrame, pending_nodes: dict[int, int], num_dimensions: int
) -> list[_SplitNode]:
    positions = [F.col("positions")[axis] for axis in range(num_dimensions)]
    extents = df.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, positions)), F.array(*map(F.max, positions))
    )
    nodes = []
    for first_shard, total_bytes, lows, highs in extents.collect():
        if shards := pending_nodes.get(first_shard):
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in zip(lows, highs)
            ]
            axis = widths.index(max(widths))
            left_bytes = max(1, total_bytes * (shards // 2) // shards)
            nodes.append(
                _SplitNode(
                    first_shard, shards, axis, lows[axis], highs[axis], left_bytes
                )
            )
    return nodes


def _find_medians(df: DataFrame, nodes: list[_SplitNode]) -> list[_SplitNode]:
    """Set each node's ``cut``, its left child's last position. Each pass collects a row per node."""
    while unresolved := {node.first: node for node in nodes if node.cut is None}:
        states = [
            (x.first, x.dimension, x.low, x.high, x.wanted) for x in unresolved.values()
        ]
        columns_ddl = "dimension int, low bigint, high bigint, wanted bigint"
        in_range_df = (
            _join_node_attributes(df, states, columns_ddl, "inner")
            .withColumn("position", F.expr("positions[dimension]"))
            .filter("position BETWEEN low AND high")
        )
        histogram = in_range_df.groupBy(
            "shard",
            "wanted",
            F.expr(
                f"(position - low) div ((high - low) div {HISTOGRAM_BINS} + 1) AS bin"
            ),
        ).agg(
            F.sum("size").alias("count"),
            F.sum("size").alias("bytes"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        for median_bin in select_row_at_rank(
            histogram, ["shard"], "bin", lambda _: F.col("wanted")
        ).collect():
            node = unresolved[median_bin.shard]
            node.low, node.high, node.wanted = (
                median_bin.low,
                median_bin.high,
                median_bin.place,
            )
            if median_bin.low == median_bin.high:
                node.cut = (
                    median_bin.low
                    if 2 * median_bin.place >= median_bin.bytes
                    else median_bin.low - 1
                )
    return nodes


def _assign_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows from 0. A shard may span many partitions, each numbered locally."""
    sort_keys = ("shard", "doc_id", "size")
    numbered = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy("shard", "part").agg(
        F.count("*").alias("rows"), F.min("number").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("rows")
    offsets = LookupTable.of(
        partition_stats.select(
            "shard", "part", (preceding_rows - F.col("first")).alias("shift")
        )
    )
    return offsets.join(numbered, ["shard", "part"]).withColumn(
        "slot", F.expr("number + shift")
    )
