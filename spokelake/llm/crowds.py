"""Count similarity links in dense groups of near-duplicates without pairwise comparisons.

Suppose a set is missing ``m`` of a pivot's ``p`` shingles and has ``x`` additional ones. Two sets
then have an intersection of at least ``p - m1 - m2`` and a union of at most ``p + x1 + x2``. All
sets with ``m + t * x <= (1 - t) * p / 2`` therefore have a pairwise Jaccard similarity of at least
the threshold ``t``. These sets form the group's *core*.

The bound holds for any pivot. A poor pivot only leaves more sets for tiled pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.llm import tasks
from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches
from spokelake.workspace import materialize

SHINGLES_PER_BLOCK = 2**20
# Number of a trie node's blocks that are paired with its other blocks per salted join key.
BLOCKS_PER_SALT = 16

# Prevents floating-point rounding from admitting a set just outside the bound.
_SAFETY_FACTOR = 1 - 1e-9


def block_count(load_column: str, block_texts: int) -> Column:
    """Return the number of blocks needed for the ``sets`` and ``volume`` in a struct column."""
    block_estimates = (
        F.col(load_column)["sets"] / block_texts,
        F.col(load_column)["volume"] / SHINGLES_PER_BLOCK,
    )
    return F.ceil(F.greatest(*block_estimates))


def consensus_shingles(shingles: np.ndarray, num_sets: int) -> np.ndarray:
    """Return the sorted shingles found in a majority of ``num_sets`` concatenated sets."""
    values, counts = np.unique(shingles, return_counts=True)
    return values[2 * counts > num_sets]


def is_in_core(shingles: np.ndarray, pivot: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to the pivot to match every other set in the core."""
    intersection_size = len(np.intersect1d(shingles, pivot, assume_unique=True))
    distance = (
        len(pivot) - intersection_size + threshold * (len(shingles) - intersection_size)
    )
    return distance <= _SAFETY_FACTOR * (1 - threshold) * len(pivot) / 2


def assign_cores(members: DataFrame, threshold: float, block_texts: int) -> DataFrame:
    """Add ``core``, ``leader`` and ``core_links`` columns, which are null for non-core members.

    Each member is a ``node`` with its ``shingles``, ``copies``, ``trie_nodes``, ``home`` (its
    largest trie node), ``draw`` (a hash) and ``block``. Core members move to dedicated blocks.
    """
    crowded = members.filter(block_count("home", block_texts) > 1)
    dense_groups = _assign_dense_groups(crowded)
    if not dense_groups.size:
        null_columns = dict.fromkeys(
            ("core", "leader", "core_links"), F.lit(None).cast("long")
        )
        return members.withColumns(null_columns)
    candidates = dense_groups.join(
        crowded.selectExpr("*", "home.trie_node"), "trie_node", "inner"
    )
    candidates = candidates.withColumn("core", F.col("crowd.trie_node"))
    core_members = _filter_core_members(
        candidates, _compute_pivots(candidates, block_texts), threshold
    )
    core_stats = core_members.groupBy("core").agg(
        F.expr("struct(count(*) AS sets, sum(size) AS volume) AS load"),
        F.min("node").alias("leader"),
        F.sum("copies").alias("rows"),
    )
    block_index = F.pmod("draw", block_count("load", block_texts))
    assignments = LookupTable.of(core_stats).join(core_members, "core")
    assignments = assignments.select(
        "node",
        "core",
        "leader",
        F.expr("rows - copies AS core_links"),
        F.xxhash64(F.lit("core"), "core", block_index).alias("core_block"),
    )
    annotated = LookupTable.of(assignments).join(members, "node")
    return annotated.withColumn("block", F.coalesce("core_block", "block")).drop(
        "core_block"
    )


def _assign_dense_groups(crowded: DataFrame) -> LookupTable:
    """Map each home ``trie_node`` to a group (``crowd``): the most frequent ``home`` of its sets.

    Near-duplicates concentrate in one node per tree, so this vote assigns them all the same pivot.
    """
    memberships = crowded.select("home", F.explode("trie_nodes").alias("trie_node"))
    votes = memberships.groupBy("trie_node", "home").count()
    node_groups = votes.groupBy("trie_node").agg(
        F.max(F.struct("count", "home"))["home"].alias("crowd"),
        F.expr("bool_or(trie_node = home.trie_node) AS is_home"),
    )
    return LookupTable.of(node_groups.filter("is_home").drop("is_home"))


def _compute_pivots(candidates: DataFrame, block_texts: int) -> LookupTable:
    """Compute each ``core``'s ``pivot`` as the consensus of a roughly one-block group sample."""

    def compute_pivot(group: pa.Table) -> pa.Table:
        shingles = tasks.to_bytes_and_offsets(group["shingles"].combine_chunks())[
            0
        ].view(np.uint64)
        pivot = consensus_shingles(shingles, len(group)).tobytes()
        return pa.table({"core": group["core"][:1], "pivot": [pivot]})

    sampled = candidates.filter(F.pmod("draw", block_count("crowd", block_texts)) == 0)
    by_core = sampled.select("core", "shingles").groupBy("core")
    return LookupTable.of(
        by_core.applyInArrow(compute_pivot, "core bigint, pivot binary")
    )


def _filter_core_members(
    candidates: DataFrame, pivots: LookupTable, threshold: float
) -> DataFrame:
    """Keep the sets that belong to their core, using one pivot comparison per set."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded_columns = (
                (np.frombuffer(value.as_py(), np.uint64) for value in batch[name])
                for name in ("shingles", "pivot")
            )
            core_mask = [
                is_in_core(shingles, pivot, threshold)
                for shingles, pivot in zip(*decoded_columns)
            ]
            yield batch.drop_columns(["shingles", "pivot"]).filter(
                pa.array(core_mask, pa.bool_())
            )

    sizes = [F.octet_length(name) for name in ("shingles", "pivot")]
    size_filtered = (
        pivots.join(candidates, "core", "inner")
        .filter(F.least(*sizes) >= threshold * F.greatest(*sizes))
        .select("node", "core", "copies", "draw", "size", "shingles", "pivot")
    )
    output_schema = "node bigint, core bigint, copies bigint, draw bigint, size bigint"
    return materialize(map_batches(size_filtered, filter_batches, output_schema))


def block_pairs(members: DataFrame) -> DataFrame:
    """Return ``low``/``high`` block pairs with their ``shared_nodes``, excluding same-core pairs.

    Trie nodes with many blocks are salted across several join keys. The blocks of such a node's
    largest core appear on only one side of the self-join, so pairs within it are never generated.
    """
    memberships = members.select(
        "block", "core", F.explode("trie_nodes").alias("trie_node")
    )
    node_blocks = materialize(memberships.distinct())
    node_stats = node_blocks.groupBy("trie_node", "core").count().groupBy("trie_node")
    node_stats = node_stats.agg(
        F.sum("count").alias("blocks"),
        F.expr("max(struct(count, core)) FILTER (WHERE core IS NOT NULL) AS largest"),
    )
    skewed_nodes = node_stats.filter(F.col("blocks") > BLOCKS_PER_SALT).selectExpr(
        "trie_node",
        "largest.core AS passive_core",
        f"(blocks - coalesce(largest.count, 0)) div {BLOCKS_PER_SALT} + 1 AS salts",
    )
    annotated = (
        LookupTable.of(skewed_nodes).join(node_blocks, "trie_node").fillna({"salts": 1})
    )
    annotated = annotated.selectExpr("*", "(core = passive_core) IS TRUE AS is_passive")
    probe_blocks = annotated.filter("NOT is_passive").selectExpr(
        "trie_node",
        "pmod(block, salts) AS salt",
        "block AS seeker",
        "core AS seeker_core",
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        annotated.selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
        .repartition(num_partitions, "trie_node", "salt")
        .join(probe_blocks, ["trie_node", "salt"])
        .filter("(is_passive OR seeker <= block) AND (core = seeker_core) IS NOT TRUE")
        .groupBy(
            F.expr("least(seeker, block) AS low"),
            F.expr("greatest(seeker, block) AS high"),
        )
        .agg(F.collect_set("trie_node").alias("shared_nodes"))
    )
