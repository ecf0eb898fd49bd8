"""Modularity-based community detection using a synchronous Louvain method.

Each sweep finds the best neighbouring community for every node in two aggregations. Moving all
nodes at once would cause oscillation, so a hash selects the subset that moves. When the modularity
gain becomes small, each community is contracted to a single node and the process repeats on the
smaller graph (Hamann, Strasser, Wagner and Zeitz, 2018). A final refinement pass lets the original
nodes change community. Weights are integers and nothing is random, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.functions.columns import sum_or_zero
from spokelake.operators.components import (
    symmetrise_edges,
    resolve_final_labels,
    label_by_min_node,
    relabel_edges,
)
from spokelake.operators.lookup import LookupTable
from spokelake.workspace import materialize

_MOVE_SAMPLE_PERCENT = 60
_MIN_GAIN = 0.005
_MAX_SWEEPS = 16


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``community`` (identified by its smallest node), the community
    ``size``, and the node's ``strength`` (the total weight of its edges).

    ``edges`` are undirected, with ``src``, ``dst`` and an integer ``weight``, and no self-loops.
    """
    original_graph = _sum_edge_weights(symmetrise_edges(edges))
    strengths = original_graph.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes = LookupTable.of(
        strengths.withColumn("label", F.col("node")), total=sum_or_zero("strength")
    )
    total_strength = max(nodes.metrics["total"], 1)
    seeds = count()

    graph = original_graph
    labels = nodes
    label_mappings = []
    while True:
        labels, num_sweeps = _run_local_moving(
            graph, labels, total_strength, seeds, from_singletons=True
        )
        label_mappings.append(labels)
        if num_sweeps == 1:
            break
        graph = _sum_edge_weights(
            relabel_edges(graph, labels).filter(F.col("src") != F.col("dst"))
        )
        labels = labels.derive(_contract_labels)

    labels, _ = _run_local_moving(
        original_graph,
        resolve_final_labels(label_mappings),
        total_strength,
        seeds,
        from_singletons=False,
    )
    communities = label_by_min_node(labels).withColumnRenamed("smallest", "community")
    return communities.join(nodes.rows.select("node", "strength"), "node")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _contract_labels(labels: DataFrame) -> DataFrame:
    merged = labels.groupBy("label").agg(F.sum("strength").alias("strength"))
    return merged.withColumn("node", F.col("label"))


def _run_local_moving(
    graph: DataFrame,
    labels: LookupTable,
    total_strength: int,
    seeds: Iterator[int],
    from_singletons: bool,
) -> tuple[LookupTable, int]:
    """Sweep until the potential modularity gain is small. Return the labels and the sweep count."""
    for num_sweeps in range(1, _MAX_SWEEPS + 1):
        seed = next(seeds)
        if from_singletons and num_sweeps == 1:
            # Prevent two singletons that prefer each other's community from swapping labels.
            move_condition = f"xxhash64({seed}, best) < xxhash64({seed}, node)"
        else:
            move_condition = (
                f"pmod(xxhash64({seed}, node), 100) < {_MOVE_SAMPLE_PERCENT}"
            )
        updated_labels = _find_best_moves(graph, labels, total_strength).selectExpr(
            "node",
            f"if(gain > 0 AND {move_condition}, best, home) AS label",
            "strength",
            "gain",
        )
        labels = LookupTable.of(updated_labels, gain=sum_or_zero("gain"))
        if 2 * labels.metrics["gain"] / total_strength < _MIN_GAIN:
            break
    return labels, num_sweeps


def _find_best_moves(
    graph: DataFrame, labels: LookupTable, total_strength: int
) -> DataFrame:
    """Return each node's current label (``home``), its ``best`` label and the move's ``gain``."""
    members = labels.derive(
        lambda df: df.selectExpr("node", "label AS home", "strength")
    )
    neighbours = labels.derive(lambda df: df.selectExpr("node AS dst", "label"))
    volumes = labels.derive(
        lambda df: df.groupBy("label").agg(F.sum("strength").alias("volume"))
    )

    neighbour_weights = neighbours.join(graph, "dst", "inner").selectExpr(
        "src AS node", "label", "weight"
    )
    current_labels = labels.rows.selectExpr("node", "label", "0L AS weight")
    candidates = (
        neighbour_weights.union(current_labels)
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    score = f"weight - strength / {total_strength}D * (volume - if(label = home, strength, 0))"
    return (
        members.join(volumes.join(candidates, "label", "inner"), "node", "inner")
        .groupBy("node", "home", "strength")
        .agg(
            F.expr(f"max(struct({score}, label)).label AS best"),
            F.expr(f"max({score}) - max(if(label = home, {score}, NULL)) AS gain"),
        )
    )
