"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.operators.lookup import LookupTable
from spokelake.workspace import materialize_with_metrics


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, ``src`` to ``dst`` and ``dst`` to ``src``."""
    both_directions = "stack(2, src, dst, dst, src) AS (src, dst)"
    return edges.selectExpr(
        both_directions, *[name for name in edges.columns if name not in ("src", "dst")]
    )


def relabel_edges(edges: DataFrame, labels: LookupTable) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``, looked up by ``node``."""
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.derive(
            lambda df: df.select(F.col("node").alias(endpoint), "label")
        )
        edges = (
            endpoint_labels.join(edges, endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def resolve_final_labels(label_mappings: list[LookupTable]) -> LookupTable:
    """Compose the mappings to give each ``node`` in the first one its final ``label``."""
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        final_labels = labels.derive(
            lambda df: df.select(
                F.col("node").alias("label"), F.col("label").alias("final")
            )
        )
        joined = final_labels.join(mapping.rows, "label")
        labels = LookupTable.of(
            joined.withColumn("label", F.coalesce("final", "label")).drop("final")
        )
    return labels


def label_by_min_node(labels: LookupTable) -> DataFrame:
    """Return each ``node`` with the ``smallest`` node sharing its label, and the group ``size``."""
    groups = labels.derive(
        lambda df: df.groupBy("label").agg(
            F.min("node").alias("smallest"), F.count("*").alias("size")
        )
    )
    return groups.join(labels.rows, "label", "inner").select("node", "smallest", "size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by its smallest node.

    Each iteration labels every node with the minimum of itself and its neighbours under some
    ordering, then merges nodes by label. A random ordering removes a constant fraction of the nodes
    regardless of topology, so even a long chain converges in a logarithmic number of iterations
    (Boegeholz, Brand and Todor, 2020).

    Each ordering is used for two iterations, which contracts a star of any size. The first ordering
    is by node id, so edges that already point to the smallest node of their component converge in
    one iteration.
    """
    is_not_self_loop = F.col("src") != F.col("dst")
    edges = edges.select("src", "dst").filter(is_not_self_loop)
    label_mappings: list[LookupTable] = []
    while True:
        label_mappings.append(LookupTable.of(_leaders(edges, len(label_mappings))))
        canonical_edges = relabel_edges(edges, label_mappings[-1]).select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.filter(is_not_self_loop).distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    return label_by_min_node(resolve_final_labels(label_mappings)).select(
        "node", F.col("smallest").alias("component")
    )


def _leaders(edges: DataFrame, iteration: int) -> DataFrame:
    seed = iteration // 2
    src_rank, dst_rank = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in ("src", "dst")
    )
    leader = F.min_by(
        F.when(dst_rank < src_rank, F.col("dst")).otherwise(F.col("src")),
        F.least(src_rank, dst_rank),
    )
    return (
        symmetrise_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(leader.alias("label"))
    )
