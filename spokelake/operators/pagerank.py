"""Weighted PageRank with a guaranteed relative error bound at every node.

The scores are proportional to the solution of ``x = 1 + damping * P'x``, where ``P`` holds each
node's normalised outgoing edge weights. If one more iteration changes no entry of ``x`` by more
than ``e``, the relative error of every entry is at most ``e``.

Plain power iteration needs about sixty passes over the edges. Restarting every few iterations from
the linear combination of iterates with the smallest residual (reduced rank extrapolation) converges
in a third of that. Only the few inner products needed to fit it are collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.functions.columns import sum_or_zero
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import ceil_div
from spokelake.workspace import cached, materialize_with_metrics

EDGES_PER_SHARD = 100_000

_EDGES_PER_TASK = 2_000_000
_STEPS_PER_EXTRAPOLATION = 5
_ITERATE_COLUMNS = [f"x{step}" for step in range(_STEPS_PER_EXTRAPOLATION + 1)]
# Extrapolation may not help, so fall back to plain power iteration, which always converges.
_MAX_EXTRAPOLATIONS = 12


def pagerank(
    edges: DataFrame, damping: float = 0.85, relative_error: float = 1e-4
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``. Scores are positive and sum to 1.

    ``edges`` has one row per ``src`` and ``dst``, with a positive ``weight``, and is read several
    times. Dangling nodes (those without outgoing edges) teleport uniformly to all nodes.
    """
    nodes = LookupTable.of(_nodes(edges), edges=sum_or_zero("degree"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, nodes.metrics["edges"] // _EDGES_PER_TASK)
    residuals = [
        f"({after} - {before})" for before, after in pairwise(_ITERATE_COLUMNS)
    ]
    index_pairs = list(
        combinations_with_replacement(range(_STEPS_PER_EXTRAPOLATION), 2)
    )
    products = ", ".join(
        f"sum({residuals[row]} * {residuals[column]})" for row, column in index_pairs
    )
    metric_exprs = {
        "total": sum_or_zero(_ITERATE_COLUMNS[-1]),
        "change": F.expr(f"coalesce(max(abs{residuals[-1]}), 0D)"),
        "products": F.expr(f"array({products})"),
    }

    state, estimate = nodes.rows, F.lit(1 / (1 - damping))
    with cached(
        _links(edges, nodes).repartition(num_partitions, "src", "shard")
    ) as links:
        for cycle in count():
            state = state.select(
                "node", "shards", *[estimate.alias(name) for name in _ITERATE_COLUMNS]
            )
            for _ in range(_STEPS_PER_EXTRAPOLATION):
                state = _power_iteration_step(state, links, damping)
            state, metrics = materialize_with_metrics(state, **metric_exprs)
            # Normalising by the total can double the error.
            if metrics["change"] < 0.4 * relative_error:
                return state.select(
                    "node",
                    (F.col(_ITERATE_COLUMNS[-1]) / metrics["total"]).alias("score"),
                )
            estimate = F.col(_ITERATE_COLUMNS[-1])
            if cycle < _MAX_EXTRAPOLATIONS:
                weights = _solve_extrapolation_weights(
                    dict(zip(index_pairs, metrics["products"]))
                )
                estimate = sum(
                    weight * F.col(name)
                    for weight, name in zip(weights, _ITERATE_COLUMNS[1:])
                )


def _nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, sent)")
    nodes = endpoints.groupBy("node").agg(
        F.sum("sent").alias("sent"), F.count("sent").alias("degree")
    )
    return nodes.withColumn(
        "shards", F.greatest(ceil_div(F.col("degree"), EDGES_PER_SHARD), F.lit(1))
    )


def _links(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Return edges with their normalised weight as ``share``, sharding high-degree source nodes.

    Every node also gets a self-loop with a null share, which carries its earlier iterates forward.
    """
    source_nodes = nodes.derive(lambda df: df.withColumnRenamed("node", "src"))
    normalised_edges = source_nodes.join(edges, "src", "inner").select(
        "src",
        F.pmod(F.xxhash64("dst"), "shards").alias("shard"),
        "dst",
        (F.col("weight") / F.col("sent")).alias("share"),
    )
    self_loops = nodes.rows.select(
        "node", F.lit(0).cast("long"), "node", F.lit(None).cast("double")
    )
    return normalised_edges.union(self_loops)


def _power_iteration_step(
    state: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    """Append the next iterate to each node's history, joining without shuffling the cached links."""
    shard_expr = "explode(sequence(0, shards - 1)) AS shard"
    source_state = state.selectExpr(
        "node AS src", shard_expr, "shards", *_ITERATE_COLUMNS
    ).hint("shuffle_hash")
    carried_columns = [("shards", "shards"), *pairwise(_ITERATE_COLUMNS)]
    agg_exprs = [
        f"max(if(share IS NULL, {old}, NULL)) AS {new}" for new, old in carried_columns
    ]
    agg_exprs.append(
        f"1 + {damping!r}D * coalesce(sum(share * {_ITERATE_COLUMNS[-1]}), 0D) AS {_ITERATE_COLUMNS[-1]}"
    )
    by_destination = links.join(source_state, ["src", "shard"]).groupBy(
        F.expr("dst AS node")
    )
    return by_destination.agg(*map(F.expr, agg_exprs))


def _solve_extrapolation_weights(products: dict[tuple[int, int], float]) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of the combined residuals."""
    gram = np.zeros((_STEPS_PER_EXTRAPOLATION, _STEPS_PER_EXTRAPOLATION))
    for (row, column), product in products.items():
        gram[row, column] = gram[column, row] = product
    weights = np.linalg.solve(
        gram + 1e-13 * np.diag(gram.diagonal()), np.ones(_STEPS_PER_EXTRAPOLATION)
    )
    return (weights / weights.sum()).tolist()
