"""Score many queries (term sets) at once, computing shared partial sums only once.

Each leaf of the DAG groups the terms used by exactly the same queries. Internal nodes are built by
repeatedly merging pairs of nodes that co-occur in the most queries. Each node has one accumulator
per document, and a query's score is the sum of the few nodes it still references after merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Maximum number of nodes compared per level. The rest are deferred to a later level.
_MAX_COMPARED_NODES = 1024


@dataclass(frozen=True)
class SharingDag:
    """DAG of shared partial sums. Nodes are numbered in topological order, leaves first."""

    leaves: int
    levels: list[np.ndarray]
    """The two child ids of each internal node, grouped by level."""
    inputs: np.ndarray
    starts: np.ndarray
    """Query ``i`` sums the nodes in ``inputs`` from ``starts[i]`` up to the next query's start."""

    @classmethod
    def mine(
        cls, queries_by_leaf: Iterable[Iterable[int]], num_queries: int
    ) -> SharingDag:
        """Build the DAG from the query ids that use each leaf. Every query must use at least one."""
        queries_by_node = [set(query_ids) for query_ids in queries_by_leaf]
        num_leaves, levels = len(queries_by_node), []
        while pairs := _find_cooccurring_pairs(queries_by_node, num_queries):
            for left, right in pairs:
                common_queries = queries_by_node[left] & queries_by_node[right]
                queries_by_node[left] -= common_queries
                queries_by_node[right] -= common_queries
                queries_by_node.append(common_queries)
            levels.append(np.array(pairs))
        edges = np.array(
            sorted(
                (query, node)
                for node, queries in enumerate(queries_by_node)
                for query in queries
            )
        )
        return cls(
            num_leaves,
            levels,
            edges[:, 1],
            np.searchsorted(edges[:, 0], np.arange(num_queries)),
        )

    @property
    def nodes(self) -> int:
        return self.leaves + sum(map(len, self.levels))

    @property
    def additions(self) -> int:
        """Number of accumulator additions per document."""
        return self.nodes - self.leaves + len(self.inputs) - len(self.starts)

    def sums(
        self,
        leaf_ids: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Return the query-by-document score matrix for (leaf, document, impact) postings."""
        accumulators = np.zeros((self.nodes, num_docs), np.int64)
        np.add.at(accumulators.reshape(-1), leaf_ids * num_docs + doc_indices, impacts)
        offset = self.leaves
        for left, right in (level.T for level in self.levels):
            np.add(
                accumulators[left],
                accumulators[right],
                accumulators[offset : offset + len(left)],
            )
            offset += len(left)
        return np.add.reduceat(accumulators[self.inputs], self.starts)


def _find_cooccurring_pairs(
    queries_by_node: list[set[int]], num_queries: int
) -> list[tuple[int, int]]:
    """Greedily select disjoint node pairs that co-occur in multiple queries, most-used node first."""
    shared_nodes = (
        node for node, queries in enumerate(queries_by_node) if len(queries) > 1
    )
    top_nodes = heapq.nlargest(
        _MAX_COMPARED_NODES, shared_nodes, key=lambda node: len(queries_by_node[node])
    )
    incidence = np.zeros((len(top_nodes), num_queries), np.float32)
    for row, node in enumerate(top_nodes):
        incidence[row, list(queries_by_node[node])] = 1
    cooccurrence = incidence @ incidence.T
    np.fill_diagonal(cooccurrence, 0)
    pairs = []
    for row, node in enumerate(top_nodes):
        best_match = cooccurrence[row].argmax()
        if cooccurrence[row, best_match] > 1:
            pairs.append((node, top_nodes[best_match]))
            cooccurrence[[row, best_match]] = cooccurrence[:, [row, best_match]] = 0
    return pairs
