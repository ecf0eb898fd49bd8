"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Inserts and searches are batched so that each step is vectorised. A vector that is very close to an
existing node (its hub) is attached to it as a satellite and gets no edges of its own. Otherwise, a
dense cluster of near duplicates would saturate the beam and block the rest of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

INSERT_BATCH_SIZE = 256

_NO_NODE = -1
# Margin for float32 rounding error, so that no candidate is dropped.
_TOLERANCE = 1e-3

Beam = tuple[np.ndarray, np.ndarray]
"""Node indices and their cosine similarities, one row per query. Empty slots score ``-inf``."""


@dataclass(frozen=True)
class HnswGraph:
    """HNSW index over randomly ordered unit vectors. Each layer covers a prefix; layer 0 covers all."""

    units: np.ndarray
    hubs: np.ndarray
    """Index of each vector's hub, or its own index if it is not a satellite."""
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls,
        unit_vectors: np.ndarray,
        degree: int,
        beam_width: int,
        satellite_threshold: float,
    ) -> HnswGraph:
        """Insert vectors in batches. Each selects ``degree`` neighbours and keeps up to twice that."""
        layer_sizes = [len(unit_vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.full((size, 2 * degree), _NO_NODE, np.int32) for size in layer_sizes
        ]
        weights = [np.full(layer.shape, -np.inf, np.float32) for layer in layers]
        graph = cls(
            unit_vectors.astype(np.float32),
            np.zeros(len(unit_vectors), np.int32),
            layers,
        )
        start = 1
        while start < len(unit_vectors):
            batch = np.arange(
                start, min(len(unit_vectors), start + min(INSERT_BATCH_SIZE, 4 * start))
            )
            beams = list(graph._descend(graph.units[batch], beam_width))[::-1]
            graph._attach_satellites(batch, beams[0], satellite_threshold)
            for layer, layer_weights, (nodes, cosines) in zip(layers, weights, beams):
                in_layer = (graph.hubs[batch] == batch) & (batch < len(layer))
                if in_layer.any():
                    cosines = np.where(nodes < len(layer), cosines, -np.inf)
                    neighbours = graph._choose(
                        batch[in_layer], (nodes[in_layer], cosines[in_layer]), degree
                    )
                    _add_bidirectional_edges(
                        layer, layer_weights, batch[in_layer], neighbours
                    )
            start += len(batch)
        return graph

    def candidates(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> np.ndarray:
        """Return a (queries, vectors) boolean mask of candidates that may meet the threshold.

        The search expands every node within range, so the beam width does not cap the number of
        results. A beam as wide as the graph gives full recall.
        """
        queries = queries.astype(np.float32)
        min_cosines = self._reach(threshold)
        *_, (nodes, cosines) = self._descend(queries, beam_width)
        is_candidate, visited = np.zeros((2, len(queries), len(self.units) + 1), bool)
        visited[:, _NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        query_idx, beam_idx = np.nonzero(cosines >= min_cosines[nodes])
        frontier = nodes[query_idx, beam_idx]
        while len(frontier):
            is_candidate[query_idx, frontier] = True
            is_neighbour = np.zeros_like(visited)
            for neighbours in self.layers[0].T:
                is_neighbour[query_idx, neighbours[frontier]] = True
            query_idx, frontier = np.nonzero(is_neighbour & ~visited)
            visited |= is_neighbour
            in_range = (
                paired_inner_products(queries, query_idx, self.units, frontier)
                >= min_cosines[frontier]
            )
            query_idx = query_idx[in_range]
            frontier = frontier[in_range]
        return is_candidate[:, self.hubs]

    def _reach(self, threshold: float) -> np.ndarray:
        """Return each node's minimum cosine at which a query could match it or its satellites."""
        indices = np.arange(len(self.units))
        cosines = paired_inner_products(self.units, indices, self.units, self.hubs)
        radii = np.zeros(len(self.units))
        np.maximum.at(radii, self.hubs, np.arccos(cosines.clip(-1, 1)))
        return (
            np.cos(np.minimum(np.pi, np.arccos(threshold) + radii + _TOLERANCE))
            - _TOLERANCE
        )

    def _descend(self, queries: np.ndarray, beam_width: int) -> Iterator[Beam]:
        """Yield the beam after each layer, top down, with the highest-level nodes as entry points."""
        entry_points = np.flatnonzero(self.hubs == np.arange(len(self.hubs)))[
            :beam_width
        ]
        beam = (
            np.tile(entry_points, (len(queries), 1)),
            queries @ self.units[entry_points].T,
        )
        for layer in reversed(self.layers):
            if entry_points[-1] < len(layer) - 1:
                beam = self._search(layer, queries, beam)
            yield beam

    def _search(
        self, layer: np.ndarray, queries: np.ndarray, initial_beam: Beam
    ) -> Beam:
        """Beam-search one layer, expanding each query's best unexpanded node until none remain."""
        nodes, cosines = (array.copy() for array in initial_beam)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        unexpanded = np.ones(nodes.shape, bool)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = np.where(unexpanded[active], cosines[active], -np.inf).argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbour_cosines = (
                self.units.take(neighbours, axis=0) @ queries[active, :, None]
            )[:, :, 0]
            cosines[active], nodes[active], unexpanded[active] = _top_k_per_row(
                nodes.shape[1],
                np.hstack(
                    [cosines[active], np.where(is_new, neighbour_cosines, -np.inf)]
                ),
                np.hstack([nodes[active], neighbours]),
                np.hstack([unexpanded[active], is_new]),
            )
        return nodes, cosines

    def _attach_satellites(
        self, batch: np.ndarray, beam: Beam, threshold: float
    ) -> None:
        cosine, nearest = (array[:, 0] for array in _top_k_per_row(1, beam[1], beam[0]))
        self.hubs[batch] = np.where(cosine >= threshold, nearest, batch)
        unattached = batch[cosine < threshold]
        is_close = np.tril(
            self.units[unattached] @ self.units[unattached].T >= threshold, -1
        )
        for row in np.flatnonzero(is_close.any(axis=1)):
            if len(
                earlier_hubs := unattached[
                    is_close[row] & (self.hubs[unattached] == unattached)
                ]
            ):
                self.hubs[unattached[row]] = earlier_hubs[0]

    def _choose(self, batch: np.ndarray, beam: Beam, degree: int) -> Beam:
        """Select neighbours from the beam and the batch, ranked by the HNSW diversity heuristic."""
        batch_cosines = self.units[batch] @ self.units[batch].T
        np.fill_diagonal(batch_cosines, -np.inf)
        candidate_nodes = np.hstack([beam[0], np.tile(batch, (len(batch), 1))])
        cosines, nodes = _top_k_per_row(
            2 * degree, np.hstack([beam[1], batch_cosines]), candidate_nodes
        )
        pairwise_cosines = self.units[nodes] @ self.units[nodes].transpose(0, 2, 1)
        is_diverse = cosines > -np.inf
        for rank in range(1, nodes.shape[1]):
            is_closer = pairwise_cosines[:, rank, :rank] > cosines[:, rank, None]
            is_diverse[:, rank] &= ~(is_closer & is_diverse[:, :rank]).any(axis=1)
        _, nodes, cosines = _top_k_per_row(
            degree, cosines + 2 * is_diverse, nodes, cosines
        )
        return nodes, cosines


def paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each given pair of rows, in chunks that fit in the CPU cache."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = 2**16 // left.shape[1] + 1
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return products


def _top_k_per_row(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return each row's top ``k`` scores, descending, and the corresponding entries of ``arrays``."""
    order = np.argsort(-scores, axis=1)[:, :k]
    order += np.arange(0, scores.size, scores.shape[1])[:, None]
    return [values.take(order) for values in (scores, *arrays)]


def _add_bidirectional_edges(
    layer: np.ndarray, weights: np.ndarray, batch: np.ndarray, neighbours: Beam
) -> None:
    """Add edges in both directions, pruning nodes over the degree limit to their nearest neighbours."""
    row, col = np.nonzero(neighbours[1] > -np.inf)
    new_nodes = batch[row]
    neighbour_nodes = neighbours[0][row, col]
    cosines = neighbours[1][row, col]
    affected_nodes = np.union1d(new_nodes, neighbour_nodes)
    sources = np.concatenate(
        [new_nodes, neighbour_nodes, np.repeat(affected_nodes, layer.shape[1])]
    )
    targets = np.concatenate(
        [neighbour_nodes, new_nodes, layer[affected_nodes].ravel()]
    )
    cosines = np.concatenate([cosines, cosines, weights[affected_nodes].ravel()])
    edges = np.unique(sources * (len(layer) + 1) + targets, return_index=True)[1]
    edges = edges[np.lexsort((-cosines[edges], sources[edges]))]
    rank = np.arange(len(edges)) - np.searchsorted(sources[edges], sources[edges])
    edges = edges[rank < layer.shape[1]]
    rank = rank[rank < layer.shape[1]]
    layer[sources[edges], rank], weights[sources[edges], rank] = (
        targets[edges],
        cosines[edges],
    )
