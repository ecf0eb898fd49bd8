import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokelake.operators import pagerank
from spokelake.operators.communities import detect_communities
from spokelake.operators.components import connected_components
from spokelake.plans.analytics.network import station_communities, station_rank
from tests.support import create_df, query, records, to_sorted_tuples

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"
ROUTES_SQL = """SELECT startstationid, endstationid, count(*) FROM trips
    WHERE startstationid IS NOT NULL AND endstationid IS NOT NULL GROUP BY ALL"""


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(-20, 20)],
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    components = dict(
        to_sorted_tuples(
            connected_components(create_df(spark, "src bigint, dst bigint", edges))
        )
    )
    star = dict.fromkeys([50, *range(-20, 20)], -20)
    assert components == {**dict.fromkeys(chain, 100), **star, 80: 80, 81: 80}


def reference_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, scores))


def test_pagerank_handles_sharded_hub_dangling_nodes_and_cycle(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(pagerank, "EDGES_PER_SHARD", 8)
    hub_edges = [(0, leaf, leaf) for leaf in range(1, 40)] + [
        (leaf, 0, 1) for leaf in range(1, 30)
    ]
    edges = [
        *hub_edges,
        (1, 50, 1),
        (50, 51, 1),
        (51, 52, 1),
        (52, 50, 1),
        (60, 60, 5),
        (61, 60, 1),
    ]
    scores = dict(
        to_sorted_tuples(pagerank.pagerank(create_df(spark, EDGE_SCHEMA, edges)))
    )
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-4)


def test_station_rank_matches_reference_on_sample(spark, sample):
    edges = to_sorted_tuples(query(sample, ROUTES_SQL))
    ranks = records(station_rank(spark, sample))
    scores = {row["stationid"]: row["score"] for row in ranks}
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)
    for row in ranks:
        assert row["departures"] == sum(
            n for src, _, n in edges if src == row["stationid"]
        )
        assert row["arrivals"] == sum(
            n for _, dst, n in edges if dst == row["stationid"]
        )


def build_adjacency(edges):
    adjacency = defaultdict(Counter)
    for src, dst, weight in edges:
        adjacency[src][dst] += weight
        adjacency[dst][src] += weight
    return adjacency


def compute_modularity(edges, communities):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for node, neighbors in build_adjacency(edges).items():
        volumes[communities[node]] += neighbors.total()
    internal_weight = sum(
        weight for src, dst, weight in edges if communities[src] == communities[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def reference_louvain(edges):
    """Detect communities with the sequential Louvain algorithm, moving one node at a time."""
    adjacency = build_adjacency(edges)
    total_volume = sum(neighbors.total() for neighbors in adjacency.values())
    communities = {node: node for node in adjacency}
    volumes = {node: adjacency[node].total() for node in adjacency}
    moved = True
    while moved:
        moved = False
        for node in sorted(adjacency):
            old_community, degree = communities[node], adjacency[node].total()
            volumes[old_community] -= degree
            link_weights = Counter({old_community: 0})
            for neighbor, weight in adjacency[node].items():
                link_weights[communities[neighbor]] += weight if neighbor != node else 0
            communities[node] = max(
                link_weights,
                key=lambda c: link_weights[c] - degree * volumes[c] / total_volume,
            )
            volumes[communities[node]] += degree
            moved |= communities[node] != old_community
    if len(set(communities.values())) == len(communities):
        return communities
    coarse_communities = reference_louvain(
        [(communities[src], communities[dst], weight) for src, dst, weight in edges]
    )
    return {
        node: coarse_communities[community] for node, community in communities.items()
    }


def test_communities_are_detected_in_noisy_graph_and_never_span_components(spark):
    rng = random.Random(2)
    pairs = [(a, b) for a in range(120) for b in range(a)]
    noisy_edges = [
        (a, b, 1) for a, b in pairs if rng.random() < (0.3 if a % 4 == b % 4 else 0.04)
    ]
    edges = [*noisy_edges, (200, 201, 1), (301, 300, 1)]
    rows = to_sorted_tuples(detect_communities(create_df(spark, EDGE_SCHEMA, edges)))
    communities = {node: community for node, community, *_ in rows}
    assert (
        compute_modularity(edges, communities)
        >= compute_modularity(edges, reference_louvain(edges)) - 0.03
    )
    assert {communities[200], communities[201]}.isdisjoint(
        {communities[300], communities[301], *range(120)}
    )
    assert (
        to_sorted_tuples(
            detect_communities(
                create_df(spark, EDGE_SCHEMA, edges[::-1]).repartition(3)
            )
        )
        == rows
    )


def test_station_communities_reach_reference_modularity_on_sample(spark, sample):
    edges = [
        edge
        for edge in to_sorted_tuples(query(sample, ROUTES_SQL))
        if edge[0] != edge[1]
    ]
    rows = records(station_communities(spark, sample))
    communities = {row["stationid"]: row["zone_id"] for row in rows}
    assert (
        compute_modularity(edges, communities)
        >= compute_modularity(edges, reference_louvain(edges)) - 0.03
    )
    adjacency = build_adjacency(edges)
    for row in rows:
        members = [
            node
            for node, community in communities.items()
            if community == row["zone_id"]
        ]
        assert (row["zone_id"], row["zone_size"]) == (min(members), len(members))
        assert row["trip_ends"] == adjacency[row["stationid"]].total()
