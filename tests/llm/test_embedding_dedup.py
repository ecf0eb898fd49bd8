import numpy as np
import pytest

from spokelake.llm.embedding_dedup import (
    EmbeddingSimilarityJoin,
    SearchConfig,
    tune_beam_width,
)
from spokelake.llm.hnsw import HnswGraph
from tests.support import sort_rows, records, to_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_embeddings(seed, singles=700):
    """Generate singletons, near-threshold pairs, a dense cluster, exact duplicates and a chain.

    By default, the cluster holds about a third of the vectors.
    """
    rng = np.random.default_rng(seed)
    base = units(rng.standard_normal((singles, 48)))
    noise_scales = rng.uniform(0.2, 0.5, (150, 1))
    near_duplicates = base[:150] + noise_scales * units(rng.standard_normal((150, 48)))
    cluster = base[150] + 0.25 * units(rng.standard_normal((450, 48)))
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    return rng.permutation(
        np.vstack([base, near_duplicates, cluster, base[140:160], 3 * chain])
    )


def brute_force_dedup(vectors, labels):
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = np.arange(len(vectors))
    while (
        (updated := np.where(adjacency, components, len(vectors)).min(axis=1))
        != components
    ).any():
        components = updated
    degrees = adjacency.sum(axis=1) - 1
    return [
        (n, int(degrees[n]), int(root), bool(n == root))
        for n, root in enumerate(components)
    ]


def build_embedding_links(spark, rows, **options):
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "'x' AS key", "'x' AS vector"
    )
    return EmbeddingSimilarityJoin(df, SearchConfig(**options))


@pytest.mark.parametrize("first_beam", [1, 1024])
def test_cross_shard_links_meet_target_recall_without_false_positives(
    spark, first_beam
):
    vectors = generate_embeddings(0)
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    links = build_embedding_links(
        spark, rows, shard_rows=400, degree=6, first_beam=first_beam
    )
    actual = sorted(to_sorted_tuples(links.components()))
    expected = brute_force_dedup(vectors, labels)
    audits = records(links.audits())
    assert len(audits) == 7 and all(
        x["beam"] > 1 and x["recall"] >= 0.97 for x in audits
    )
    for (_, links, component, _), (_, expected_links, expected_component, _) in zip(
        actual, expected
    ):
        assert links <= expected_links and expected[component][2] == expected_component
    exact_matches = [
        row == expected_row
        for row, expected_row in zip(actual, expected)
        if expected_row[1]
    ]
    assert np.mean(exact_matches) >= (1 if first_beam == 1024 else 0.97)


def test_components_handle_edge_case_rows(spark, salted):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0], 1),
    ]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(2, [1.0, 0.0], 1), (2, [1.0, -0.0], 1), (None, [1e300, 0.0], 1)]
    rows += [(3, [1e-300, 0.0], 1), (40, [2.0], 3), (41, [5.0], 3), (42, [-1.0], 3)]
    linked = [(2, 3, 2, True), (2, 3, 2, True), (None, 3, 2, False), (3, 3, 2, False)]
    linked += [(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)]
    assert to_sorted_tuples(
        build_embedding_links(spark, rows).components()
    ) == sort_rows(singletons + linked)


def test_dedup_preserves_columns_and_evaluates_rows_with_same_id_independently(spark):
    retained = [
        (1, [1.0, 0.0], 1),
        (2, [0.0, 1.0], 1),
        (3, None, 1),
        (4, [1.0, 0.0], None),
    ]
    duplicates = [(2, [1.0, 0.1], 1), (5, [1.0, 0.0], 1), (None, [0.0, 2.0], 1)]
    deduplicated_df = build_embedding_links(spark, retained + duplicates).survivors()
    assert deduplicated_df.columns == ["vec_id", "embedding", "label", "key", "vector"]
    assert to_sorted_tuples(deduplicated_df) == [(*row, "x", "x") for row in retained]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(build_embedding_links(spark, []).components()) == []


def test_tuned_beam_width_is_small_and_generalizes_to_unseen_queries():
    rng = np.random.default_rng(1)
    config = SearchConfig()
    vectors = units(generate_embeddings(1, singles=3000))
    graph = HnswGraph.build(vectors, config.degree, config.build_beam, config.threshold)
    queries = units(vectors + 0.3 * units(rng.standard_normal(vectors.shape)))[:1000]
    beam_width, _ = tune_beam_width(graph, queries[:0], config)
    candidates = graph.candidates(queries, config.threshold, beam_width)
    assert len(graph.layers) == 3 and beam_width <= 64
    assert candidates.diagonal().mean() >= 0.95 and candidates.mean() < 0.05


def test_stored_graphs_and_links_survive_executor_loss(spark, losses):
    vectors = generate_embeddings(2)[:300]
    labels = np.zeros(300, int)
    rows = list(zip(range(300), vectors.tolist(), labels.tolist()))
    links = build_embedding_links(spark, rows, shard_rows=128, first_beam=256)
    assert sorted(to_sorted_tuples(links.components())) == brute_force_dedup(
        vectors, labels
    )
