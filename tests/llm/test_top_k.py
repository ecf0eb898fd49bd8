import numpy as np
import pytest

from spokelake.llm import top_k
from tests.support import to_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, score string, id string"


def brute_force_top_k(rows, query_ids, k):
    valid_rows = [
        (n, v) for n, v in rows if n is not None and v is not None and None not in v
    ]
    results = []
    for query_id in query_ids & {n for n, _ in valid_rows}:
        query_vector = max(v for n, v in valid_rows if n == query_id)
        scores = [
            (-sum(a * b for a, b in zip(query_vector, v)), n)
            for n, v in valid_rows
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def run_search(spark, rows, query_ids, k, **options):
    vectors_df = spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], VECTOR_SCHEMA
    )
    queries_df = vectors_df.filter(vectors_df.vec_id.isin(*query_ids))
    return sorted(to_sorted_tuples(top_k.search(vectors_df, queries_df, k, **options)))


def test_handles_ties_duplicates_and_edge_cases_across_segments_and_batches(spark):
    random_vectors = np.random.default_rng(0).integers(-2, 3, (400, 4)).tolist()
    rows = [
        (n, [1, 1, 1, 1] if n % 3 == 0 else vector)
        for n, vector in enumerate(random_vectors)
    ]
    rows += [
        (None, [9] * 4),
        (500, None),
        (520, [1, None]),
        (540, []),
        (560, [3]),
        (20, [2] * 5),
    ]
    rows += [(7, [2, 2, 2, 2])] * 2
    query_ids = set(range(0, 600, 20))
    actual = run_search(
        spark, rows, query_ids, 7, block_size=4, segment_rows=150, batch_queries=10
    )
    assert actual == brute_force_top_k(rows, query_ids, 7)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(0, [2**31 + 1, 1]), (1, [2**31 + 3, 1])]]
)
def test_handles_fewer_than_k_rows_and_scores_beyond_double_precision(spark, rows):
    assert run_search(spark, rows, {0}, 5) == brute_force_top_k(rows, {0}, 5)


def test_keeps_all_candidates_with_more_range_partitions_than_requested(
    spark, monkeypatch
):
    df_class = type(spark.range(0))
    original_repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda df, _, *cols: original_repartition(df, 9, *cols),
    )
    rows = [(n, [n]) for n in range(50)]
    assert run_search(spark, rows, {1}, 3, segment_rows=25) == brute_force_top_k(
        rows, {1}, 3
    )


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.integers(-50, 50, (40, 16)), 64, axis=0)
    vectors = (centres + rng.integers(-2, 3, centres.shape)).astype(float)
    ids = np.arange(len(vectors))
    hits, num_scored_blocks = top_k.BlockMaxIndex.of(ids, vectors, 32).search(
        ids[::64], vectors[::64], 5
    )
    expected = brute_force_top_k(
        list(enumerate(vectors.tolist())), set(range(0, len(ids), 64)), 5
    )
    assert hits[:, 1].tolist() == [row[2] for row in expected]
    assert num_scored_blocks < 0.1 * 40 * 80


def test_quantize_returns_null_only_for_null_or_non_finite_input(spark):
    embeddings = [
        [0.5, -0.001],
        [],
        None,
        [None],
        [float("nan")],
        [float("-inf")],
        [2.0**127],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    actual = [
        row[0] for row in df.select(top_k.quantize_vector("embedding", 64)).collect()
    ]
    assert actual == [[32, -1], [], None, None, None, None, [2**133]]


def test_ranks_huge_vectors_and_raises_only_if_returned_score_overflows(spark):
    embeddings = [[1.0, 0.0], [0.5, 0.0], [5e7, 0.0], [0.25, 3e38], [-3e38, 0.0]]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id bigint, embedding array<float>"
    )
    vectors_df = df.select(
        "vec_id", top_k.quantize_vector("embedding", 64).alias("vector")
    )
    actual = sorted(
        to_sorted_tuples(top_k.search(vectors_df, vectors_df.filter("vec_id = 0"), 3))
    )
    assert actual == [(0, 1, 2, 4096 * 5 * 10**7), (0, 2, 1, 2048), (0, 3, 3, 1024)]
    with pytest.raises(Exception, match="a score overflows"):
        top_k.search(vectors_df, vectors_df.filter("vec_id = 0"), 4).collect()


def test_seeded_kth_score_threshold_prunes_entire_segments(tmp_path):
    rng = np.random.default_rng(2)
    vectors = np.repeat(40 * np.eye(12, dtype=int), 50, axis=0) + rng.integers(
        -2, 3, (600, 12)
    )
    vectors[590] = 2 * vectors[0]
    ids = np.arange(600)
    paths = [f"{tmp_path}/{i}" for i in range(12)]
    for path, segment_ids in zip(paths, np.split(ids, 12)):
        top_k.BlockMaxIndex.of(segment_ids, vectors[segment_ids], 8).store(path)
    seed_hits, _ = top_k.search_segments(
        paths[:1], ids[:9], vectors[:9], np.full(9, -(2**63)), 3
    )
    other_hits, num_opened_segments = top_k.search_segments(
        paths[1:], ids[:9], vectors[:9], seed_hits[2::3, 2], 3
    )
    assert num_opened_segments == 1 and other_hits[:, 1].tolist() == [590] * 9
