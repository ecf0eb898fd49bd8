import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spokelake.llm import crowds, near_duplicates
from spokelake.llm.near_duplicates import LshForestConfig, JaccardJoin
from spokelake.llm.words import mix64
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import to_sorted_tuples


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for n in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{n}"
    return " ".join(words)


def make_corpus():
    cluster_text = generate_text("crowd", 150)
    chain = [generate_text("chain", 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = (
        [apply_random_edits(cluster_text, n, n % 4) for n in range(90)]
        + chain
        + [cluster_text.upper()]
    )
    texts += [
        generate_text("passage", 60) + " " + generate_text(n, 15 + n) for n in range(30)
    ]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b", "A  b", "b a"]
    texts.append(apply_random_edits(generate_text("long", 60_000), 0, 100))
    return list(enumerate(texts, 100)) + make_edge_case_documents()


def brute_force_near_duplicates(rows):
    """Return (doc ID, class ID, link count) per row and each linked pair's Jaccard similarity."""
    words = [(text or "").lower().split() for _, text in rows]
    shingles = [{tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))} for w in words]
    links = {
        (a, b): similarity
        for a in range(len(rows))
        for b in range(len(rows))
        if (overlap := len(shingles[a] & shingles[b]))
        and (similarity := overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        >= 0.8
    }
    classes = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    while any(classes[a] > classes[b] for a, b in links):
        for a, b in links:
            classes[a] = min(classes[a], classes[b])
    degrees = Counter(a for a, b in links if a != b)
    class_ids = [None if class_id == math.inf else class_id for class_id in classes]
    return [(row[0], class_ids[n], degrees[n]) for n, row in enumerate(rows)], links


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(documents(spark, make_corpus()), LshForestConfig(block_texts=16))


def test_classes_and_link_counts_match_brute_force(join, salted):
    assert Counter(to_sorted_tuples(join.classes())) == Counter(
        brute_force_near_duplicates(make_corpus())[0]
    )


def test_pairs_are_unique_and_have_exact_similarity(join):
    rows = make_corpus()
    links = {
        (rows[a][0], rows[b][0]): x
        for (a, b), x in brute_force_near_duplicates(rows)[1].items()
    }
    duplicate_ids = {
        b for (a, b), x in links.items() if x == 1 and None not in (a, b) and a < b
    }
    expected = [
        (a, b, x)
        for (a, b), x in links.items()
        if x < 1 and a < b and not {a, b} & duplicate_ids
    ]
    assert sorted(to_sorted_tuples(join.pairs())) == sorted(expected)


def test_dedup_keeps_one_row_per_class_and_preserves_columns(spark, join):
    deduplicated_df = join.survivors()
    assert deduplicated_df.columns == documents(spark, []).columns
    expected_ids = [
        doc_id
        for doc_id, class_id, _ in brute_force_near_duplicates(make_corpus())[0]
        if doc_id == class_id
    ]
    expected_ids.remove(5)
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter(expected_ids)


@pytest.fixture
def tile_counts(monkeypatch):
    counts = []

    def block_pairs_spy(members_df):
        pairs_df = crowds.block_pairs(members_df)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(near_duplicates, "block_pairs", block_pairs_spy)
    return counts


def test_dense_cluster_links_are_counted_without_block_pairs(spark, tile_counts):
    rows = [
        (n, apply_random_edits(generate_text("tight", 150), n, 1)) for n in range(1500)
    ]
    classes_df = JaccardJoin(
        documents(spark, rows + rows[:10]), LshForestConfig(block_texts=16)
    ).classes()
    assert Counter(to_sorted_tuples(classes_df.drop("doc_id"))) == {(0, 1509): 1510}
    assert tile_counts == [0]


def test_core_and_non_core_links_across_two_clusters_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCKS_PER_SALT", 2)
    base_text = generate_text("twin crowds", 200)
    centres = [base_text, apply_random_edits(base_text, "second", 4)]
    texts = [
        apply_random_edits(centres[n % 2], n, n % 5) + f" tail{n}" for n in range(400)
    ]
    rows = list(enumerate(texts + texts[:30]))
    classes_df = JaccardJoin(
        documents(spark, rows), LshForestConfig(block_texts=16)
    ).classes()
    assert Counter(to_sorted_tuples(classes_df)) == Counter(
        brute_force_near_duplicates(rows)[0]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_pairs_in_core_meet_similarity_threshold(threshold):
    rng = np.random.default_rng(0)
    pivot = np.arange(100)
    core = []
    for num_missing in range(30):
        for num_extra in range(0, 60, 2):
            extra_shingles = 1000 * (len(core) + 1) + np.arange(num_extra)
            shingles = np.union1d(rng.permutation(pivot)[num_missing:], extra_shingles)
            if crowds.is_in_core(shingles, pivot, threshold):
                core.append(set(shingles.tolist()))
    min_similarity = min(len(a & b) / len(a | b) for a, b in combinations(core, 2))
    assert threshold <= min_similarity < threshold + 0.02


def test_empty_input_returns_no_classes(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().count() == join.survivors().count() == 0


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.9999])
def test_pairs_at_threshold_meet_target_recall(recall):
    forest = LshForestConfig(recall=recall, trees=8 if recall < 0.99 else 32)
    hits = 0
    compute_labels = forest.labeller()
    pair_mask = np.array([[False, True], [False, False]])
    for shingles in mix64(np.arange(100_000, dtype=np.uint64)).reshape(-1, 100):
        pair = np.frombuffer(
            compute_labels(shingles[:90]) + compute_labels(shingles[10:]), np.uint8
        )
        hits += forest.descend(pair.reshape(2, -1), pair_mask).sum()
    assert hits / 1000 >= recall - 3 * math.sqrt(recall * (1 - recall) / 1000) - 0.001


def test_prefix_lengths_adapt_to_target_recall():
    assert sum(LshForestConfig(recall=0.99).prefix_lengths()) > sum(
        LshForestConfig().prefix_lengths()
    )
    with pytest.raises(ValueError, match="more trees"):
        LshForestConfig(threshold=0.05).prefix_lengths()
