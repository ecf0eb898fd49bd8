import random
import re
from collections import Counter

import pytest

from spokelake.llm import spelling
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import sort_rows, to_sorted_tuples


def is_within_one_edit(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[prefix_len:] == longer[prefix_len + 1 :]


def brute_force_variants(counts):
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sort_rows(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def run_group_variants(spark, rows):
    counts_df = spark.createDataFrame(rows, "word string, n bigint")
    return to_sorted_tuples(
        spelling.group_variants(counts_df.selectExpr("*", "'x' AS node", "'x' AS root"))
    )


def make_dense_vocabulary(seed):
    rng = random.Random(seed)
    words = ("".join(rng.choices("aaabé😀", k=rng.randint(1, 7))) for _ in range(900))
    return {word: rng.choice([1, 2, 2, 4, 9, 20, 50, 200]) for word in words}


def test_dense_vocabulary_with_ties_and_chains_matches_brute_force(spark):
    counts = make_dense_vocabulary(0) | {
        "z" * length: 2**length for length in range(3, 20)
    }
    assert run_group_variants(spark, list(counts.items())) == brute_force_variants(
        counts
    )


def test_skewed_node_matches_brute_force_when_salted(spark, salted):
    counts = {
        f"stem{a}{b}": 3 + n
        for n, a in enumerate("abcdefghij")
        for b in ("", *"abcdefghij")
    }
    assert run_group_variants(spark, list(counts.items())) == brute_force_variants(
        counts
    )


def test_handles_very_long_words_and_drops_invalid_rows(spark):
    long_word = "x" * 9000
    counts = {
        long_word: 9,
        f"{long_word}y": 3,
        f"y{long_word}": 3,
        f"{long_word[1:]}z": 30,
        "twice": 4,
    }
    edge_case_rows = [("twice", 2), (None, 5), ("", 5), ("twine", None), ("twic", 0)]
    assert run_group_variants(
        spark, [*(counts | {"twice": 2}).items(), *edge_case_rows]
    ) == brute_force_variants(counts)


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_documents(), (10, "ÉCOLE École ÉcolE×, ÉCOLE")], []]
)
def test_counts_words_over_full_text(spark, rows):
    words = (
        word
        for _, text in rows
        for word in re.findall(spelling.WORD_PATTERN, text or "")
    )
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words
    )
    counts_df = spelling.count_words(
        spelling.extract_word_occurrences(documents(spark, rows))
    )
    assert dict(to_sorted_tuples(counts_df)) == {
        w: n for w, n in counts.items() if len(w) >= 5 and n >= 3
    }


def test_empty_input_returns_no_rows(spark):
    assert run_group_variants(spark, []) == []


def test_traversal_recovers_from_executor_loss(spark, losses):
    counts = {"house": 40, "horse": 9, "hose": 4, "hoses": 2, "mouse": 40, "tree": 3}
    assert run_group_variants(spark, list(counts.items())) == brute_force_variants(
        counts
    )
