import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokelake.llm.query_sharing import SharingDag
from spokelake.llm.ranked_search import (
    TERM_PATTERN,
    SearchIndex,
    SearchSizeConfig,
    search,
)
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import to_sorted_tuples


def extract_terms(text):
    return re.findall(
        TERM_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def brute_force_search(rows, items, k):
    docs = [
        (n, Counter(extract_terms(text)))
        for n, text in rows
        if n is not None and extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(extract_terms(text) if item_id is not None else ())

    def compute_score(terms, counts):
        length_norm = 10 + 90 * counts.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    results = []
    for item_id, terms in queries.items():
        top_k = sorted((-compute_score(terms, counts), n) for n, counts in docs)[:k]
        results += [(item_id, rank, n, -s) for rank, (s, n) in enumerate(top_k, 1) if s]
    return sorted(results)


def run_search(spark, rows, items, k, **options):
    queries_df = spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS term"
    )
    return sorted(
        to_sorted_tuples(search(documents(spark, rows), queries_df, k, **options))
    )


DOCUMENT_ROWS = [
    *make_edge_case_documents(),
    *(
        (100 + n, "The same É é text" if n % 3 == 0 else f"the {generate_text(n, n)}")
        for n in range(90)
    ),
]
QUERY_ITEMS = [
    *((n, f"THE {generate_text(n % 7, 12)} {generate_text(-n, 5)}") for n in range(20)),
    *(
        (30, None),
        (31, ""),
        (32, "unheard"),
        (None, "the"),
        (33, "same"),
        (33, "é"),
        (33, "é"),
    ),
    *(
        (34, "日本語 it's 😀"),
        (35, generate_text("long", 20_000)),
        (36, generate_text("repeated row", 9)),
    ),
]


@pytest.mark.parametrize(
    "sizes",
    [
        SearchSizeConfig(),
        SearchSizeConfig(segment_bytes=900, batch_items=10, vocabulary_bytes=0),
    ],
)
def test_ranking_matches_brute_force_regardless_of_size_config(spark, sizes):
    assert run_search(
        spark, DOCUMENT_ROWS, QUERY_ITEMS, 5, sizes=sizes
    ) == brute_force_search(DOCUMENT_ROWS, QUERY_ITEMS, 5)


@pytest.mark.parametrize(
    "rows, items",
    [([], QUERY_ITEMS), (DOCUMENT_ROWS, []), ([(1, None), (2, "...")], QUERY_ITEMS)],
)
def test_returns_no_rows_without_queries_or_indexable_documents(spark, rows, items):
    assert run_search(spark, rows, items, 5) == []


def test_stored_index_matches_brute_force_after_adding_replacing_and_emptying_parts(
    spark, tmp_path
):
    def search_index(**options):
        return sorted(
            to_sorted_tuples(
                SearchIndex(spark, str(tmp_path)).search(queries_df, 5, **options)
            )
        )

    queries_df = spark.createDataFrame(QUERY_ITEMS, "item_id bigint, text string")
    index = SearchIndex(spark, str(tmp_path), SearchSizeConfig(segment_bytes=9000))
    loads = (
        ("a", DOCUMENT_ROWS[50:]),
        ("b", DOCUMENT_ROWS[40:]),
        ("c", DOCUMENT_ROWS[60:]),
        ("a", DOCUMENT_ROWS[:40]),
        ("c", []),
    )
    for part, rows in loads:
        index.load(part, documents(spark, rows))
    assert search_index() == brute_force_search(DOCUMENT_ROWS, QUERY_ITEMS, 5)
    assert search_index(parts=["b"]) == brute_force_search(
        DOCUMENT_ROWS[40:], QUERY_ITEMS, 5
    )
    assert search_index(parts=["c"]) == []


def test_sharing_dag_matches_naive_sums_with_fewer_additions():
    rng = random.Random(0)
    phrases = [rng.sample(range(60), 8) for _ in range(12)]
    queries = [
        {term for phrase in rng.sample(phrases, 3) for term in phrase}
        for _ in range(200)
    ]
    queries_by_term = [
        [n for n, terms in enumerate(queries) if term in terms] for term in range(60)
    ]
    dag = SharingDag.mine(queries_by_term, len(queries))
    impacts = np.random.default_rng(0).integers(0, 10**9, (60, 7))
    sums = dag.sums(*np.indices(impacts.shape).reshape(2, -1), impacts.ravel(), 7)
    assert sums.tolist() == [
        impacts[list(terms)].sum(axis=0).tolist() for terms in queries
    ]
    assert len(dag.levels) > 2 and dag.additions < 0.4 * sum(
        len(terms) - 1 for terms in queries
    )
