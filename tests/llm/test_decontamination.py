import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokelake.llm.decontamination import (
    find_benchmark_matches,
    greedy_string_tiling,
    mark_contaminated,
    extract_seeds,
    tile_from_seeds,
)
from spokelake.llm.words import WordBatch
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

WORD_LISTS = st.lists(st.integers(1, 3), max_size=45)


def reference_greedy_tiling(item, text, min_length):
    """Compute tiles by repeatedly marking the longest unmarked match."""
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_length - 1, -1):
        for item_pos in range(len(item) - length + 1):
            for text_pos in range(len(text) - length + 1):
                if (
                    item[item_pos : item_pos + length]
                    == text[text_pos : text_pos + length]
                ):
                    item[item_pos : item_pos + length] = "i" * length
                    text[text_pos : text_pos + length] = "t" * length
                    tiles.append((item_pos, text_pos, length))
    return sorted(tiles)


@settings(max_examples=200, deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 4))
def test_tiling_matches_reference_with_and_without_seeds(item, text, min_length):
    expected = reference_greedy_tiling(item, text, min_length)
    assert greedy_string_tiling(item, text, min_length) == expected
    words = WordBatch.of(
        pa.array([" ".join(map(str, seq)) for seq in (item, [], text, [1, 2])])
    )
    seeds = extract_seeds(words, min_length).to_pylist()
    item_starts, text_starts = (
        {x["seed"]: x["starts"] for x in seeds if x["number"] == n} for n in (0, 2)
    )
    shared = [
        {"places": item_starts[seed], "starts": text_starts[seed]}
        for seed in item_starts.keys() & text_starts
    ]
    assert (
        shared and tile_from_seeds(words.of_text(0), shared, min_length)
    ) == expected


def test_repetitive_texts_are_tiled_in_near_linear_time():
    start_time = time.process_time()
    assert greedy_string_tiling([1] * 1000 + [2] + [1] * 999, [1] * 20_000, 4) == [
        (0, 0, 1000),
        (1001, 1000, 999),
    ]
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize("index_bytes", [2**20, 16])
def test_detects_reordered_and_reworded_items(spark, salted, index_bytes):
    # Synthetic benchmark items and documents contaminated with them.
    items = [(n, generate_text(f"item {n}", 40)) for n in range(3)]
    words = [text.split() for _, text in items]
    chunks = [" ".join(words[1][n : n + 5]) for n in range(0, 40, 5)]
    random.Random(0).shuffle(chunks)
    contaminated = {
        100: generate_text("before", 50_000) + " " + items[0][1],
        101: f" {generate_text('between', 3)} ".join(chunks),
        102: "“" + "—".join(words[2]).upper() + "”",
        103: " ".join(
            "other" if n % 8 == 7 else word for n, word in enumerate(words[2])
        ),
        104: " ".join(words[0][:20]),
        105: "so A, b c!",
    }
    clean = [
        (200, " ".join(words[0][:19] * 9)),
        (201, " ".join(words[0][::-1])),
        (202, "a b"),
    ]
    edge_case_items = [
        (7, None),
        (8, ""),
        (9, "a b c"),
        (11, "?"),
        (None, generate_text("unused", 9)),
    ]
    edge_case_items += [items[0], (10, items[0][1])]
    benchmark_df = spark.createDataFrame(
        items + edge_case_items, "item_id bigint, text string"
    )
    corpus_df = documents(
        spark,
        [
            *contaminated.items(),
            (104, contaminated[104]),
            *clean,
            *make_edge_case_documents(),
        ],
    )

    marked_df = mark_contaminated(
        corpus_df,
        find_benchmark_matches(corpus_df, benchmark_df, index_bytes=index_bytes),
    )
    actual_df = marked_df.filter("contaminated").select(
        "document.doc_id", "item_id", "coverage"
    )
    expected = [
        (100, 0, 1),
        (101, 1, 1),
        (102, 2, 1),
        (103, 2, 35 / 40),
        *[(104, 0, 0.5)] * 2,
    ]
    assert sorted(map(tuple, actual_df.collect())) == [*expected, (105, 9, 1)]
    assert marked_df.count() == corpus_df.count()


def test_empty_input_returns_no_matches(spark):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(1, 9))], "item_id bigint, text string"
    )
    assert find_benchmark_matches(documents(spark, []), benchmark_df).count() == 0
    assert (
        find_benchmark_matches(
            documents(spark, make_edge_case_documents()), benchmark_df.limit(0)
        ).count()
        == 0
    )


def test_scans_corpus_once_when_benchmark_is_too_large_to_broadcast(spark, salted):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    rows = [(n, generate_text(n, 30)) for n in range(50)]
    corpus_df = (
        documents(spark, rows).select("text").mapInArrow(count_rows, "text string")
    )
    benchmark_df = spark.createDataFrame(rows[::2], "item_id bigint, text string")
    assert (
        find_benchmark_matches(corpus_df, benchmark_df, index_bytes=64).count() == 25
        and rows_scanned.value == 50
    )
