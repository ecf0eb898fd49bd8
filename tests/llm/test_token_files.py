from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokelake.llm import token_files
from spokelake.llm.ans import FrequencyTable
from spokelake.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    encode_texts,
)
from tests.support import records


@pytest.mark.parametrize("count", [0, 1, 255, 257, 5000, 600_001])
def test_ans_coder_round_trips_and_compresses_near_entropy(count):
    symbols = np.random.default_rng(count).zipf(1.3, count) % 70_000
    counts = np.bincount(symbols, minlength=1)
    table = FrequencyTable.from_counts(counts)
    states, words = table.encode(symbols)
    assert table.decode(states, words, count).tolist() == symbols.tolist()
    assert 32 * len(words) <= 1.02 * -np.log2(counts[symbols] / max(count, 1)).sum()


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="no slot"):
        FrequencyTable.from_counts(np.array([3, 0, 1])).encode(np.array([1]))


def test_decode_detects_corrupt_bytes_and_mismatched_table():
    token_ids = np.arange(300) % 7
    table = FrequencyTable.from_counts(np.bincount(token_ids))
    block = token_files.encode_block(
        table, pa.array([4, None]), np.array([100, 200]), token_ids
    )
    for offset in range(len(block)):
        corrupt_block = (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        )
        with pytest.raises(token_files.CorruptBlockError):
            token_files.decode_block(table, corrupt_block)
    with pytest.raises(ValueError):
        token_files.decode_block(FrequencyTable.from_counts(np.arange(1, 8)), block)


@pytest.mark.parametrize("has_rows", [True, False])
def test_documents_round_trip_in_id_order(spark, tmp_path, has_rows):
    rows = (
        make_edge_case_documents()
        + [(n * 37 % 211 + 10, generate_text(n, n)) for n in range(200)]
    ) * has_rows
    docs_df = documents(spark, rows)
    output_dir = str(tmp_path / "with space")
    token_files.write_token_files(
        docs_df, output_dir, get_tokenizer_path(), 0, 50_000, 2000
    )
    actual = sorted(
        records(token_files.read_token_files(spark, output_dir)),
        key=lambda x: x["start"],
    )

    expected_bytes = [
        np.array([*ids, 0], "<u4").tobytes()
        for ids in encode_texts([text for _, text in rows])
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    assert Counter((x["doc_id"], x["ids"]) for x in actual) == Counter(
        zip(doc_ids, expected_bytes)
    )
    end_offsets = np.cumsum([x["n_tokens"] for x in actual]).tolist()
    assert [x["start"] for x in actual] == [0, *end_offsets][:-1]
    sort_keys = [(x["doc_id"] is not None, x["doc_id"] or 0) for x in actual]
    assert sort_keys == sorted(sort_keys)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, output_dir, get_tokenizer_path(), 0)
