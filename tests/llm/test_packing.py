import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokelake.llm import jobs
from spokelake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    chunk_documents,
    pack,
    pack_by_dot_product,
    build_training_sequences,
)
from spokelake.llm.tables import read_table
from spokelake.llm.tokens import CachingEncoder, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    encode_texts,
)
from tests.support import records

TEXT_FRAGMENTS = [
    *"aéàíЖω× ü\n\n  .,!'s1\t\u00a0\u2003\x85😀",
    "<|endoftext|>",
    "'ll",
    "the",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer.to_str())

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check_encoding()


def test_examples_with_complementary_demands_are_packed_together():
    lengths = np.array([50] * 40 + [101])
    loss_tokens = np.array([45] * 20 + [5] * 20 + [0])
    sequence_ids, _ = pack_by_dot_product(
        lengths, loss_tokens, SequenceLimits(100, 4, 50)
    )
    assert sequence_ids.max() + 1 == 20 and sequence_ids[-1] == -1


def reference_dot_product_packing(demands, capacity):
    """Fill sequences one at a time, greedily adding the highest-scoring example that fits."""
    weights = demands.mean(axis=0) / capacity
    pending = sorted(range(len(demands)), key=lambda n: tuple(demands[n]))
    placements = {}
    for sequence_id in range(len(demands)):
        remaining = capacity.copy()
        while candidates := [n for n in pending if (demands[n] <= remaining).all()]:
            best = max(
                candidates,
                key=lambda n: (weights * demands[n] * remaining / capacity**2).sum(),
            )
            placements[best] = sequence_id, capacity[0] - remaining[0]
            remaining -= demands[best]
            pending.remove(best)
    return [placements[n] for n in range(len(demands))]


def test_placement_matches_reference_and_depends_on_loss_tokens():
    rng = np.random.default_rng(0)
    limits = SequenceLimits(200, 5, 110)
    lengths = rng.integers(1, 110, 150)
    loss_tokens = rng.integers(0, lengths + 1)
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    actual = list(zip(*pack_by_dot_product(lengths, loss_tokens, limits)))
    assert actual == reference_dot_product_packing(demands, np.array(astuple(limits)))
    assert actual != list(zip(*pack_by_dot_product(lengths, 0 * loss_tokens, limits)))


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_packing_instruction_data_respects_all_limits(spark, in_one_pass):
    # Synthetic prompts and answers.
    rows = [
        (n, generate_text(n, n % 23), None if n % 9 == 0 else generate_text(-n, n % 17))
        for n in range(400)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, prompt string"
    )
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    chunks_df = chunk_documents(
        examples_df, get_tokenizer_path(), 1, limits, prompt="prompt"
    )
    if in_one_pass:
        packed_df = build_training_sequences(
            examples_df, get_tokenizer_path(), 1, limits, "prompt", pad_id=9
        )
    else:
        packed_df = assemble_sequences(
            pack(chunks_df, limits, pool_size=200), limits, pad_id=9
        )
    segment_tokens, loss_tokens = {}, Counter()
    for sequence in records(packed_df):
        ids, segments, end = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["segments"],
            0,
        )
        assert len(ids) == 128 and len(segments) <= 4
        assert sum(segment["loss_tokens"] for segment in segments) <= 64
        for segment in segments:
            assert segment["offset"] == end
            end += segment["length"]
            segment_tokens[segment["doc_id"], segment["start"]] = ids[
                segment["offset"] : end
            ]
            loss_tokens[segment["doc_id"]] += segment["loss_tokens"]
        assert set(ids[end:]) <= {9}
    answers, prompts = (
        encode_texts([row[column] for row in rows]) for column in (1, 2)
    )
    all_tokens = [
        token for key in sorted(segment_tokens) for token in segment_tokens[key]
    ]
    assert all_tokens == [
        token for p, a in zip(prompts, answers) for token in [*p, *a, 1]
    ]
    assert loss_tokens == {n: len(answer) + 1 for n, answer in enumerate(answers)}


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_each_token_of_edge_case_rows_is_in_exactly_one_chunk(spark, rows):
    chunks_df = chunk_documents(
        documents(spark, rows), get_tokenizer_path(), 1, SequenceLimits()
    )
    actual = records(
        pack(chunks_df.selectExpr("*", "'extra' AS offset", "'extra' AS pool"))
    )
    expected = [
        (doc_id, start, np.array([*ids, 1][start : start + 2048], "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows]))
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert Counter(
        (row["doc_id"], row["start"], row["ids"]) for row in actual
    ) == Counter(expected)
    assert len({(row["sequence_id"], row["offset"]) for row in actual}) == len(actual)


def test_packing_job_reports_all_chunks_within_limits_with_low_padding(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = {
        n: np.array([*tokens, 1], "<u4")
        for n, tokens in zip(texts, encode_texts(texts.values()))
    }
    chunks = records(jobs.packed_pieces(spark, sample).orderBy("offset"))
    usage = defaultdict(lambda: np.zeros(3, int))
    token_counts = Counter()
    for chunk in chunks:
        tokens = tokens_by_doc[chunk["doc_id"]]
        assert chunk["ids_crc32"] == zlib.crc32(
            tokens[chunk["start"] :][: chunk["length"]]
        )
        assert (chunk["doc_tokens"], chunk["offset"]) == (
            len(tokens),
            usage[chunk["sequence_id"]][0],
        )
        usage[chunk["sequence_id"]] += (chunk["length"], 1, chunk["loss_tokens"])
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {n: len(tokens) for n, tokens in tokens_by_doc.items()}
    assert tuple(np.max([*usage.values()], axis=0)) == astuple(jobs.SEQUENCE_LIMITS)
    assert token_counts.total() > 0.98 * 2048 * len(usage)
