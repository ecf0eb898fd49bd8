"""Test the jobs against SQL or Python reference implementations, and test the pipeline stages."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from spokelake import sql
from spokelake.llm import jobs
from spokelake.llm.tables import CORPUS_COLUMNS, read_table
from spokelake.workspace import materialize
from tests.llm.corpus import documents, make_edge_case_documents, query, encode_texts
from tests.llm.test_embedding_dedup import brute_force_dedup as components_of_all_pairs
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import assert_same_rows, records, to_sorted_tuples


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(
        sorted(
            read_table(spark, sample, "documents").select("doc_id", "text").collect()
        )
    )


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "warc_round_trip", "top_inner_products", "ranked_documents"],
)
def test_job_matches_reference_sql(spark, sample, name):
    assert_same_rows(
        getattr(jobs, name)(spark, sample), query(sample, sql.load_statement(name))
    )


@pytest.mark.parametrize("name", ["top_inner_products", "ranked_documents"])
def test_job_survives_executor_loss(spark, sample, losses, name):
    assert_same_rows(
        getattr(jobs, name)(spark, sample), query(sample, sql.load_statement(name))
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, sample, name, stage):
    for rows in (make_edge_case_documents(), []):
        input_df = documents(spark, rows)
        output_df = materialize(stage(spark, input_df, sample))
        assert output_df.dtypes == input_df.dtypes
        assert output_df.exceptAll(input_df).isEmpty()


def test_near_duplicate_classes_match_brute_force(spark, sample, texts):
    expected, _ = brute_force_near_duplicates(list(texts.items()))
    assert (
        sorted(to_sorted_tuples(jobs.near_duplicate_classes(spark, sample))) == expected
    )


def test_shard_report_covers_every_document(spark, sample, texts):
    rows = records(jobs.document_shards(spark, sample).orderBy("doc_id"))
    sizes = Counter()
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        expected = [doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes"]
        assert list(row.values())[:4] == expected and row["grown_shard"] is None
        sizes[row["shard"]] += row["size"]
    assert [sizes[n] for n in range(16)] == pytest.approx(
        [sizes.total() / 16] * 16, rel=0.1
    )


def test_token_report_covers_every_document(spark, sample, texts):
    ids = [np.array([*tokens, 0], "<u4") for tokens in encode_texts(texts.values())]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert sorted(to_sorted_tuples(jobs.token_file_round_trip(spark, sample))) == list(
        expected
    )


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample, texts):
    items = sorted(read_table(spark, sample, "benchmark").collect())
    matches = {
        n: next((i for i, item in items if item in text), None)
        for n, text in texts.items()
    }
    expected = [
        (n, item is not None, item, float(item is not None))
        for n, item in matches.items()
    ]
    assert (
        sorted(to_sorted_tuples(jobs.benchmark_contamination(spark, sample)))
        == expected
    )


def test_spelling_variants_map_to_root_with_equal_or_higher_frequency(spark, sample):
    words = {row["word"]: row for row in records(jobs.spelling_variants(spark, sample))}
    roots = [(row, words[row["root"]]) for row in words.values()]
    assert all(root["form"] is None and root["n"] >= row["n"] for row, root in roots)
    assert any(root is not row for row, root in roots)


def test_embedding_components_match_brute_force(spark, sample):
    _, vectors, labels = zip(*sorted(read_table(spark, sample, "embeddings").collect()))
    expected = components_of_all_pairs(np.array(vectors), np.array(labels))
    assert (
        sorted(to_sorted_tuples(jobs.embedding_components(spark, sample))) == expected
    )


def extract_segments(sequences_df):
    """Yield the document ID, start position and token IDs of each segment in packed sequences."""
    for sequence in records(sequences_df):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == 2048
        for doc_id, segment in zip(
            sequence["doc_ids"], sequence["segments"], strict=True
        ):
            yield doc_id, segment["start"], ids[segment["offset"] :][
                : segment["length"]
            ]


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(spark, sample):
    rows = make_edge_case_documents()
    segments = extract_segments(
        jobs.pack_documents(spark, documents(spark, rows), sample)
    )
    expected = zip(rows, encode_texts(text for _, text in rows))
    actual = Counter((doc_id, token) for doc_id, _, ids in segments for token in ids)
    assert actual == Counter(
        (row[0], token) for row, ids in expected for token in [*ids, 1]
    )


def test_pipeline_returns_no_sequences_for_empty_corpus(spark, tmp_path):
    for name, schema in CORPUS_COLUMNS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_clean_documents_can_be_reconstructed_from_pipeline_output(
    spark, sample, texts
):
    labels = dict(
        read_table(spark, sample, "labels").select("doc_id", "quality").collect()
    )
    items = [row.text for row in read_table(spark, sample, "benchmark").collect()]
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(extract_segments(corpus_pipeline.run(spark, sample))):
        tokens_by_doc[doc_id] += ids
    assert (
        len({texts[n] for n in tokens_by_doc}) == len(tokens_by_doc) > 0.6 * len(texts)
    )
    assert not any(item in texts[n] for n in tokens_by_doc for item in items)
    assert sum(labels.get(n) == 0 for n in tokens_by_doc) < 0.1 * list(
        labels.values()
    ).count(0)
    docs_with_secrets = {
        x.doc_id for x in jobs.secret_findings(spark, sample).collect() if x.spans
    }
    for doc_id, ids in zip(
        tokens_by_doc, encode_texts(texts[n] for n in tokens_by_doc)
    ):
        assert (tokens_by_doc[doc_id] == [*ids, 1]) == (doc_id not in docs_with_secrets)
