import numpy as np
import pyarrow as pa
import pytest

from spokelake.llm import jobs, quality
from spokelake.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import records, to_sorted_tuples


def junk(seed):
    """Generate deliberately corrupted synthetic text."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 40).split())


def compute_text_features(*texts):
    features, offsets = quality.features(pa.array(texts))
    return np.split(features, offsets[1:-1])


def scores(spark, model, rows):
    scored_df = documents(spark, rows).select(
        "doc_id", model.scorer(spark)("text").alias("score")
    )
    return [tuple(row) for row in scored_df.collect()]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b c a b c a", "", "b c a b", generate_text(1, 300), "a"]
    for batched_features, text in zip(compute_text_features(*texts), texts):
        assert batched_features.tolist() == compute_text_features(text)[0].tolist()


def test_log_count_ratio_sign_matches_feature_class():
    examples = [np.array([1, 3])] * 50 + [np.array([2, 3])] * 200 + [np.array([4])]
    ratios = quality.log_count_ratios(examples, np.array([1] * 50 + [0] * 201))
    assert ratios[1] > 1 and ratios[2] < -1 and abs(ratios[3]) < 0.1 and ratios[4] == 0


def test_svm_fits_separable_examples_with_unit_margin():
    examples = [np.array([1])] * 9 + [np.array([2])] * 9
    labels = np.array([1] * 9 + [0] * 9)
    model = quality.fit_linear_svm(examples, labels, epochs=100)
    assert model.margins(np.array([1, 2]), np.arange(3)) == pytest.approx(
        [1, -1], abs=0.05
    )


def test_held_out_predictions_meet_per_class_recall(spark, sample):
    scored_df = jobs.quality_scores(spark, sample)
    rows = records(
        scored_df.join(read_table(spark, sample, "labels"), "doc_id").filter("held_out")
    )
    for label, min_recall in ((1, 0.97), (0, 0.7)):
        hits = [row["predicted"] == label for row in rows if row["quality"] == label]
        assert sum(hits) / len(hits) >= min_recall


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    rows = [
        (n, generate_text(n, 40) if n % 2 else junk(n)) for n in range(100, 200)
    ] + make_edge_case_documents()
    labels = [(n, n % 2) for n in range(100, 200)] * 2
    labels += [(None, 1), (5, None), (6, 0), (6, 1), (9, 7)]
    model = quality.train(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id bigint, label int"),
    )
    actual = scores(
        spark,
        model,
        [
            *make_edge_case_documents(),
            (20, junk("new")),
            (21, generate_text("new", 50)),
        ],
    )
    assert len(actual) == len(make_edge_case_documents()) + 2
    assert all(0 <= score <= 1 for _, score in actual)
    actual = dict(actual)
    assert actual[1] == actual[2] and actual[20] < 0.2 and actual[21] > 0.8


@pytest.mark.parametrize("labels, max_bytes", [([], 10**6), ([(5, 1)], 0)])
def test_score_is_one_half_without_training_examples(spark, labels, max_bytes):
    labels_df = spark.createDataFrame(labels, "doc_id bigint, label int")
    model = quality.train(
        documents(spark, make_edge_case_documents()), labels_df, max_bytes=max_bytes
    )
    assert scores(spark, model, [(1, "some text")]) == [(1, 0.5)]
    assert scores(spark, model, []) == []


def test_oversized_texts_do_not_displace_other_training_examples(spark):
    rows = [(n, generate_text(n, 40) if n % 2 else junk(n)) for n in range(60)]
    labels_df = spark.range(90).selectExpr("id AS doc_id", "int(id % 2) AS label")
    oversized_rows = [(n, "word " * 9000) for n in range(60, 90)]
    baseline_model, model_with_oversized = (
        quality.train(documents(spark, training_rows), labels_df, max_bytes=40_000)
        for training_rows in (rows, rows + oversized_rows)
    )
    assert (
        baseline_model.weights.any()
        and (baseline_model.weights == model_with_oversized.weights).all()
    )


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    labels_df = read_table(spark, sample, "labels").selectExpr("doc_id", flip_expr)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    expected, actual = (
        to_sorted_tuples(jobs.quality_scores(spark, source))
        for source in (sample, tmp_path)
    )
    assert expected == actual


def test_svm_loss_matches_reference_subgradient_solver():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 80)
    feature_mask = rng.random((80, 12)) < 0.3 + 0.3 * (
        labels[:, None] == np.arange(12) % 2
    )
    model = quality.fit_linear_svm(
        [np.flatnonzero(row) for row in feature_mask], labels, epochs=300
    )
    scaled = feature_mask * model.ratios[:12]
    inputs = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1)[:, None], np.ones(80)]
    )
    signed = inputs * (2 * labels - 1)[:, None]

    def compute_loss(weights):
        return weights @ weights / 2 + np.maximum(0, 1 - signed @ weights).sum()

    ref_weights = np.zeros(13)
    for step in range(1, 20_000):
        ref_weights -= (
            ref_weights - signed[signed @ ref_weights < 1].sum(axis=0)
        ) / step
    assert compute_loss(np.append(model.weights[:12], model.bias)) == pytest.approx(
        compute_loss(ref_weights), rel=0.01
    )
