"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between the classes, and a hinge-loss model is fitted to the scaled
vectors by dual coordinate descent (Hsieh et al., 2008). Margins are calibrated to probabilities
with a sigmoid fitted to cross-validated margins (Platt, 1999).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokelake.llm import tasks
from spokelake.llm.tables import sanitise_text
from spokelake.llm.words import HASH_BASE, WordBatch, mix64, window_hashes
from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches, ship_package

FEATURE_BITS = 20
NUM_FOLDS = 3
MIN_DOCUMENT_FREQUENCY = 3

_MODEL_COLUMNS = (
    "ratios binary, weights binary, bias double, slope double, shift double"
)

# For word shapes, map letters, digits and non-ASCII bytes to a character class; keep other bytes.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[list(string.ascii_lowercase.encode())] = ord("a")
_BYTE_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPE_TABLE[list(string.digits.encode())] = ord("0")
_BYTE_SHAPE_TABLE[0x80:] = ord("a")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids as a flat array with CSR-style offsets.

    Features are word 1- and 2-grams, word-shape 1- to 3-grams, and indicators for the word count
    being below each power of two. A word's shape encodes the character class of its first and last
    byte, whether it is long, and whether it repeats the previous word or ends a repeated 4-gram.
    """
    words = WordBatch.of(texts, lower=False)
    text_ids = words.owners().astype(np.uint64)
    shapes = _BYTE_SHAPE_TABLE.take(words.first_bytes) << 8 | _BYTE_SHAPE_TABLE.take(
        words.last_bytes
    )
    shapes = shapes << 1 | (words.lengths > 24)
    shapes = shapes << 2 | _repetition_flags(words.hashes, text_ids)

    keys = []
    for hashes, ngram_sizes in ((words.hashes, (1, 2)), (mix64(shapes), (1, 2, 3))):
        for n in ngram_sizes:
            ngrams = (
                window_hashes(hashes, n) + np.uint64(n)
            ) * HASH_BASE >> 64 - FEATURE_BITS
            ngram_text_ids = text_ids[: len(ngrams)]
            keys.append(
                (ngram_text_ids << FEATURE_BITS | ngrams)[
                    ngram_text_ids == text_ids[n - 1 :]
                ]
            )
    short_text_ids, exponents = np.nonzero(
        np.diff(words.bounds)[:, None] < 2 ** np.arange(8)
    )
    keys.append((short_text_ids << FEATURE_BITS | exponents).astype(np.uint64))

    key_dtype = np.uint32 if len(texts) <= 2 ** (32 - FEATURE_BITS) else np.uint64
    keys = np.sort(np.concatenate(keys, dtype=key_dtype, casting="unsafe"))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    starts = np.searchsorted(
        keys, np.arange(len(texts), dtype=key_dtype) << FEATURE_BITS
    )
    return (keys & 2**FEATURE_BITS - 1).astype(np.uint32), np.append(starts, len(keys))


def _repetition_flags(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return per-word bit flags: 1 if it repeats the previous word, 2 if it ends a repeated 4-gram."""
    salted_hashes = hashes + text_ids * HASH_BASE
    flags = np.zeros(len(hashes), np.uint64)
    flags[1:] = salted_hashes[1:] == salted_hashes[:-1]
    index_bits = len(hashes).bit_length()
    ngrams = window_hashes(salted_hashes, 4) >> index_bits << index_bits
    ngrams = np.sort(ngrams | np.arange(len(ngrams), dtype=np.uint64))
    repeated_ngrams = ngrams[1:][ngrams[1:] >> index_bits == ngrams[:-1] >> index_bits]
    ends = (repeated_ngrams & 2**index_bits - 1).astype(np.int64) + 3
    flags[ends[text_ids[ends] == text_ids[ends - 3]]] += 2
    return flags


@dataclass(frozen=True)
class QualityModel:
    """NBSVM model. Its arrays have ``2 ** FEATURE_BITS`` entries regardless of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the SVM margin of each text from the output of :func:`features`."""
        text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        values = self.ratios.take(feature_ids)
        dot_products = np.bincount(
            text_ids, values * self.weights.take(feature_ids), len(offsets) - 1
        )
        norms = np.sqrt(np.bincount(text_ids, values * values, len(offsets) - 1))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def scorer(self, spark: SparkSession) -> Callable[[str], Column]:
        """Return a function that maps a text column name to the probability of label 1.

        Null texts are scored as empty strings.
        """
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            margins = [np.empty(0)]
            for row_slice in tasks.slice_by_size(
                tasks.to_bytes_and_offsets(texts)[1], 2**19
            ):
                margins.append(model.margins(*features(texts[row_slice])))
            return pa.array(
                _sigmoid(model.slope * np.concatenate(margins) + model.shift)
            )

        return lambda col_name: probability(sanitise_text(col_name))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio of label 1 to label 0, or 0 for rare features."""
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for feature_ids, label in zip(examples, labels):
        counts[label][feature_ids] += 1
    doc_frequencies = counts.sum(axis=0)
    # Smooth both classes towards the overall rate so that class imbalance does not bias the ratios.
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    rates = (counts + (doc_frequencies + 1) / (len(labels) + 2) * 10) / (
        class_sizes + 10
    )
    ratios = np.where(
        doc_frequencies >= MIN_DOCUMENT_FREQUENCY, np.log(rates[1] / rates[0]), 0
    )
    return ratios.astype(np.float32)


def fit_linear_svm(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    cost: float = 1.0,
    epochs: int = 12,
) -> QualityModel:
    """Minimise the regularised hinge loss on L2-normalised vectors by dual coordinate descent."""
    ratios = log_count_ratios(examples, labels)
    vectors = []
    for feature_ids in examples:
        feature_ids = feature_ids[ratios.take(feature_ids) != 0]
        values = ratios.take(feature_ids)
        vectors.append((feature_ids, values / (np.linalg.norm(values) or 1)))
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    bias = 0.0
    signs = (2 * labels - 1).tolist()
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            (feature_ids, values), sign = vectors[i], signs[i]
            gradient = sign * (float(weights.take(feature_ids) @ values) + bias) - 1
            curvature = 2 if len(feature_ids) else 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[feature_ids] += sign * step * values
                bias += sign * step
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return QualityModel(ratios, weights, bias)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid slope and shift that map margins to probabilities, using damped Newton steps."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(labels))])
    params = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(inputs @ params)
        hessian = (inputs.T * (predicted * (1 - predicted))) @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (predicted - targets) + 1e-3 * params
        )
        params -= step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def fit(examples: Sequence[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit a calibrated model. Duplicate examples share a cross-validation fold to prevent leakage."""
    folds = np.array(
        [int(feature_ids.sum()) % NUM_FOLDS for feature_ids in examples], int
    )
    margins = np.zeros(len(labels))
    for fold in range(NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = fit_linear_svm(
            [examples[i] for i in train_indices], labels[train_indices]
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(examples[i], np.array([0, len(examples[i])]))[0]
    model = fit_linear_svm(examples, labels)
    return QualityModel(
        model.ratios, model.weights, model.bias, *fit_platt_scaling(margins, labels)
    )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 48 * 2**20,
) -> QualityModel:
    """Train a model on the ``documents`` that have a ``label`` of 0 or 1 in ``labels``.

    Samples the ``max_examples`` ids with the smallest hashes, then drops trailing examples until
    the total text size fits in ``max_bytes``. Texts are never truncated. Null ids, other label
    values, ids with conflicting labels and individual texts larger than ``max_bytes`` are excluded.
    If an id has several texts, only one is used. With no examples, every score is 0.5. Training
    runs in a single task, and only the model is collected to the driver.
    """
    labels_by_id = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).groupBy("doc_id")
    label_range_df = labels_by_id.agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("most")
    )
    sampled_labels_df = (
        label_range_df.filter("label = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts_df = documents.select("doc_id", sanitise_text().alias("text"))
    texts_df = texts_df.filter(F.octet_length("text") <= max_bytes)
    labelled_df = LookupTable.of(sampled_labels_df.drop("most")).join(
        texts_df, "doc_id", "inner"
    )

    def featurize(batches: Batches) -> Batches:
        for batch in tasks.split_batches_by_bytes(batches, "text"):
            encoded_features = tasks.to_binary_array(*features(batch["text"]))
            yield batch.drop_columns("text").append_column("features", encoded_features)

    ranked_df = labelled_df.select(
        F.xxhash64("doc_id").alias("rank"),
        "label",
        F.octet_length("text").alias("bytes"),
        "text",
    )
    examples_df = (
        map_batches(
            ranked_df, featurize, "rank bigint, label int, bytes int, features binary"
        )
        .groupBy("rank", "label")
        .agg(F.max(F.struct("bytes", "features")).alias("example"))
    )
    cumulative_bytes = F.sum("example.bytes").over(Window.orderBy("rank"))
    sample_df = examples_df.withColumn("filled", cumulative_bytes).filter(
        F.col("filled") <= max_bytes
    )
    single_partition_df = sample_df.select("label", "example.features").coalesce(1)
    model_rows = map_batches(single_partition_df, _fit_sample, _MODEL_COLUMNS).collect()
    if not model_rows:
        return fit([], np.empty(0, int))
    ratios, weights, *scalars = model_rows[0]
    return QualityModel(
        *(np.frombuffer(x, np.float32) for x in (ratios, weights)), *scalars
    )


def _fit_sample(batches: Batches) -> Batches:
    examples, labels = [], []
    for batch in batches:
        data, offsets = tasks.to_bytes_and_offsets(batch["features"])
        examples += [
            data[start:end].view(np.uint32) for start, end in pairwise(offsets)
        ]
        labels += batch["label"].to_pylist()
    model = fit(examples, np.array(labels, int))
    encoded_arrays = model.ratios.tobytes(), model.weights.tobytes()
    yield tasks.to_record_batch(
        [(*encoded_arrays, model.bias, model.slope, model.shift)], _MODEL_COLUMNS
    )
