"""Secret detection and redaction using only built-in Spark functions.

Three regular expressions match secrets with a recognisable format. Any other long token is scored
by two character-level Markov models, one of random strings and one of ordinary identifiers, and is
flagged as a secret if it is much more likely under the first.
"""

from __future__ import annotations

import codecs
import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.functions.columns import typed_literal
from spokelake.llm.tables import sanitise_text
from spokelake.operators.frames import repartition_across_cores
from spokelake.workspace import materialize

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *"+/_=-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
SMOOTHING = 0.5
# Interpolation weight of the character-class model in each transition probability.
CLASS_WEIGHT = 0.3
RANDOM_LABEL = "random"

# Words that are common in identifiers and paths, whatever the language of the surrounding text.
CODE_WORDS = """
    access account adapter admin analysis application archive array attribute backup batch binary
    block buffer build builder cache callback check class client cluster column command config
    connection context controller copy create data database debug default delete deploy device
    directory display document download driver element engine error event example exception export
    field file filter format framework function group handler header helper home image import index
    input install instance job json key layout length library linux list listener load local lock
    log main manager mapping max memory message method model module network node number object
    option output package parser path plugin policy process project property provider public python
    query queue reader release report request resource response result runtime schema script server
    service session settings share size snapshot socket source static status storage stream string
    support system table task template test text thread type update user util value version view
    window worker wrapper write""".split()

# Patterns for a credential assignment, a cloud access key id and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"(AKIA[A-Z0-9]{16,})"
HEX_PATTERN = r"([0-9a-f]{24,})"
# Kind -> (pattern, minimum secret length). Group 1 captures the secret and must end the match.
BASE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": (ACCESS_KEY_PATTERN, 20),
    "hex": (HEX_PATTERN, 24),
}

_SPAN_ARRAY_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"
_SCAN_CHUNK_SIZE = 256
_NUM_STATES = len(ALPHABET) + 1
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_=-]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _array_indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(values, lambda _, i: i)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0, then the running sums or maxima of longs. Chunked, as appends copy the array."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items, F.array(initial), lambda acc, x: _append_accumulated(acc, combine, x)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, zero, combine))
        return _let(
            scan(totals, zero),
            lambda prefixes: F.flatten(
                F.transform(
                    chunks,
                    lambda chunk, i: F.slice(
                        scan(chunk, prefixes[i]), 2, _SCAN_CHUNK_SIZE
                    ),
                )
            ),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    zero = F.lit(0).cast("long")
    return F.array_prepend(_let(_let(values, split_into_chunks), scan_chunks), zero)


def _append_accumulated(
    acc: Column, combine: Callable[[Column, Column], Column], item: Column
) -> Column:
    return F.array_append(acc, combine(F.element_at(acc, -1), item))


def _encode_transitions(token: Column) -> Column:
    """Encode each pair of adjacent characters as one integer. State 0 is the start state."""
    char_states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )
    return _let(
        char_states,
        lambda states: F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        ),
    )


@dataclass(frozen=True)
class MarkovScorer:
    """Scores tokens by the log-likelihood ratio (random vs. ordinary) of each character bigram."""

    log_ratios: list[float]
    shortest: int = 20
    fewest_characters: int = 8
    least_evidence: float = 8.0
    least_evidence_per_character: float = 0.3

    @classmethod
    def train(cls, samples: DataFrame) -> MarkovScorer:
        """Fit transition counts of ``value`` for each ``is_secret`` class, dropping rows with nulls.

        An eighth of the values is held out to set the threshold between the highest-scoring
        ordinary strings and the lowest-scoring secrets. Characters outside ``ALPHABET`` reset the
        chain. If either class has no samples, the scorer detects nothing.
        """
        samples = materialize(
            samples.select("value", "is_secret").filter("value != ''").dropna()
        )
        is_held_out = F.pmod(F.xxhash64("value"), F.lit(8)) == 0
        transition = F.explode(_encode_transitions(F.col("value"))).alias("step")
        transitions = samples.filter(~is_held_out).select("is_secret", transition)
        counts = np.zeros((2, _NUM_STATES**2))
        for is_secret, code, count in (
            transitions.groupBy("is_secret", "step").count().collect()
        ):
            counts[int(is_secret), code] = count
        if not counts.any(axis=1).all():
            return cls([0.0] * _NUM_STATES**2)
        ordinary_probs, random_probs = map(
            _transition_probabilities, counts.reshape(2, _NUM_STATES, _NUM_STATES)
        )
        return cls(np.log(random_probs / ordinary_probs).ravel().tolist())._tuned(
            samples.filter(is_held_out)
        )

    def _tuned(self, held_out: DataFrame) -> MarkovScorer:
        score_per_char = self.log_likelihood_ratio(F.col("value")) / F.length("value")
        by_class = held_out.filter(F.length("value") >= self.shortest).groupBy(
            "is_secret"
        )
        percentiles = dict(
            by_class.agg(F.percentile_approx(score_per_char, [0.01, 0.999])).collect()
        )
        if len(percentiles) < 2:
            return self
        ordinary_high = percentiles[False][1]
        secret_low = percentiles[True][0]
        return replace(
            self,
            least_evidence_per_character=max(
                ordinary_high, (ordinary_high + secret_low) / 2
            ),
        )

    def accuracy(self, samples: DataFrame) -> tuple[float | None, float | None]:
        """Return precision and recall on labelled tokens. Either is None if undefined."""
        predictions = samples.select(
            "is_secret", self.is_random(F.col("value")).alias("is_found")
        )
        true_positives = F.expr("count_if(is_secret AND is_found)")
        metrics = (
            F.try_divide(true_positives, F.count_if(name))
            for name in ("is_found", "is_secret")
        )
        return tuple(predictions.agg(*metrics).first())

    def log_likelihood_ratio(self, token: Column) -> Column:
        log_ratios = typed_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, code: acc + log_ratios[code],
        )

    def is_random(self, token: Column) -> Column:
        """Check if the ratio exceeds the threshold, excluding repetitive filler like ``xxxx``."""
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(token, ""))) >= self.fewest_characters
        )
        length_threshold = F.length(token) * self.least_evidence_per_character
        threshold = F.greatest(length_threshold, F.lit(self.least_evidence))
        return has_enough_distinct_chars & (
            self.log_likelihood_ratio(token) > threshold
        )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities. Class backoff keeps unseen words from looking random."""
    class_sizes = np.array([1, *map(len, CHARACTER_CLASSES)])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    by_char, by_class = (
        counts + SMOOTHING,
        membership.T @ counts @ membership + SMOOTHING,
    )
    by_char, by_class = (
        matrix / matrix.sum(axis=1, keepdims=True) for matrix in (by_char, by_class)
    )
    return (1 - CLASS_WEIGHT) * by_char + CLASS_WEIGHT * membership @ (
        by_class / class_sizes
    ) @ membership.T


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 300
) -> DataFrame:
    """Generate synthetic samples from about ``max_documents`` texts of an unlabelled corpus.

    Ordinary strings are identifiers, paths, versions and timestamps. They combine ``CODE_WORDS``
    with words from the corpus, so that its languages aren't scored as random. Random strings are
    hash digests in common key encodings.
    """
    num_buckets = max(1, math.ceil(documents.count() / max_documents))
    sampled_df = documents.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_buckets)) == 0
    )
    pairs = F.regexp_extract_all(
        sanitise_text(), F.lit(r"\b[A-Za-z]{2,40} [A-Za-z]{2,40}\b"), 0
    )
    pairs_df = repartition_across_cores(
        sampled_df.select(F.explode(pairs).alias("pair")).distinct()
    )

    def hash_mod(modulus: int, seed: int = 0) -> Column:
        return F.pmod(F.hash("pair", F.lit(modulus), F.lit(seed)), F.lit(modulus))

    def render(template: str, *values: Column) -> Column:
        return F.format_string(template, *values, *words)

    corpus_words = F.split(F.lower("pair"), " ")
    code_words = typed_literal(CODE_WORDS, "array<string>")
    words = [
        x
        for i in (0, 1)
        for x in (F.get(code_words, hash_mod(len(CODE_WORDS), i)), corpus_words[i])
    ]
    joined = [F.concat_ws(separator, *words) for separator in ("", "_", "-")]
    pascal_case = F.concat(*map(F.initcap, words))
    date = F.date_from_unix_date(10_000 + hash_mod(12_000)).cast("string")
    identifiers = [
        *joined,
        *(F.upper(identifier) for identifier in joined[:2]),
        pascal_case,
        render("%3$s%1$s%2$d", pascal_case, hash_mod(300)),
        render("/%s/%s/%s_%s"),
        render("%3$s/%4$s=%1$s/%5$s-%2$05d", date, hash_mod(3000)),
        render(
            "%4$s%1$d_%2$d-%5$s-%6$s-v%3$d", hash_mod(100), hash_mod(65), hash_mod(12)
        ),
        render(
            "%sT%02d-%02d-%02dZ_%s", date, hash_mod(24), hash_mod(60), hash_mod(60, 1)
        ),
        render("%3$s_%4$s_%1$s_%2$d", F.replace(date, F.lit("-")), hash_mod(10**6)),
    ]
    digest = F.sha2("pair", 224)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/=", "")
    keys = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/=", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]

    def choose_by_hash(options: list[Column]) -> Column:
        return F.elt(F.pmod(F.hash("pair"), F.lit(len(options))) + 1, *options)

    samples = pairs_df.select(
        choose_by_hash(identifiers).alias("ordinary"),
        choose_by_hash(keys).alias("random"),
    )
    return samples.selectExpr(
        "stack(2, ordinary, false, random, true) AS (value, is_secret)"
    )


def _find_pattern_spans(
    text: Column,
    kind: str,
    rank: int,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return spans for the leftmost matches of ``pattern`` whose group satisfies ``predicate``."""

    def to_spans(candidates: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        lengths = F.zip_with(F.split(text, pattern), matches, _combined_length)
        spans = _let(
            _prefix_scan(lengths, Column.__add__),
            lambda ends: F.transform(
                F.filter(
                    _array_indices(candidates), lambda i: predicate(candidates[i])
                ),
                lambda i: F.struct(
                    ends[i + 1] - F.length(candidates[i]),
                    F.lit(rank),
                    ends[i + 1],
                    F.lit(kind),
                ),
            ),
        )
        return F.when(
            F.exists(candidates, predicate), spans.cast(_SPAN_ARRAY_TYPE)
        ).otherwise(F.array().cast(_SPAN_ARRAY_TYPE))

    return _let(F.regexp_extract_all(text, F.lit(pattern), 1), to_spans)


def _combined_length(gap: Column, match: Column) -> Column:
    return F.length(gap).cast("long") + F.coalesce(F.length(match), F.lit(0))


def find_secret_spans(column_name: str, scorer: MarkovScorer) -> Column:
    """Return the secrets in a text column as structs of ``kind``, ``start`` and ``end``.

    Offsets are in code points, and ends are exclusive. Spans are sorted by start and then by kind,
    in ``BASE_PATTERNS`` order with ``random`` last. Spans of the same kind never overlap, and a
    random span identical to a base pattern's span is dropped. A null or empty text has no spans.
    """

    def find_spans(text: Column) -> Column:
        base_spans = [
            _find_pattern_spans(
                text, kind, rank, pattern, _min_length_predicate(min_length)
            )
            for rank, (kind, (pattern, min_length)) in enumerate(BASE_PATTERNS.items())
        ]
        token_pattern = (
            f"(?<!{_TOKEN_CHAR_PATTERN})({_TOKEN_CHAR_PATTERN}{{{scorer.shortest},}})"
        )
        random_spans = _find_pattern_spans(
            text, RANDOM_LABEL, len(base_spans), token_pattern, scorer.is_random
        )
        return _let(F.sort_array(F.concat(*base_spans, random_spans)), deduplicate)

    def deduplicate(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            previous = F.get(sorted_spans, i - 1)
            is_duplicate = previous["start"].eqNullSafe(span["start"]) & (
                previous["end"] == span["end"]
            )
            return (span["kind"] != RANDOM_LABEL) | ~is_duplicate

        return F.transform(
            F.filter(sorted_spans, should_keep),
            lambda span: F.struct(
                *(span[field].alias(field) for field in ("kind", "start", "end"))
            ),
        )

    return _let(sanitise_text(column_name), find_spans)


def _min_length_predicate(min_length: int) -> Callable[[Column], Column]:
    return lambda secret: F.length(secret) >= min_length


def redacted(
    column_name: str, scorer: MarkovScorer, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each run of overlapping secrets in a text column with ``placeholder``. Keeps nulls."""

    def redact_spans(spans: Column) -> Column:
        running_max_end = _prefix_scan(
            spans["end"], lambda acc, end: F.greatest(acc, end)
        )
        # UTF-32 is fixed-width, so each substring is taken without scanning from the text's start.
        redacted_text = _let(
            F.encode(sanitise_text(column_name), "UTF-32"),
            lambda encoded: _let(
                running_max_end, lambda max_ends: join_gaps(encoded, spans, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(F.col(column_name))

    def join_gaps(encoded: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_start = (4 * start + 1).cast("int")
            num_bytes = (4 * (end - start)).cast("int")
            chunk = F.substring(encoded, byte_start, num_bytes)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        gaps = F.transform(
            spans["start"],
            lambda start, i: F.when(
                start >= max_ends[i], slice_text(max_ends[i], start)
            ),
        )
        tail = slice_text(F.element_at(max_ends, -1), F.length(encoded) / 4)
        return F.array_join(F.array_append(gaps, tail), placeholder)

    return _let(find_secret_spans(column_name, scorer), redact_spans)
