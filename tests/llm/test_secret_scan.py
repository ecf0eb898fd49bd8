"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import base64
import builtins
import hashlib
import os
import random
import re
import string
import unittest

import pytest
from pyspark.sql import functions as F

from spokelake.llm import jobs
from spokelake.llm.secret_scan import (
    MarkovScorer,
    generate_labelled_samples,
    redacted,
    find_secret_spans,
)
from spokelake.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import get_query_plan

HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXTS = [
    f"😀😀 token = '{HEX}' é API_KEY\":  \"AKIA{'Z' * 16}\" AKIA{'Z' * 15} {HEX[:23]}",
    "token=token: abcdefgh passwd=short secret=long.enough",
    f"\ufeff{HEX}\ufeffg{HEX}",
    "toKen=abcdef \u017fecret=abcdef",
    "é password=hunter22 " * 3000,
]


def find_reference_spans(text):
    patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(group), rank, kind, match.end(group))
        for rank, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(
            pattern, text or "", re.ASCII | (re.I if rank == 0 else 0)
        )
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def scorer(spark, sample):
    return MarkovScorer.train(
        generate_labelled_samples(read_table(spark, sample, "documents"))
    )


def test_base_spans_match_reference_patterns(spark, scorer):
    rows = make_edge_case_documents() + list(enumerate(TEXTS, 100))
    actual = (
        documents(spark, rows)
        .select("text", find_secret_spans("text", scorer))
        .collect()
    )
    assert len(actual) == len(rows)
    for text, spans in actual:
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == find_reference_spans(text)


def test_detects_unseen_keys_and_ignores_unseen_identifiers(spark, scorer):
    rng = random.Random(0)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    words = "the other station rating than there handle reason entered shore".split()
    naming_styles = [
        "_".join,
        "-".join,
        lambda parts: "".join(map(str.title, parts)),
        "".join,
    ]
    identifiers = [rng.choice(naming_styles)(rng.sample(words, 5)) for _ in range(200)]
    rows = [(n, f"é {token}.") for n, token in enumerate(keys + identifiers)]
    spans_by_doc = dict(
        documents(spark, rows)
        .select("doc_id", find_secret_spans("text", scorer))
        .collect()
    )
    assert (
        sum(
            [tuple(x) for x in spans_by_doc[n]] == [("random", 2, 34)]
            for n in range(200)
        )
        >= 196
    )
    assert sum(bool(spans_by_doc[n]) for n in range(200, 400)) <= 2


def test_held_out_precision_and_recall_on_names_paths_dates_and_keys(spark, scorer):
    rng = random.Random(1)
    known_negatives = [
        "AbstractSingletonProxyFactoryBean",
        "/usr/lib/x86_64-linux-gnu/libssl",
        "2023-08-15T10-30-00Z_backup",
    ]
    names = sorted(
        {name for obj in (builtins, os, F, unittest.TestCase) for name in dir(obj)}
    )
    paths = ["/" + "/".join(rng.sample(names, 3)).lower() for _ in range(300)]
    dates = [
        f"20{n:02}-{n % 12 + 1:02}-{n % 28 + 1:02}_{rng.choice(names)}"
        for n in range(99)
    ]
    non_secrets = [
        token for token in known_negatives + names + paths + dates if len(token) >= 20
    ]
    alphabets = (
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "abcdef",
    )
    keys = [
        "".join(
            rng.choices(rng.choice(alphabets) + string.digits, k=rng.randint(24, 48))
        )
        for _ in range(len(non_secrets))
    ]
    labelled = [(token, token in keys) for token in non_secrets + keys]
    samples_df = spark.createDataFrame(labelled, "value string, is_secret boolean")
    precision, recall = scorer.accuracy(samples_df)
    assert precision >= 0.99 and recall >= 0.95
    assert samples_df.filter(
        F.col("value").isin(known_negatives) & scorer.is_random(F.col("value"))
    ).isEmpty()


def test_redaction_replaces_exactly_the_detected_spans(spark, scorer):
    rows = make_edge_case_documents() + list(enumerate(TEXTS, 100))
    columns = ("text", find_secret_spans("text", scorer), redacted("text", scorer, "#"))
    for text, spans, result in documents(spark, rows).select(*columns).collect():
        secret_positions = {
            pos for span in spans for pos in range(span.start, span.end)
        }
        masked = "".join(
            "#" if n in secret_positions else char for n, char in enumerate(text or "")
        )
        assert result == (text and re.sub("#+", "#", masked))


def test_scorer_without_valid_samples_detects_nothing(spark):
    rows = [(None, True), ("", False), ("é", None)]
    invalid_df = spark.createDataFrame(rows, "value string, is_secret boolean")
    scorer = MarkovScorer.train(
        generate_labelled_samples(documents(spark, [])).union(invalid_df)
    )
    assert (
        not spark.range(1)
        .select(scorer.is_random(F.lit("q8Zk2LmX0pW7vB4nR1sT")))
        .first()[0]
    )


def test_report_hashes_base_spans_without_python_udfs(spark, sample):
    report_df = jobs.secret_findings(spark, sample)
    assert "Python" not in get_query_plan(report_df)
    for row in report_df.join(
        read_table(spark, sample, "documents"), "doc_id"
    ).collect():
        spans = find_reference_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert (
            ",".join(x for x in row.spans.split(",") if not x.startswith("random"))
            == serialized
        )
