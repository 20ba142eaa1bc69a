"""Tests for secret scanning. All credentials are synthetic and grant no access."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import btrim, lit, regexp_replace

from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    random_chars,
    edge_case_rows,
    random_words,
    uses_python_workers,
    read_sample_rows,
)
from wickline.llm import queries
from wickline.llm.markov import fit_randomness, build_training_samples
from wickline.llm.secret_scan import PATTERN_KINDS, find_secrets

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(seed, random_words(seed, 200)) for seed in range(20)] + edge_case_rows()[:3],
    )
    return fit_randomness(build_training_samples(docs))


def brute_force_secrets(text: str | None) -> list[str]:
    matches = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text or "", re.I | re.A)
            if len(match[2]) >= 12
        ],
        [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind in range(3)
        for match in matches[kind]
    )
    return [f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans]


def test_pattern_spans_match_brute_force(spark, model):
    rng = random.Random(5)
    parts = [
        "TOKEN",
        "api_key",
        "passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "\U0001f600",
    ]
    parts += ["AKIA", "EXAMPLE", "0123456789", "abcdef", "password = ", "é"]
    rows = [
        (i, "".join(rng.choices(parts, k=60))) for i in range(300)
    ] + edge_case_rows()
    rows += [
        (301, "token=password: not-a-real-password"),
        (302, "0123456789abcdef é " * 20_000),
    ]
    actual = [
        (
            doc_id,
            [
                "{kind}:{start}:{end}".format(**s)
                for s in spans
                if s["kind"] != "random"
            ],
        )
        for doc_id, spans in as_tuples(find_secrets(documents(spark, rows), model))
    ]
    assert_same_rows(
        actual, [(doc_id, brute_force_secrets(text)) for doc_id, text in rows]
    )


def test_detects_random_strings_but_not_identifiers(spark, model):
    identifiers = [
        "getCustomerInvoiceTotal",
        "MAXIMUM_RETRY_ATTEMPTS",
        "internationalization",
        "src/main/resources/templates",
        "quarterly-report-2024",
        "AbstractSingletonProxyFactoryBean",
    ]
    tokens = [random_chars(seed, 32) for seed in range(100)] + identifiers
    docs = documents(spark, [(i, f"é {token}.") for i, token in enumerate(tokens)])
    spans_by_doc = dict(as_tuples(find_secrets(docs, model)))
    assert (
        sum(
            spans_by_doc[i] == [{"kind": "random", "start": 2, "end": 34}]
            for i in range(100)
        )
        >= 98
    )
    assert not any(spans_by_doc[i] for i in range(100, len(tokens)))


def test_log_ratio_reflects_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aaaaaaaa", False),
        (None, True),
        ("ab", None),
        ("é", False),
    ]
    fitted = fit_randomness(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    ratios = [fitted.log_ratio(lit(token)) for token in ("ab", "aa", "aéa", "")]
    random_ratio, nonrandom_ratio, *neutral_ratios = (
        spark.range(1).select(*ratios).first()
    )
    class_prob = 8 / 11 / 26
    random_prob = 0.15 * class_prob + 0.85 * (4 + class_prob) / 5
    nonrandom_prob = 0.15 * class_prob + 0.85 * class_prob / 8
    assert random_ratio == pytest.approx(math.log(random_prob / nonrandom_prob))
    assert nonrandom_ratio < 0 and neutral_ratios == [0, 0]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert find_secrets(docs, fit_randomness(build_training_samples(docs))).count() == 0


def test_report_hashes_pattern_spans_without_python_workers(spark, typical):
    expected = []
    for doc_id, text in read_sample_rows(typical, "documents", "doc_id", "text"):
        spans = ",".join(brute_force_secrets(text))
        digest = sha256(spans.encode()).hexdigest()
        expected.append((doc_id, *map(spans.count, PATTERN_KINDS), digest, spans))
    report = queries.secret_spans(spark, typical)
    assert not uses_python_workers(report)
    pattern_spans = btrim(regexp_replace("spans", r"random[\d:]+,?", ""), lit(","))
    assert_same_rows(report.withColumn("spans", pattern_spans), expected)
