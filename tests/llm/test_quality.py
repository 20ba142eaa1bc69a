"""Tests for the nearest-neighbour quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    held_out_accuracy,
    labels,
    edge_case_rows,
    random_words,
    read_sample_rows,
)
from wickline.llm import queries
from wickline.llm.quality import fit_quality, term_vectors


def sample_text(seed: int) -> str:
    """Generate synthetic prose for even seeds, or one of three low-quality styles for odd seeds."""
    words = random_words(seed, 40 + seed % 50).split()
    low_quality = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:9] * 6)),
    ]
    return low_quality[seed % 3] if seed % 2 else " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(spark, [(seed, sample_text(seed)) for seed in range(200)])
    return docs, labels(spark, [(seed, 1 - seed % 2) for seed in range(120)])


def test_scores_match_exact_weighted_knn(labelled):
    docs, labels_df = labelled
    model = fit_quality(docs, labels_df)
    embeddings = term_vectors(pa.array(map(sample_text, range(200)))) @ model.projection
    expected = []
    for seed, vector in enumerate(embeddings):
        similarity = model.vectors @ (vector / np.linalg.norm(vector))
        top_k = np.argsort(-similarity)[:70]
        expected.append(
            (seed, float(np.average(model.labels[top_k], weights=similarity[top_k])))
        )
    assert_same_rows(model.score(docs, neighbours=70), expected, absolute=1e-5)
    assert all(
        (score < 0.5) == seed % 2 for seed, score in as_tuples(model.score(docs))
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs, labels_df = labelled
    model, repartitioned_model = (
        fit_quality(df, labels_df, max_examples=30)
        for df in (docs, docs.repartition(5))
    )
    assert len(model.labels) == 30 and np.array_equal(
        model.vectors, repartitioned_model.vectors
    )


def test_score_includes_all_tied_neighbours(spark):
    docs = documents(spark, [(i, "the same text") for i in range(4)])
    labels_df = labels(
        spark, [(0, 1), (1, 0), (2, 0), (3, 0), (3, 0), (3, None), (None, 1)]
    )
    scores = fit_quality(docs, labels_df).score(docs, neighbours=1)
    assert_same_rows(scores, [(i, 0.25) for i in range(4)], absolute=1e-6)


@pytest.mark.parametrize(
    "marks, usual", [([], 0.5), ([(901, 0), (904, 1), (907, 1)], 1.0)]
)
def test_scores_edge_case_rows(spark, marks, usual):
    docs = documents(spark, edge_case_rows())
    expected = [
        (doc_id, usual if (text or "").split() else 0.0)
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(fit_quality(docs, labels(spark, marks)).score(docs), expected)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert fit_quality(docs, labels(spark, [(1, 1)])).score(docs).count() == 0


def test_report_is_accurate_on_held_out_documents(spark, typical):
    true_labels = dict(read_sample_rows(typical, "labels", "doc_id", "quality"))
    assert (
        held_out_accuracy(queries.quality_scores(spark, typical), true_labels, 3, 1)
        > 0.97
    )
