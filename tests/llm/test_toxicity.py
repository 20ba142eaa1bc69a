"""Tests for fuzzy lexicon matching and toxicity scoring. All abusive text is synthetic."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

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
from wickline.llm.abuse_evidence import Lexicon
from wickline.llm.lexicon import FuzzyMatcher, allowed_edits
from wickline.llm.toxicity import SEED_TERMS, ToxicityModel, fit_toxicity


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def find_nearest_term(word: str, terms: list[str]) -> tuple[int, int]:
    def count_edits(term: str) -> int:
        return (
            int(not word.startswith(term[:-1]))
            if term[-1] == "*"
            else distance(word, term)
        )

    candidates = [term for term in terms if count_edits(term) <= allowed_edits(term)]
    return min(
        ((count_edits(term), terms.index(term)) for term in candidates), default=(0, -1)
    )[::-1]


def embed_in_random_text(seed: int, *terms: str) -> str:
    return " ".join(
        f"{random_words(seed * 10 + i, 12)} {term}"
        for i, term in enumerate([*terms, ""])
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.from_regex(r"[abé]{1,11}\*?", fullmatch=True), max_size=6, unique=True),
    st.lists(st.text("abéz", max_size=12), max_size=40),
)
def test_fuzzy_matcher_matches_brute_force_edit_distance(terms, words):
    words = (
        words
        + [term.rstrip("*")[1:] + "a" for term in terms]
        + [t.rstrip("*") for t in terms]
    )
    actual = zip(*FuzzyMatcher(terms).match(pa.array(words, pa.string())))
    assert list(actual) == [find_nearest_term(word, terms) for word in words]


def test_misspelled_insults_score_high_and_quotations_score_low(spark):
    abusive = [
        "You idiot!",
        "what an idiiot",
        "such a m0r0n",
        "total imbecille",
        'a 5" moron',
    ]
    harmless = [
        'She wrote "what an idiot he was".',
        "The word moron is rude.",
        "An idiom.",
        "Hi.",
    ]
    model = ToxicityModel(Lexicon(dict.fromkeys(SEED_TERMS, 1.0), {"idiom": "idiot"}))
    scored_df = model.score(documents(spark, list(enumerate(abusive + harmless))))
    _, scores, terms = zip(*sorted(as_tuples(scored_df)))
    assert min(scores[: len(abusive)]) > 3 * max(scores[len(abusive) :])
    assert scores[0] == max(scores) > 0.8
    assert terms[1:4] == (["idiot"], ["moron"], ["imbecile"]) and terms[-2:] == ([], [])


def test_learns_toxic_terms_without_overfitting_to_duplicate_documents(spark):
    rows = [
        (i, embed_in_random_text(i, "grobnik", f"zwarq{'abcdefgh'[i % 8]}"))
        for i in range(20)
    ]
    rows += [(i, embed_in_random_text(20, "grobnik", "teapot")) for i in range(20, 40)]
    rows += [(i, embed_in_random_text(i, "grobnil")) for i in range(40, 140)]
    label_rows = [(i, int(i < 40)) for i, _ in rows] + [
        (0, 0),
        (None, 1),
        (41, None),
        (999, 1),
    ]
    model = fit_toxicity(documents(spark, rows), labels(spark, label_rows))
    unseen = [
        "grobnik grobnik",
        "gropnik gropnik gropnik",
        "zwarqz zwarqy",
        "teapot",
        "grobnil",
    ]
    scored_df = model.score(
        documents(
            spark, [(i, embed_in_random_text(500, w)) for i, w in enumerate(unseen)]
        )
    )
    assert [row[1] >= 0.3 for row in sorted(as_tuples(scored_df))] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_edge_case_rows_are_scored_on_full_text(spark):
    rows = [*edge_case_rows(), (1, random_words(1, 60_000) + " you stupid idiot")]
    docs = documents(spark, rows)
    labels_df = labels(spark, [(901, 1), (902, 0), (905, 0), (907, 0)])
    scored_rows = as_tuples(fit_toxicity(docs, labels_df).score(docs))
    assert_same_rows([row[:1] for row in scored_rows], [row[:1] for row in rows])
    assert all(
        0 <= score <= 1 and (score >= 0.3) == (doc_id == 1)
        for doc_id, score, _ in scored_rows
    )


def test_fit_on_empty_input_returns_seed_model(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert model == ToxicityModel(Lexicon(dict.fromkeys(SEED_TERMS, 1.0)))
    assert model.score(documents(spark, [])).count() == 0


def test_report_is_accurate_on_held_out_documents(spark, typical):
    ground_truth = dict(read_sample_rows(typical, "labels", "doc_id", "toxic"))
    assert (
        held_out_accuracy(queries.toxicity_scores(spark, typical), ground_truth, 4, 2)
        > 0.93
    )
