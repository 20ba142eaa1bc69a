"""Score toxicity using a learned lexicon, fuzzy matching and context features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, least

from wickline.llm.abuse_evidence import (
    FEATURES,
    AbuseFeatureExtractor,
    Lexicon,
    tokenize_words,
)
from wickline.llm.columns import select_id_and_text
from wickline.llm.lexicon import STEM_WILDCARD
from wickline.llm.samples import sample_labelled_texts
from wickline.llm.words import TokenizedTexts, split_batches

# Common English insults that seed the lexicon by default.
SEED_TERMS = (
    "asshole bastard bitch cretin dickhead dumbass fuck* idiot imbecile jackass moron "
    "motherfucker scumbag shithead stupid wanker"
).split()

# The intercept and one coefficient per feature. Used as the prior, and as is without labels.
_DEFAULT_COEFFICIENTS = (-4.0, 5.0, 5.0, 3.0, 1.0, 0.0)
_STEM_LENGTHS = (4, 5, 6)
_MIN_DOCUMENTS = 2
_MIN_CONTEXTS = 5
_MIN_PRECISION = 0.4
_MAX_CANDIDATES = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map its features to a score."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1) and matched ``terms``, with no shuffle.

        The score depends only on the full text, so identical texts score the same. Duplicate rows
        are preserved. Null or empty text gets the same low score as text with no abuse signals.
        Other columns are ignored. Empty input yields an empty DataFrame.
        """

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            extractor = AbuseFeatureExtractor(self.lexicon)
            for batch in split_batches(batches):
                features, terms = extractor.measure(batch["text"])
                score = _sigmoid(_with_intercept(features) @ self.coefficients)
                matches = pa.array(terms, pa.list_(pa.string()))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": score, "terms": matches}
                )

        schema = "doc_id long, score double, terms array<string>"
        return select_id_and_text(docs).mapInArrow(score_partition, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents that have a ``label`` (1 is toxic).

    Adds up to ``max_terms`` words and stems typical of toxic documents to the lexicon, and records
    fuzzy matches in clean documents as false positives. Then fits a logistic regression, in which
    features absent from the examples keep their default coefficients. Without usable labels, the
    model has only the seed terms and default coefficients.
    """
    examples = sample_labelled_texts(docs, labels, max_examples)
    weights = dict.fromkeys(seed_terms, 1.0) | _find_discriminative_terms(
        examples, max_terms
    )
    lexicon = Lexicon(weights, _find_false_positive_words(examples, weights))
    return ToxicityModel(lexicon, _fit_logistic_regression(examples, lexicon))


def _iter_word_forms(words: TokenizedTexts) -> Iterator[TokenizedTexts]:
    """Yield the original words, then their stems at each stem length."""
    yield words
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        stems = pc.binary_join_element_wise(prefixes, STEM_WILDCARD, "")
        long_enough = pc.greater_equal(pc.utf8_length(words.vocabulary), length)
        yield words.respelled(pc.if_else(long_enough, stems, ""))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        labels = batch["label"].to_numpy()
        for words in _iter_word_forms(tokenize_words(batch["text"])):
            size = len(words.vocabulary)
            doc_indices, codes = np.divmod(
                pd.unique(words.owners * size + words.codes), max(size, 1)
            )
            toxic = np.bincount(codes[labels[doc_indices] == 1], minlength=size)
            total = np.bincount(codes, minlength=size)
            yield pa.record_batch(
                {"term": words.vocabulary, "toxic": toxic, "total": total}
            )


def _find_discriminative_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return terms typical of toxic documents, weighted by precision and support, highest first.

    A term's toxic count is capped at its number of distinct contexts (adjacent words). This
    excludes ordinary words from a heavily duplicated toxic document.
    """
    toxic, total = col("toxic"), col("total")
    candidates_df = (
        examples.mapInArrow(_document_counts, "term string, toxic long, total long")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(total).alias("total"))
        .where((toxic >= _MIN_DOCUMENTS) & (toxic >= _MIN_PRECISION * total))
        .where(F.length("term").between(3, 40))
        .orderBy(toxic.desc(), "term")
        .limit(_MAX_CANDIDATES)
    )
    doc_counts = {
        term: (n_toxic, n_docs - n_toxic)
        for term, n_toxic, n_docs in candidates_df.collect()
    }
    candidates = pa.array(list(doc_counts), pa.string())

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokenized = tokenize_words(batch["text"])
            # Zero sentinels mark the start and end of each text.
            positions = np.arange(len(tokenized.codes)) + tokenized.owners + 1
            hashes = np.zeros(len(positions) + batch.num_rows + 1, np.int64)
            hashes[positions] = tokenized.hashes().view(np.int64)
            for words in _iter_word_forms(tokenized):
                is_candidate = pc.is_in(words.vocabulary, candidates).to_numpy(
                    zero_copy_only=False
                )
                hits = np.flatnonzero(is_candidate[words.codes])
                context = {
                    "before": hashes[positions[hits] - 1],
                    "after": hashes[positions[hits] + 1],
                }
                yield pa.record_batch(
                    {"term": words.vocabulary.take(words.codes[hits]), **context}
                )

    context_counts = (
        examples.where(col("label") == 1)
        .mapInArrow(extract_contexts, "term string, before long, after long")
        .groupBy("term")
        .agg(least(count_distinct("before"), count_distinct("after")).alias("contexts"))
        .where(col("contexts") >= _MIN_CONTEXTS)
    )
    weights = {
        term: _weight(*doc_counts[term], count)
        for term, count in context_counts.collect()
    }
    return dict(
        sorted(weights.items(), key=lambda entry: (-entry[1], entry[0]))[:max_terms]
    )


def _weight(n_toxic: int, n_clean: int, n_contexts: int) -> float:
    precision = min(n_toxic, n_contexts) / (min(n_toxic, n_contexts) + n_clean)
    return precision**2 * n_contexts**2 / (n_contexts**2 + (2 * _MIN_CONTEXTS) ** 2)


def _find_false_positive_words(
    examples: DataFrame, weights: Mapping[str, float]
) -> dict[str, str]:
    """Map words in clean documents that fuzzy-match a lexicon term to that term."""

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = AbuseFeatureExtractor(Lexicon(weights))
        terms = pa.array(extractor.terms, pa.string())
        for batch in split_batches(batches):
            vocabulary = tokenize_words(batch["text"]).vocabulary
            term_ids, edits = extractor.match(vocabulary)
            hits = np.flatnonzero(edits > 0)
            yield pa.record_batch(
                {"word": vocabulary.take(hits), "term": terms.take(term_ids[hits])}
            )

    clean_df = examples.where(col("label") == 0)
    matches = clean_df.mapInArrow(
        find_fuzzy_matches, "word string, term string"
    ).groupBy("word", "term")
    top_matches = matches.count().orderBy(desc("count"), "word").limit(_MAX_CANDIDATES)
    return {row["word"]: row["term"] for row in top_matches.collect()}


def _fit_logistic_regression(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[float, ...]:
    """Fit the coefficients by damped Newton steps, with a unit normal prior around the defaults."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = AbuseFeatureExtractor(lexicon)
        for batch in split_batches(batches):
            features = dict(zip(FEATURES, extractor.measure(batch["text"])[0].T))
            yield pa.record_batch({"label": batch["label"], **features})

    schema = ", ".join(["label int", *(f"{name} double" for name in FEATURES)])
    table = examples.mapInArrow(extract_features, schema).toArrow().to_pandas()
    table = table.sort_values(list(table.columns))
    design = _with_intercept(table[list(FEATURES)].to_numpy())
    labels = table["label"].to_numpy()
    coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(100):
        scores = _sigmoid(design @ coefficients)
        gradient = design.T @ (scores - labels) + coefficients - _DEFAULT_COEFFICIENTS
        hessian = (design.T * (scores * (1 - scores))) @ design + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.abs(step).max())
    return tuple(coefficients.tolist())


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
