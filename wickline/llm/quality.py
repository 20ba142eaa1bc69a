"""Document quality classifier using k-nearest neighbours in a latent semantic (LSA) space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.batches import map_batches
from wickline.llm.columns import select_id_and_text
from wickline.llm.samples import sample_labelled_texts
from wickline.llm.words import TokenizedTexts, hash_strings, split_batches

_SPELLINGS, _SHAPES, _ECHOES = 576, 384, 64
_NUM_TERMS = _SPELLINGS + _SHAPES + _ECHOES
_ROWS_PER_BLOCK = 256


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection matrix with the unit vectors and labels of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the weighted fraction of good neighbours.

        The training vectors are broadcast and multiplied with the documents in blocks, so the
        search is exact and needs no shuffle. Votes are weighted by cosine similarity, and all
        neighbours tied for the k-th position are included.

        The score depends only on the full text. Null texts and texts with no words score 0. Texts
        with no similar training example score 0.5, including when the training set is empty.
        Duplicate rows are preserved and other columns are ignored. Empty input gives empty output.
        """
        if neighbours < 1:
            raise ValueError("neighbours must be at least 1.")
        model = (self.projection, self.vectors, self.labels)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            projection, vectors, labels = broadcast_model.value
            for batch in split_batches(batches):
                terms = term_vectors(batch["text"])
                latent = _l2_normalize(terms @ projection)
                blocks = np.split(
                    latent, range(_ROWS_PER_BLOCK, len(latent), _ROWS_PER_BLOCK)
                )
                votes = [
                    _knn_weighted_vote(block @ vectors.T, labels, neighbours)
                    for block in blocks
                ]
                score = np.where(terms.any(axis=1), np.concatenate(votes), 0.0)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})

        return map_batches(
            select_id_and_text(docs), score_batches, "doc_id long, score double"
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, dimensions: int = 64
) -> QualityModel:
    """Fit a quality model on at most ``max_examples`` documents with a ``label`` (1 is good).

    ``max_examples`` also bounds the data collected to the driver and broadcast. The latent space is
    spanned by the top ``dimensions`` singular vectors of the examples' TF-IDF matrix.
    """

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = term_vectors(batch["text"]).astype(np.float16)
            terms = pa.array([row.tobytes() for row in rows], pa.binary())
            yield batch.select(["doc_id", "label"]).append_column("terms", terms)

    texts = sample_labelled_texts(docs, labels, max_examples)
    examples = map_batches(
        texts, vectorize, "doc_id long, label int, terms binary"
    ).toArrow()
    examples = examples.sort_by("doc_id")
    term_bytes = b"".join(examples["terms"].to_pylist())
    terms = (
        np.frombuffer(term_bytes, np.float16).reshape(-1, _NUM_TERMS).astype(np.float32)
    )
    doc_freq = np.count_nonzero(terms, axis=0)
    idf = (1 + np.log((1 + len(terms)) / (1 + doc_freq))).astype(np.float32)
    tfidf = _l2_normalize(terms * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, ::-1]
    projection = idf[:, None] * components[:, : min(dimensions, len(terms))]
    return QualityModel(
        projection, _l2_normalize(terms @ projection), examples["label"].to_numpy()
    )


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative term frequencies for each text.

    Each word contributes three terms: its hashed spelling, its word shape, and the distance to its
    previous occurrence. The last two separate junk from prose regardless of language.
    """
    words = TokenizedTexts.split(texts)
    hash_buckets = (hash_strings(words.vocabulary) % np.uint64(_SPELLINGS)).astype(int)
    term_ids = (
        hash_buckets[words.codes],
        _SPELLINGS + _word_shape_features(words.vocabulary)[words.codes],
        _SPELLINGS + _SHAPES + _repetition_features(words),
    )
    offsets = words.owners * _NUM_TERMS
    counts = sum(
        np.bincount(offsets + ids, minlength=len(texts) * _NUM_TERMS)
        for ids in term_ids
    )
    frequencies = counts.reshape(-1, _NUM_TERMS) / np.maximum(words.counts, 1)[:, None]
    return np.sqrt(frequencies, dtype=np.float32)


def _word_shape_features(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's case, character class and length bucket (one of eight) as a feature ID."""
    predicates = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case = np.select(
        [_predicate_mask(fn, vocabulary) for fn in predicates], range(3), 3
    )
    trimmed = pc.utf8_trim(vocabulary, ".,;:?\"'()")
    predicates = (pc.utf8_is_alpha, pc.utf8_is_digit, pc.utf8_is_alnum)
    masks = [
        _predicate_mask(pc.utf8_is_alpha, vocabulary),
        *(_predicate_mask(fn, trimmed) for fn in predicates),
    ]
    suffixes = pc.utf8_slice_codeunits(trimmed, -1).dictionary_encode()
    suffix_bucket = (hash_strings(suffixes.dictionary) % np.uint64(8)).astype(int)[
        suffixes.indices.to_numpy()
    ]
    char_class = np.select(masks, range(4), 4 + suffix_bucket)
    length_bucket = np.digitize(
        pc.utf8_length(vocabulary).to_numpy(), (2, 3, 4, 6, 9, 14, 24)
    )
    return (case * 12 + char_class) * 8 + length_bucket


def _predicate_mask(predicate, strings: pa.Array) -> np.ndarray:
    return predicate(strings).to_numpy(zero_copy_only=False)


def _repetition_features(words: TokenizedTexts) -> np.ndarray:
    """Encode each word's log distance to its previous occurrence and a repeated-passage flag."""
    order = np.argsort(words.codes, kind="stable")
    previous, current = order[:-1], order[1:]
    is_repeat = (np.diff(words.codes[order]) == 0) & (np.diff(words.owners[order]) == 0)
    distance = np.zeros(len(order), int)
    distance[current[is_repeat]] = (current - previous)[is_repeat]
    in_repeated_passage = (distance > 0) & (np.diff(distance, prepend=0) == 0)
    return 2 * np.frexp(distance)[1] + in_repeated_passage


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _knn_weighted_vote(
    similarity: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each row's nearest neighbours."""
    threshold = np.full((len(similarity), 1), 1e-6, np.float32)
    if len(labels) > neighbours:
        threshold = np.maximum(
            threshold, np.partition(similarity, -neighbours)[:, [-neighbours]]
        )
    rows, columns = np.divmod(
        np.flatnonzero(similarity >= threshold), max(len(labels), 1)
    )
    weights = similarity[rows, columns]
    total = np.bincount(rows, weights, len(similarity))
    positive = np.bincount(rows, weights * labels[columns], len(similarity))
    return np.divide(
        positive, total, out=np.full(len(similarity), 0.5), where=total > 0
    )
