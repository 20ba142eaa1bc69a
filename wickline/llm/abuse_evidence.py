"""Executor-side feature extraction: match lexicon terms in texts and weight them by context."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.lexicon import FuzzyMatcher
from wickline.llm.words import TokenizedTexts

FEATURES = ("plain", "misspelled", "addressed", "quoted", "length")

# Second-person words in English, German, Spanish and French.
_SECOND_PERSON_WORDS = (
    "you your youre yourself u ur du dich dir dein deine tú eres usted vosotros tu toi vous"
).split()
# Words that report or discuss speech, in the same languages.
_REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calling quote quoted word term phrase slur insult means "
    "sagte schrieb nannte wort begriff dijo escribió llamó palabra término dit écrit mot terme"
).split()
_QUOTE_MARKS = '"“”„«»'
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))

_TOKEN_PATTERN = re.compile(rf"[@$]?[^\W_]+(?:[*!@$]{{1,2}}[^\W_]+)*|[{_QUOTE_MARKS}]")
_CUE_WINDOW = 4
_MAX_QUOTE_LENGTH = 40
_WEIGHT_PER_EDIT = 0.7


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms with weights from 0 to 1, plus an allowlist of words that resemble misspellings.

    ``innocent`` maps each allowlisted word to the term it resembles. Allowlisted words never match,
    and the more of them a term has, the lower the weight of its other fuzzy matches.
    """

    weights: Mapping[str, float]
    innocent: Mapping[str, str] = field(default_factory=dict)


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words and quotation marks, normalizing leetspeak."""
    token_lists = [_TOKEN_PATTERN.findall(text.lower()) for text in texts.to_pylist()]
    tokens = TokenizedTexts.from_lists(pa.array(token_lists, pa.list_(pa.string())))
    is_obfuscated = pc.and_not(
        pc.utf8_is_lower(tokens.vocabulary), pc.utf8_is_alpha(tokens.vocabulary)
    )
    normalized = tokens.vocabulary.filter(is_obfuscated)
    for symbol, letter in _LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    return tokens.respelled(
        pc.replace_with_mask(tokens.vocabulary, is_obfuscated, normalized)
    )


class AbuseFeatureExtractor:
    """Extracts :data:`FEATURES` from texts using a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.terms = list(lexicon.weights)
        self._matcher = FuzzyMatcher(self.terms)
        self._innocent = pa.array(list(lexicon.innocent), pa.string())
        self._weights = np.array(list(lexicon.weights.values()))
        term_to_id = {term: term_id for term_id, term in enumerate(self.terms)}
        ambiguous_ids = np.array(
            [term_to_id[term] for term in lexicon.innocent.values()], int
        )
        self._distinctness = 3 / (
            3 + np.bincount(ambiguous_ids, minlength=len(self.terms))
        )

    def match(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's matching term index (-1 if none) and edit distance."""
        term_ids, edits = self._matcher.match(vocabulary)
        return np.where(_is_in(vocabulary, self._innocent), -1, term_ids), edits

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return a feature vector and the distinct matched terms for each text.

        A match is quoted if it is inside quotation marks or shortly after a reported-speech word.
        Otherwise it is plain or misspelled, and also addressed if a second-person word is nearby.
        """
        tokens = tokenize_words(texts)
        vocab_term_ids, vocab_edits = self.match(tokens.vocabulary)
        hits = np.flatnonzero(vocab_term_ids[tokens.codes] >= 0)
        term_ids = vocab_term_ids[tokens.codes[hits]]
        edits = vocab_edits[tokens.codes[hits]]
        confidence = np.where(
            edits > 0, self._distinctness[term_ids] * _WEIGHT_PER_EDIT**edits, 1.0
        )
        quoted = _is_quoted(tokens, hits) | _has_nearby_cue(
            tokens, hits, _REPORTED_SPEECH_WORDS, _CUE_WINDOW, 0
        )
        addressed = _has_nearby_cue(
            tokens, hits, _SECOND_PERSON_WORDS, _CUE_WINDOW, _CUE_WINDOW
        )
        feature_masks = (
            ~quoted & (edits == 0),
            ~quoted & (edits > 0),
            ~quoted & addressed,
            quoted,
        )
        text_ids = tokens.owners[hits]
        weights = self._weights[term_ids] * confidence
        totals = [
            np.bincount(text_ids, weights * mask, len(texts)) for mask in feature_masks
        ]
        matched_terms: list[list[str]] = [[] for _ in range(len(texts))]
        for text_id, term_id in sorted(set(zip(text_ids.tolist(), term_ids.tolist()))):
            matched_terms[text_id].append(self.terms[term_id])
        return np.log1p(np.column_stack([*totals, tokens.counts / 1000])), matched_terms


def _is_in(vocabulary: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(vocabulary, value_set).to_numpy(zero_copy_only=False)


def _places(tokens: TokenizedTexts, cues: list[str]) -> np.ndarray:
    return np.flatnonzero(_is_in(tokens.vocabulary, pa.array(cues))[tokens.codes])


def _text_bounds(
    tokens: TokenizedTexts, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(tokens.counts)
    return (ends - tokens.counts)[tokens.owners[hits]], ends[tokens.owners[hits]]


def _has_nearby_cue(
    tokens: TokenizedTexts, hits: np.ndarray, cues: list[str], before: int, after: int
) -> np.ndarray:
    """Check whether each hit's context window contains any of ``cues`` within the same text."""
    cue_positions, (start, end) = _places(tokens, cues), _text_bounds(tokens, hits)
    low = np.maximum(hits - before, start)
    high = np.minimum(hits + after + 1, end)
    return np.searchsorted(cue_positions, high) > np.searchsorted(cue_positions, low)


def _is_quoted(tokens: TokenizedTexts, hits: np.ndarray) -> np.ndarray:
    """Check whether each hit is in a closed quotation spanning at most ``_MAX_QUOTE_LENGTH`` tokens."""
    start, end = _text_bounds(tokens, hits)
    quote_positions = np.append(_places(tokens, list(_QUOTE_MARKS)), len(tokens.codes))
    next_quote = np.searchsorted(quote_positions, hits)
    is_open = (next_quote - np.searchsorted(quote_positions, start)) % 2 == 1
    span = quote_positions[next_quote] - quote_positions[next_quote - 1]
    return is_open & (quote_positions[next_quote] < end) & (span <= _MAX_QUOTE_LENGTH)
