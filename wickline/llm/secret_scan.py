"""Detect credentials in text by regex and randomness scoring, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    call_function,
    coalesce,
    concat,
    get,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wickline.functions.arrays import evaluate_once
from wickline.llm.columns import select_id_and_text
from wickline.llm.markov import ALPHABET, RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")

# Patterns for assignments to secret-like names, cloud access key IDs and hexadecimal keys.
_ASSIGNMENT_PATTERN = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_MIN_ASSIGNED_LENGTH = 12


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` structs.

    Spans cover the full match, as zero-based, end-exclusive code point offsets. The kinds are:

    - ``assign``: a password, token or key assigned a value of at least 12 characters;
    - ``access``: ``AKIA`` followed by uppercase letters or digits, at least 18 characters in total;
    - ``hex``: 16 or more lowercase hexadecimal digits;
    - ``random``: a token of at least ``min_length`` characters whose per-character log-likelihood
      ratio under ``model`` is at least ``min_log_ratio``.

    Matches of the same kind never overlap, but different kinds may. Matches are sorted by start,
    then by kind in the order above. No shuffle is required. Null or empty text has no secrets.
    Duplicate rows are preserved and other columns are ignored. Empty input gives empty output.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        return model.log_ratio(match) >= min_log_ratio

    spans = concat(
        _match_spans(0, _ASSIGNMENT_PATTERN, has_long_value),
        _match_spans(1, _ACCESS_KEY_PATTERN, isnotnull),
        _match_spans(2, _HEX_PATTERN, isnotnull),
        _match_spans(3, f"[{ALPHABET}]{{{min_length},}}", is_random),
    )
    kinds = lit([*PATTERN_KINDS, "random"])

    def label_span(span: Column) -> Column:
        bounds = (span[name].alias(name) for name in ("start", "end"))
        return struct(get(kinds, span["rank"]).alias("kind"), *bounds)

    secrets = transform(sort_array(spans), label_span)
    return select_id_and_text(docs).select("doc_id", secrets.alias("secrets"))


def _match_spans(
    rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``start``, ``rank`` and ``end`` for each match in ``text`` that passes ``predicate``.

    Spark returns matches and the gaps between them, but not their offsets. Offsets are computed
    from cumulative lengths, and only for texts with at least one accepted match.
    """

    def check_match(match: Column) -> Column:
        return struct(length(match).alias("length"), predicate(match).alias("accepted"))

    def to_span(match: Column, end: Column) -> Column:
        fields = (
            (end - match["length"]).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )
        return when(match["accepted"], struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["length"]
        )
        spans = array_compact(
            zip_with(matches, _prefix_sums(strides, size(matches)), to_span)
        )
        return when(array_contains(matches["accepted"], True), spans).otherwise(array())

    return evaluate_once(
        transform(regexp_extract_all("text", lit(pattern), 0), check_match),
        locate_matches,
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by doubling; appending to an array in a fold takes quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)
