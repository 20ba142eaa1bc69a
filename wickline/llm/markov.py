"""Character Markov models to distinguish random strings from identifiers, as DataFrame functions."""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from wickline.llm.columns import select_id_and_text
from wickline.llm.samples import bounded_sample

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_BACKOFF_WEIGHT = 0.15

# Words common in source code identifiers, used to supplement the corpus vocabulary.
_CODE_WORDS = (
    "abstract account action adapter address application array attribute authentication buffer "
    "builder cache callback channel class client column command component config connection "
    "context controller count create current data default delete description document element "
    "error event exception factory field file filter format function get group handler header "
    "identifier index input instance interface item key length library list listener load local "
    "manager max message method model module name node number object option output parameter "
    "parser path process property provider query read record request resource response result "
    "server service session set size source state status stream string system table test thread "
    "time type update user util value version view window with write"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random versus ordinary strings.

    ``log_ratios`` is a flattened row-major matrix with one row per character of :data:`ALPHABET`.
    """

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's mean log-likelihood ratio per transition; positive suggests random.

        Transitions from or to a character outside the alphabet contribute 0.
        """
        ratio_lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def add_transition(acc: Column, char_index: Column) -> Column:
            flat_index = (acc["last"] - 1) * len(ALPHABET) + char_index - 1
            score = when(
                (acc["last"] > 0) & (char_index > 0), get(ratio_lookup, flat_index)
            ).otherwise(0.0)
            return struct(
                char_index.alias("last"), (acc["total"] + score).alias("total")
            )

        char_indices = transform(
            split(token, ""), lambda char: instr(lit(ALPHABET), char)
        )
        initial = struct(lit(0).alias("last"), lit(0.0).alias("total"))
        num_transitions = greatest(length(token) - 1, lit(1))
        return (
            aggregate(char_indices, initial, add_transition)["total"] / num_transitions
        )


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit the random and ordinary models on ``sample`` strings labelled by ``is_random``.

    Only bigram counts are collected to the driver. Rows with a null are ignored, and a model with
    no samples is uniform over the character classes.
    """
    valid_samples = samples.filter(
        col("is_random").isNotNull() & (length("sample") > 1)
    )
    positions = valid_samples.withColumn(
        "place", explode(sequence(lit(1), length("sample") - 1))
    )
    bigrams = positions.select(
        "is_random", substr("sample", "place", lit(2)).alias("pair")
    )
    grouped = bigrams.filter(col("pair").rlike(rf"\A[{ALPHABET}]+\z")).groupBy(
        "is_random", "pair"
    )
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for is_random, bigram, count in grouped.count().collect():
        counts[is_random][bigram] = count
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in probabilities)
    )


def build_training_samples(docs: DataFrame, max_documents: int = 200) -> DataFrame:
    """Build training rows for :func:`fit_randomness` from at most ``max_documents`` documents.

    Ordinary samples are word n-grams from the documents and from common source code words, joined
    in common identifier styles. Random samples are digests of the same n-grams in common key
    encodings. Training on the corpus's own languages avoids flagging their long words as secrets.
    """
    texts = bounded_sample(
        select_id_and_text(docs), max_documents, xxhash64("doc_id", "text")
    )
    code_texts = docs.sparkSession.range(100, numPartitions=1).select(
        "id", lit(_CODE_WORDS)
    )
    words = regexp_extract_all(lower("text"), lit("[a-z]{2,20}"), 0)
    ngrams = (
        texts.union(code_texts)
        .select("doc_id", words.alias("words"))
        .withColumn("place", explode(sequence(lit(0), size("words"), lit(3))))
        .select(
            F.slice("words", col("place") + 1, 3).alias("run"),
            pmod(xxhash64("doc_id", "place"), lit(1 << 30)).cast("int").alias("draw"),
        )
    )
    seed = col("draw")
    snake_case = array_join("run", "_")
    ordinary_variants = [
        snake_case,
        upper(snake_case),
        replace(initcap(array_join("run", " ")), lit(" ")),
        array_join("run", ""),
        array_join("run", "-"),
        array_join("run", "/"),
        concat(snake_case, lit("_"), (seed % 2000).cast("string")),
    ]
    hex_digest = sha2(concat(snake_case, seed.cast("string")), 256)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    random_variants = [
        hex_digest,
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def build_sample(variants: list[Column], is_random: bool) -> Column:
        sample = get(array(*variants), seed % len(variants))
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return ngrams.select(
        inline(
            array(
                build_sample(ordinary_variants, False),
                build_sample(random_variants, True),
            )
        )
    )


def _transition_probabilities(counts: Mapping[str, int]) -> list[float]:
    """Return character transition probabilities, interpolated with a character-class backoff."""
    outgoing_counts = Counter()
    class_counts = Counter()
    for (first, second), count in counts.items():
        outgoing_counts[first] += count
        class_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source_class = _CHAR_TO_CLASS[first]
        target_class = _CHAR_TO_CLASS[second]
        class_total = sum(
            class_counts[source_class, char_class] + 1 for char_class in _CHAR_CLASSES
        )
        p_class = (
            (class_counts[source_class, target_class] + 1)
            / class_total
            / len(target_class)
        )
        p_char = (counts.get(first + second, 0) + p_class) / (
            outgoing_counts[first] + 1
        )
        return _BACKOFF_WEIGHT * p_class + (1 - _BACKOFF_WEIGHT) * p_char

    return [
        estimate_probability(first, second) for first in ALPHABET for second in ALPHABET
    ]
