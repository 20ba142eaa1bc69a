"""Detect benchmark contamination in training text with spaced seeds, using only DataFrame functions.

A seed is the hash of the tokens selected by a mask such as ``111010011``; positions marked 0 are
ignored. A seed shared by a document and a benchmark item identifies a candidate match, which is
then verified by comparing the surrounding tokens one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wickline.cluster import materialize
from wickline.llm.bloom import BloomFilter
from wickline.llm.columns import select_id_and_text, null_to_empty
from wickline.llm.joins import skew_aware_join, split_by_ids

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Padding for items shorter than the window; acts as a wildcard when matching.
_FILLER = 0


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, validated to guarantee that no overlap is missed.

    An overlap is ``window`` consecutive tokens of an item that appear in a document with at most
    ``substitutions`` mismatches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        seed_positions = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                positions and positions.isdisjoint(mismatches)
                for positions in seed_positions
            ):
                raise ValueError(
                    f"The masks miss a window with substitutions at {mismatches}."
                )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlap between a document and a ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, the document's ``first_token`` and ``end_token``
    (zero-based, end exclusive), and the minimum ``substitutions`` across the overlap's windows.
    Tokens are lowercased runs of letters and digits. Document seeds are pre-filtered with a Bloom
    filter of the benchmark seeds, so only candidate matches are shuffled.

    Items shorter than the window must match exactly and in full, and items shorter than every mask
    are too short to indicate contamination. Null and empty texts never match. Duplicate rows on
    either side are reported once, and a null id is treated as a regular id. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    tokens, seed = col("tokens"), col("seed")
    pad_length = greatest(seeds.window - size(tokens), lit(0))
    padded_items = benchmark.select(
        "item_id", _token_hashes("text").alias("tokens")
    ).select(
        "item_id",
        concat(tokens, array_repeat(lit(_FILLER).cast("long"), pad_length)).alias(
            "tokens"
        ),
        pad_length.alias("missing"),
    )
    benchmark_seeds = _explode_seeds(padded_items, seeds).select(
        "seed",
        "item_id",
        "missing",
        col("place").alias("item_place"),
        _context_tokens(seeds).alias("expected"),
    )
    benchmark_seeds = materialize(benchmark_seeds.distinct())

    tokenized_docs = select_id_and_text(docs).select(
        "doc_id", _token_hashes("text").alias("tokens")
    )
    candidates = BloomFilter.of(benchmark_seeds, seed).admitted(
        _explode_seeds(tokenized_docs, seeds), seed
    )
    candidates = candidates.select(
        "seed", "doc_id", "place", _context_tokens(seeds).alias("actual")
    )
    hits = skew_aware_join(
        materialize(candidates), benchmark_seeds, ["seed"], spread="doc_id"
    )

    start = col("place") - seeds.reach + col("shift")
    max_substitutions = when(col("missing") > 0, 0).otherwise(seeds.substitutions)
    return (
        _explode_windows(hits, seeds)
        .filter(col("substitutions") <= max_substitutions)
        .groupBy(
            "doc_id", "item_id", (col("place") - col("item_place")).alias("diagonal")
        )
        .agg(
            F.min(start).alias("first_token"),
            F.max(start + seeds.window - col("missing")).alias("end_token"),
            F.min("substitutions").alias("substitutions"),
        )
        .drop("diagonal")
    )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Summarize the results of :func:`find_benchmark_overlaps` for each row of ``docs``.

    The output columns are ``doc_id``, ``contaminated``, ``n_items``, ``longest_overlap`` in tokens,
    and ``first_item_id``, which is null for a clean document. Rows with the same id get the same
    summary.
    """
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy(col("doc_id").alias("source"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max(col("end_token") - col("first_token"))
            .cast("long")
            .alias("longest_overlap"),
            F.min("item_id").alias("first_item_id"),
        )
    )
    doc_ids = select_id_and_text(docs).select("doc_id")
    return doc_ids.join(
        overlap_stats, col("doc_id").eqNullSafe(col("source")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_items", "longest_overlap")
        ),
        "first_item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose id is reported by :func:`find_benchmark_overlaps`, preserving all columns."""
    return split_by_ids(docs, find_benchmark_overlaps(docs, benchmark, seeds))[1]


def _token_hashes(text: str) -> Column:
    tokens = regexp_extract_all(lower(null_to_empty(text)), lit(_TOKEN_PATTERN), 0)
    return transform(tokens, lambda token: xxhash64(token))


def _explode_seeds(rows: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode ``tokens`` into one ``seed`` row per position (``place``) and mask that fits there."""
    position = col("place")
    num_tokens = size("tokens")

    def compute_seed(mask_index: int, mask: str) -> Column:
        selected_tokens = [
            get("tokens", position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return when(
            position + len(mask) <= num_tokens,
            xxhash64(lit(mask_index), *selected_tokens),
        )

    with_positions = rows.withColumn("place", explode(sequence(lit(0), num_tokens)))
    seed_hashes = array(
        *(compute_seed(mask_index, mask) for mask_index, mask in enumerate(seeds.masks))
    )
    return with_positions.withColumn("seed", explode(seed_hashes)).filter(
        col("seed").isNotNull()
    )


def _context_tokens(seeds: SpacedSeeds) -> Column:
    """Return the tokens spanned by all windows containing a seed at ``place``; null if out of bounds."""
    offsets = range(-seeds.reach, seeds.window)
    return array(*(get("tokens", col("place") + offset) for offset in offsets))


def _explode_windows(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode each hit into one row per window ``shift``, with its ``substitutions`` count."""

    def mismatch_cost(index: int) -> Column:
        expected = get("expected", index)
        actual = get("actual", index)
        cost = coalesce((expected != actual).cast("int"), lit(seeds.window))
        return when(expected == _FILLER, 0).otherwise(cost)

    costs = {f"cost_{i}": mismatch_cost(i) for i in range(seeds.reach + seeds.window)}
    cost_cols = list(costs)
    window_costs = [
        expr(" + ".join(cost_cols[i : i + seeds.window]))
        for i in range(seeds.reach + 1)
    ]
    windows = posexplode(array(*window_costs)).alias("shift", "substitutions")
    return hits.withColumns(costs).select(*hits.columns, windows)
