"""Bloom filters built and probed with DataFrame functions, to filter rows before a shuffle.

Each digest sets a few bits in one 64-bit word, so a probe is a single lookup in a broadcast table of
the non-zero words. That table is capped at :data:`MAX_WORDS` rows. Beyond that size the false
positive rate increases, but there are never false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
)

from wickline.cluster import materialize
from wickline.llm.columns import spare_name

MAX_WORDS = 1 << 22
_NUM_HASHES = 3
_BIT_INDEX_WIDTH = 6


class BloomFilter:
    """A probabilistic set of 64-bit digests, such as ``xxhash64`` values, with false positives."""

    def __init__(self, bitmasks: DataFrame, num_words: int):
        """Build a filter from rows of ``word`` and ``bits``; ``num_words`` must be a power of two."""
        self._words = min(num_words, MAX_WORDS)
        merged_masks = bitmasks.groupBy(pmod("word", lit(self._words))).agg(
            bit_or("bits")
        )
        self._table = materialize(merged_masks)

    @classmethod
    def of(cls, rows: DataFrame, digest: Column) -> BloomFilter:
        """Build a filter containing the digest of every row."""
        num_words = _next_power_of_two(4 * rows.count())
        bitmasks = rows.select(
            _word_index(digest, num_words).alias("word"), _mask(digest).alias("bits")
        )
        return cls(bitmasks, num_words)

    @classmethod
    def of_repeats(cls, rows: DataFrame, digest: Column) -> BloomFilter:
        """Build a filter containing every digest that occurs in more than one row.

        Uses a counting Bloom filter that is sized to the input and stays distributed. Only the bits
        with a count of at least two are kept.
        """
        num_words = _next_power_of_two(rows.count())
        digest_col = col("digest")
        bitmasks = rows.select(digest.alias("digest")).select(
            _word_index(digest_col, num_words).alias("word"),
            explode(array(*_cells(digest_col))).alias("bits"),
        )
        return cls(
            bitmasks.groupBy("word", "bits").count().filter(col("count") > 1), num_words
        )

    def admitted(self, rows: DataFrame, digest: Column) -> DataFrame:
        """Return the rows whose digest may be in the set."""
        return self._probe(rows, digest, "left_semi")

    def excluded(self, rows: DataFrame, digest: Column) -> DataFrame:
        """Return the rows whose digest is definitely not in the set."""
        return self._probe(rows, digest, "left_anti")

    def _probe(self, rows: DataFrame, digest: Column, how: str) -> DataFrame:
        word_col = spare_name("word")
        bits_col = spare_name("bits")
        missing_bits = _mask(digest).bitwiseAND(bitwise_not(bits_col))
        join_condition = (_word_index(digest, self._words) == col(word_col)) & (
            missing_bits == 0
        )
        return rows.join(
            broadcast(self._table.toDF(word_col, bits_col)), join_condition, how
        )


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _word_index(digest: Column, num_words: int) -> Column:
    return shiftrightunsigned(digest, _NUM_HASHES * _BIT_INDEX_WIDTH).bitwiseAND(
        num_words - 1
    )


def _cells(digest: Column) -> list[Column]:
    bit_indices = (
        shiftrightunsigned(digest, _BIT_INDEX_WIDTH * hash_index)
        .bitwiseAND(63)
        .cast("int")
        for hash_index in range(_NUM_HASHES)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), bit_index)
        for bit_index in bit_indices
    ]


def _mask(digest: Column) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _cells(digest))
