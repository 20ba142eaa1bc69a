"""Word shingle sets for measuring document similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wickline.llm.batches import map_batches
from wickline.llm.words import TokenizedTexts, split_batches

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    padding = width - 1
    # Zero padding separates consecutive texts and extends short texts to a full shingle.
    stream = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
    stream[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
    hashes = np.zeros(len(stream) - padding, np.uint64)
    for offset in range(width):
        hashes += stream[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    starts = np.cumsum(words.counts + padding) - (words.counts + padding)
    ends = starts + np.maximum(words.counts - padding, np.minimum(words.counts, 1))
    tokens = hashes.view(np.int64)
    return [
        _sorted_unique(tokens[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def short_key(tokens: np.ndarray) -> int:
    """Return a 63-bit hash of a set, for use where collisions are harmless."""
    return xxhash.xxh3_64_intdigest(tokens) >> 1


def profile_shingle_sets(
    texts: DataFrame, width: int, with_tokens: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, set ``size``, 128-bit ``fingerprint`` and short ``key``.

    ``tokens`` holds the set as packed longs if ``with_tokens`` is true, and is null otherwise.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            token_bytes = [tokens.tobytes() if with_tokens else None for tokens in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "key": pa.array(map(short_key, sets), pa.int64()),
                    "tokens": pa.array(token_bytes, pa.binary()),
                }
            )

    schema = "doc_id long, size long, fingerprint binary, key long, tokens binary"
    return map_batches(texts, profile_batches, schema)


def _sorted_unique(tokens: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(tokens)
    is_first = np.ones(len(sorted_tokens), bool)
    is_first[1:] = sorted_tokens[1:] != sorted_tokens[:-1]
    return sorted_tokens[is_first]
