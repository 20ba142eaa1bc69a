"""Executor-side helpers to split Arrow text batches by size and dictionary-encode their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MAX_CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 512


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``target_bytes`` of ``text``.

    Individual texts are never split. Invalid UTF-8 is decoded as the replacement character.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                + _BYTES_PER_ROW
            )
            split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes)) + 1
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield _replace_invalid_utf8(batch.slice(start, end - start))
                # Workers are reused across tasks and would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()


def _replace_invalid_utf8(rows: pa.RecordBatch) -> pa.RecordBatch:
    try:
        rows["text"].validate(full=True)
    except pa.ArrowInvalid:
        raw = rows["text"].cast(pa.large_binary()).to_pylist()
        repaired = pa.array([text.decode(errors="replace") for text in raw])
        return rows.drop_columns("text").append_column("text", repaired)
    return rows


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words of a text batch, so each distinct word is processed once.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Text ``t`` has
    ``counts[t]`` words.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        """Dictionary-encode one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
        encoded = words.filter(is_nonempty).dictionary_encode()
        counts = np.bincount(text_indices, minlength=len(word_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of every word."""
        return hash_strings(self.vocabulary)[self.codes]

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Return a copy with each vocabulary entry replaced, merging any resulting duplicates."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return TokenizedTexts(encoded.dictionary, codes, self.owners, self.counts)
