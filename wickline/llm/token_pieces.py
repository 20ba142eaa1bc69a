"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from wickline.llm.batches import map_batches, release_memory
from wickline.llm.columns import select_id_and_text
from wickline.llm.words import split_batches

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)

# Larger batches repeat more words, so more encodings are reused.
_ENCODE_BATCH_BYTES = 12 << 20
_WORDS_PER_CALL = 500
_WORDS_PER_GATHER = 200_000

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return rows of :data:`PIECES_SCHEMA`.

    Documents longer than ``capacity`` tokens are split into pieces of that size; only the first may
    be shorter. ``start`` is the piece's token offset in the document, and ``ids`` holds packed
    little-endian uint32 values. The tokenizer file is read on the driver.

    Null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are each tokenized. Other columns are ignored. Empty input yields an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    id_size = TOKEN_ID_DTYPE.itemsize

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // id_size
        offsets = [
            0,
            *range(num_tokens % capacity or capacity, num_tokens + 1, capacity),
        ]
        for piece, (start, end) in enumerate(pairwise(offsets)):
            yield doc_id, piece, start, end - start, ids[
                start * id_size : end * id_size
            ]

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
            encoder = encoder or CachingEncoder(
                Tokenizer.from_str(tokenizer_json.value)
            )
            release_memory()
            encoded = encoder.encode(batch["text"])
            for sub_batch in split_batches([batch]):
                tokenized = zip(sub_batch["doc_id"].to_pylist(), encoded)
                rows = [
                    row
                    for doc_id, ids in tokenized
                    for row in split_document(doc_id, ids + end_bytes)
                ]
                yield pa.record_batch(list(map(list, zip(*rows))), PIECES_SCHEMA)

    return map_batches(select_id_and_text(docs), tokenize_partition, PIECES_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once per batch for byte-level BPE.

    The ids match the tokenizer's exactly. Its tokens never span a visible character and a following
    space or newline, or a letter and a following period or comma, so splitting there is safe.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = (
            _token_bytes(tokenizer) if _supports_word_splitting(tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, without adding special tokens."""
        if self._token_bytes is None:
            yield from (self._ids(text.as_py()).tobytes() for text in texts)
            return
        words, offsets = _split_into_words(texts)
        ids, starts, counts = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _WORDS_PER_GATHER, prepend=-1)
        )
        for first, end in pairwise([*chunk_starts, len(texts)]):
            chunk_codes = codes[offsets[first] : offsets[end]]
            token_offsets = np.append(0, np.cumsum(counts[chunk_codes]))
            shifts = np.repeat(
                starts[chunk_codes] - token_offsets[:-1], counts[chunk_codes]
            )
            chunk_ids = ids[shifts + np.arange(len(shifts))]
            text_offsets = token_offsets[
                offsets[first : end + 1] - offsets[first]
            ].tolist()
            yield from (
                chunk_ids[start:stop].tobytes()
                for start, stop in pairwise(text_offsets)
            )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each word's start offset and token count.

        Adjacent words whose tokens cannot merge are encoded as one string. Token byte lengths
        are then used to map the ids back to their words.
        """
        data, offsets = _bytes_and_offsets(words)
        split_mask = ~_word_boundary_mask(data)[offsets]
        split_mask[::_WORDS_PER_CALL] = True
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[split_mask])
        )
        ids = np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *map(self._ids, chunks)])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return ids, token_offsets[:-1], np.diff(token_offsets)


def _bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets delimiting each string."""
    strings = strings.cast(pa.large_string())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word ends over the byte offsets from 0 to ``len(data)`` inclusive."""
    two_before = data[:-2]
    before = data[1:-1]
    after = data[2:]
    is_visible = before > ord(" ")
    for byte in _UNICODE_SPACE_BYTES:
        is_visible &= two_before != byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary[2:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    return is_boundary


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words, with leading whitespace, and each text's word offsets."""
    data, text_offsets = _bytes_and_offsets(texts)
    is_boundary = _word_boundary_mask(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
    words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all(set(token.content).isdisjoint(" \n.,") for token in added_tokens)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths, indexed by id. The vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes
