"""Tests for tokenization, chunking and sequence packing with bin completion."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from wickline.llm import queries
from wickline.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from wickline.llm.packing import assemble_sequences, pack_pieces
from wickline.llm.token_pieces import CachingEncoder, tokenize_into_pieces


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_and_encoder(
    name: str = queries.TOKENIZER,
) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer, CachingEncoder(tokenizer)


def packed_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [
            *tokenizer_and_encoder()[0]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, packed_ids(ids[start:end]))
            )
    return pieces


def count_gapless_sequences(packed, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, *span in sorted(
        as_tuples(packed.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append(span)
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count, using bitmask DP on (bin count, last bin load) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        candidates = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                num_bins, load = best[subset ^ 1 << i]
                candidates.append(
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
        best.append(min(candidates))
    return best[-1][0]


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(8), 0
    for _ in range(1_500):
        capacity = rng.choice([12, 30, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        bins = complete_bins(sizes, capacity, max_steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(b) <= capacity for b in bins
        )
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved > 5


@pytest.mark.parametrize("steps", [0, 50, 20_000])
@pytest.mark.parametrize("low, high", [(1, 4), (400, 900), (1, 2048)])
def test_packs_all_items_no_worse_than_best_fit_for_any_step_limit(steps, low, high):
    sizes = random.Random(steps).choices(range(low, high + 1), k=3_000)
    bins = complete_bins(sizes, 2048, steps)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048))


FRAGMENTS = [*"  \n\t\x1c\x85\xa0\u1680\u2003\u205f\u3000aé世!.,", "The", "'s", "12"]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
            "".join
        )
    )
)
def test_caching_encoder_matches_tokenizer(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    expected = [
        packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert (
        list(encoder.encode(pa.array(["cut off", *texts], pa.string())[1:])) == expected
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    rows = edge_case_rows() + [
        (num_words, " a" * num_words) for num_words in (62, 63, 64, 127)
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(), capacity=64, end_id=0
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces), capacity=64, shard_size=500
    ).cache()
    assert_same_rows(packed.select(*pieces.columns), expected_pieces(rows, 64))
    sequences = dict(as_tuples(assemble_sequences(packed).select("sequence_id", "ids")))
    assert count_gapless_sequences(packed, 64) == len(sequences)
    for sequence_id, offset, ids in as_tuples(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(documents(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(PythonException, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(3,), (length,)], "length long"), 8
        ).collect()


def test_report_covers_all_tokens_with_minimal_padding(spark, typical):
    pieces = expected_pieces(
        read_sample_rows(typical, "documents", "doc_id", "text"), 2048
    )
    report = queries.packed_sequences(spark, typical).cache()
    expected = [(*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces]
    assert_same_rows(report.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(report, 2048)
        <= bin_count_lower_bound([p[3] for p in pieces], 2048) + 1
    )
