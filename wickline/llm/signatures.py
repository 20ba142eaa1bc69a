"""Prefix-filter signatures: a few rare tokens per shingle set, chosen so similar sets share one.

Signatures are the only rows of the token-group matrix worth storing. They miss no similar pairs:

1. A set of ``n`` tokens must share at least ``min_overlap = ceil(threshold * n)`` with any match.
2. All sets use the same token order and drop the last ``suffix < min_overlap`` tokens. Prefixes of
   matching sets still share ``min_overlap - suffix`` tokens, so only prefixes are shuffled and
   counted.
3. A token that appears in only one prefix cannot be shared. Of the rest, the
   ``min_overlap - suffix - 1`` most frequent can also be pruned, because the rarest token shared by
   two matching sets sorts before at least that many.

Most sets end up with an empty signature, which proves they have no match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, floor, size, sort_array, struct, xxhash64

from wickline.cluster import shuffle_partitions
from wickline.llm.batches import map_batches
from wickline.llm.shingles import shingle_sets, short_key
from wickline.llm.words import split_batches

_TAIL_EIGHTHS = 5
_MAX_COMMON_TOKENS = 2_000_000
_TOKENS_PER_BUCKET = 4_000_000
# Offset that ranks a common token's frequency class above that of any token counted per bucket.
_COMMON_TOKEN_THRESHOLD = 32


def compute_signatures(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the distinct ``sets`` that may have a match, with a ``signature`` column added.

    A signature is an array of ``frequency`` class and ``token`` structs, sorted rarest first.
    """
    total = sets.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    num_buckets = max(
        shuffle_partitions(texts.sparkSession), -(-total // _TOKENS_PER_BUCKET)
    )
    prefixes = _bucketed_prefixes(
        texts, _find_common_tokens(texts, width, total), width, percent, num_buckets
    )
    shared_tokens = (
        prefixes.groupBy("bucket")
        .applyInArrow(_filter_shared_tokens, "key long, frequency byte, token long")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("frequency", "token"))).alias("shared"))
    )
    min_overlap = floor((F.col("size") * percent + 99) / 100)
    min_prefix_overlap = min_overlap - floor((min_overlap - 1) * _TAIL_EIGHTHS / 8)
    length = (size("shared") - min_prefix_overlap + 1).cast("int")
    candidates = sets.join(shared_tokens, "key").where(length > 0)
    return candidates.withColumn("signature", F.slice("shared", 1, length)).drop(
        "shared"
    )


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    """Bucket counts on a base-4 log scale, so tokens from one passage usually rank together."""
    return (np.frexp(counts)[1] // 2).astype(np.int8)


def _find_common_tokens(texts: DataFrame, width: int, total: int) -> pd.Series:
    """Return the frequency class of each token common enough to cause task skew when counted.

    These tokens are detected by their repeats within a batch. Each must account for a minimum
    fraction of the ``total`` token count, which bounds the size of the result.
    """

    def count_repeated_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            all_tokens = np.concatenate(shingle_sets(batch["text"], width))
            tokens, counts = np.unique(all_tokens, return_counts=True)
            yield pa.record_batch(
                {"token": tokens[counts > 1], "count": counts[counts > 1]}
            )

    common_tokens = (
        map_batches(texts, count_repeated_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= total / _MAX_COMMON_TOKENS)
        .toArrow()
    )
    classes = _COMMON_TOKEN_THRESHOLD + _frequency_class(
        common_tokens["count"].to_numpy()
    )
    return pd.Series(classes, index=common_tokens["token"].to_numpy())


def _bucketed_prefixes(
    texts: DataFrame,
    common_tokens: pd.Series,
    width: int,
    percent: int,
    num_buckets: int,
) -> DataFrame:
    """Return the set prefixes as one row of arrays per batch and bucket.

    Tokens are ordered by hash, with common tokens last. Each token is bucketed by its own hash,
    except common tokens, which need no counting and are bucketed by document to avoid skew.
    """
    broadcast_common = texts.sparkSession.sparkContext.broadcast(common_tokens)

    def get_prefix_indices(tokens: np.ndarray, classes: np.ndarray) -> np.ndarray:
        min_overlap = -(-len(tokens) * percent // 100)
        return np.argsort(classes, kind="stable")[
            : len(tokens) - (min_overlap - 1) * _TAIL_EIGHTHS // 8
        ]

    def bucket_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_lookup = np.append(broadcast_common.value.to_numpy(), np.int8(0))
        for batch in split_batches(batches):
            all_sets = shingle_sets(batch["text"], width)
            row_by_key = {
                short_key(tokens): row
                for row, tokens in enumerate(all_sets)
                if len(tokens)
            }
            if not row_by_key:
                continue
            sets = [all_sets[row] for row in row_by_key.values()]
            sizes = np.array([len(s) for s in sets])
            tokens = np.concatenate(sets)
            classes = class_lookup[broadcast_common.value.index.get_indexer(tokens)]
            starts = (np.cumsum(sizes) - sizes).tolist()
            prefix = np.concatenate(
                [
                    i + get_prefix_indices(s, classes[i : i + len(s)])
                    for i, s in zip(starts, sets)
                ]
            )
            doc_hashes = np.repeat(
                batch["route"].to_numpy()[list(row_by_key.values())], sizes
            )[prefix]
            keys = np.repeat(np.array(list(row_by_key), np.int64), sizes)[prefix]
            bucket = (
                np.where(classes[prefix] > 0, doc_hashes, tokens[prefix]) % num_buckets
            )
            yield _group_by_bucket(
                bucket, key=keys, frequency=classes[prefix], token=tokens[prefix]
            )

    schema = "bucket long, key array<long>, frequency array<byte>, token array<long>"
    return map_batches(
        texts.withColumn("route", xxhash64("doc_id")), bucket_prefixes, schema
    )


def _group_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket.astype(np.min_scalar_type(bucket.max())), kind="stable")
    counts = np.bincount(bucket)
    nonempty_buckets = np.flatnonzero(counts)
    offsets = pa.array(np.append(0, np.cumsum(counts[nonempty_buckets])), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, col[order])
        for name, col in columns.items()
    }
    return pa.record_batch({"bucket": nonempty_buckets, **lists})


def _filter_shared_tokens(bucket: pa.Table) -> pa.Table:
    """Keep the bucket entries whose token is common or appears in at least two sets' prefixes."""
    key, frequency, token = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("key", "frequency", "token")
    )
    entries = pd.DataFrame(
        {"key": key, "frequency": frequency, "token": token}, copy=False
    )
    entries = entries[
        entries["token"].duplicated(keep=False) | (frequency > 0)
    ].drop_duplicates()
    set_counts = (
        entries.groupby("token", sort=False)["key"].transform("size").to_numpy()
    )
    classes = entries["frequency"].to_numpy()
    entries = entries.assign(
        frequency=np.where(classes > 0, classes, _frequency_class(set_counts))
    )
    return pa.Table.from_pandas(
        entries[(set_counts > 1) | (classes > 0)], preserve_index=False
    )
