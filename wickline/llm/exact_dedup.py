"""Exact deduplication with a two-pass Bloom filter, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from wickline.cluster import materialize
from wickline.llm.bloom import BloomFilter
from wickline.llm.columns import null_to_empty, spare_name
from wickline.llm.joins import salt_column


def mark_copies(
    docs: DataFrame,
    text: str = "text",
    identifier: str = "doc_id",
    keep_largest: bool = True,
) -> DataFrame:
    """Flag exact duplicates by adding ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Among rows with identical text, the one with the largest identifier is kept (the smallest if
    ``keep_largest`` is false). The first pass builds a Bloom filter of possibly duplicated hashes.
    The second shuffles only the rows that match the filter and compares them by SHA-256. Large
    duplicate groups are salted across all tasks to avoid skew.

    Null text is treated as an empty string, and null identifiers rank last. Identical rows all
    count towards ``group_size``, and exactly one row per group is kept. Input columns are preserved
    unless they share a name with one of the four new columns. Empty input gives empty output.
    """
    text_col = null_to_empty(text)
    input_df = docs.drop("text_sha256")
    return _mark_duplicates(
        input_df, xxhash64(text_col), sha2(text_col, 256), identifier, keep_largest
    )


def list_copies(
    docs: DataFrame,
    text: str = "text",
    identifier: str = "doc_id",
    keep_largest: bool = True,
) -> DataFrame:
    """Return only the identifier and the four columns added by :func:`mark_copies` for each row.

    The output has no text column, so the text is read once and both passes use materialized hashes.
    """
    hashes = materialize(
        docs.select(identifier, sha2(null_to_empty(text), 256).alias("text_sha256"))
    )
    checksum = col("text_sha256")
    return _mark_duplicates(
        hashes, xxhash64(checksum), checksum, identifier, keep_largest
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_copies` keeps, with their original columns unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return mark_copies(packed).filter("kept").select("row.*")


def _mark_duplicates(
    docs: DataFrame,
    digest: Column,
    checksum: Column,
    identifier: str,
    keep_largest: bool,
) -> DataFrame:
    """Find candidate duplicates by 64-bit ``digest``, then confirm them by ``checksum``."""
    bloom_filter = BloomFilter.of_repeats(docs, digest)
    defaults = {
        "keep_id": col(identifier),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    input_df = docs.drop(*defaults)
    unique = bloom_filter.excluded(input_df, digest).withColumns(
        {"text_sha256": checksum, **defaults}
    )
    candidates = bloom_filter.admitted(input_df, digest).withColumn(
        "text_sha256", checksum
    )
    return unique.unionByName(
        _resolve_duplicate_groups(candidates, identifier, keep_largest)
    )


def _resolve_duplicate_groups(
    candidates: DataFrame, identifier: str, keep_largest: bool
) -> DataFrame:
    """Compute each group's size and the row to keep, using a two-stage salted aggregation."""
    salt = spare_name("salt")
    agg_fn, sort_order = (
        (F.max, desc_nulls_last) if keep_largest else (F.min, asc_nulls_last)
    )
    salted = candidates.withColumn(
        salt, salt_column(candidates.sparkSession, identifier)
    )
    keys = ["text_sha256", salt]
    hash_window = Window.partitionBy("text_sha256")
    totals = (
        salted.groupBy(*keys)
        .agg(agg_fn(identifier).alias("keep_id"), count("*").alias("group_size"))
        .withColumn("keep_id", agg_fn("keep_id").over(hash_window))
        .withColumn("group_size", F.sum("group_size").over(hash_window))
    )
    is_first_in_salt = (
        row_number().over(Window.partitionBy(*keys).orderBy(sort_order(identifier)))
        == 1
    )
    is_kept = is_first_in_salt & col(identifier).eqNullSafe(col("keep_id"))
    # Force a sort-merge join: a broadcast join could inherit the unsalted partitioning of totals.
    return (
        salted.join(totals.hint("merge"), keys).withColumn("kept", is_kept).drop(salt)
    )
