"""Join helpers that handle skewed keys and minimize shuffling of document text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from wickline.cluster import materialize, shuffle_partitions
from wickline.llm.bloom import BloomFilter
from wickline.llm.columns import spare_name

BROADCAST_ROWS = 100_000


def salt_column(spark: SparkSession, *spread: Column | str) -> Column:
    """Hash ``spread`` into a salt that distributes a key's rows across all shuffle partitions."""
    return pmod(xxhash64(*spread), lit(shuffle_partitions(spark)))


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a narrow, materialized ``lookup`` table.

    A small lookup table is broadcast. Otherwise ``rows`` is salted by its ``spread`` column, and
    each lookup row is replicated only for the salt values that occur with its key.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    salt = spare_name("salt")
    salted = rows.withColumn(salt, salt_column(rows.sparkSession, spread))
    salted_lookup = salted.select(*keys, salt).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, salt], how).drop(salt)


def split_by_ids(docs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into (matched, unmatched) by a null-safe join to ``lookup`` on ``doc_id``.

    Only documents that pass a Bloom filter of the lookup ids are shuffled.
    """
    id_col = spare_name("id")
    ids = materialize(
        lookup.select(col("doc_id").cast("long").alias(id_col)).distinct()
    )
    bloom_filter = BloomFilter.of(ids, xxhash64(id_col))
    digest = xxhash64(col("doc_id").cast("long"))
    candidates = bloom_filter.admitted(docs, digest)
    join_condition = col("doc_id").eqNullSafe(col(id_col))
    unmatched = bloom_filter.excluded(docs, digest).union(
        candidates.join(ids, join_condition, "left_anti")
    )
    return candidates.join(ids, join_condition, "left_semi"), unmatched
