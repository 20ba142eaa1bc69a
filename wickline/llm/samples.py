"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from wickline.cluster import materialize, shuffle_partitions
from wickline.llm.columns import select_id_and_text

_SAMPLING_RANGE = 1 << 52
_EXAMPLES_PER_TASK = 1_000


def bounded_sample(rows: DataFrame, limit: int, hash_col: Column) -> DataFrame:
    """Sample at most ``limit`` rows by the 64-bit ``hash_col``, independently of partitioning."""
    count = rows.count()
    if count <= limit:
        return rows
    sample_key = pmod(hash_col, lit(_SAMPLING_RANGE))
    # Pre-filter so the final top-k does not collect `limit` rows from every partition.
    fraction = min(1.0, (1.1 * limit + 100) / count)
    return (
        rows.filter(sample_key < int(fraction * _SAMPLING_RANGE))
        .orderBy(sample_key)
        .limit(limit)
    )


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Materialize the ``doc_id``, ``text`` and ``label`` of at most ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 or 1 are ignored.
    Conflicting labels resolve to 1, and duplicate ``doc_id`` rows resolve to the maximum text.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.filter(col("label").cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("label").cast("int")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled = bounded_sample(materialize(valid_labels), limit, xxhash64("doc_id"))
    num_partitions = min(
        shuffle_partitions(docs.sparkSession), limit // _EXAMPLES_PER_TASK + 1
    )
    examples = texts.join(broadcast(sampled), "doc_id").repartition(
        num_partitions, "doc_id"
    )
    return materialize(
        examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
