"""Line-level deduplication of boilerplate shared by many documents, such as menus and licences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from wickline.cluster import materialize, new_scratch_path
from wickline.llm.batches import map_batches
from wickline.llm.bloom import BloomFilter
from wickline.llm.columns import select_id_and_text, null_to_empty, spare_name
from wickline.llm.joins import skew_aware_join
from wickline.llm.line_index import LineIndex
from wickline.llm.words import split_batches


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Remove frequently repeated lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. A
    normalized line of at least ``min_length`` code points that occurs in at least ``min_docs``
    documents is removed from all but the one with the largest ``doc_id``. The corpus is loaded into
    a new :class:`LineIndex` in batches; their number, ``batches``, does not affect the result. To
    reuse an index across incremental loads, call :func:`hash_lines` and :func:`drop_lines` directly.

    Null or empty text counts as one empty line and is returned as an empty string. Rows that share
    a ``doc_id`` count as one document and are all returned; a null ``doc_id`` sorts lowest. Other
    columns are preserved unless they share a name with one of the two counts. Empty input gives
    empty output.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1.")
    spark = docs.sparkSession
    lines = materialize(hash_lines(docs, min_length))
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), min_docs)
    # Load the largest ids first, so a line that reaches min_docs in a run is never stored again.
    quantiles = [i / batches for i in range(1, batches)]
    bounds = lines.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    bound_flags = (when(col("doc_id") > bound, 0).otherwise(1) for bound in bounds)
    batch_id_col = sum(bound_flags, lit(0))
    for batch_id in range(len(bounds) + 1):
        index.add(batch_id, lines.filter(batch_id_col == batch_id))
    return drop_lines(docs, lines, index)


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Hash each normalized line of at least ``min_length`` code points.

    The result has the columns ``doc_id``, ``text_hash``, ``line_no`` and ``line_hash``.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            normalized = pc.ascii_trim_whitespace(lines.flatten())
            line_indices = np.flatnonzero(
                pc.utf8_length(normalized).to_numpy() >= min_length
            )
            row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
            line_bytes = (
                normalized.take(line_indices)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "text_hash": batch["text_hash"].take(row_indices),
                    "line_no": pa.array(
                        line_indices - lines.offsets.to_numpy()[row_indices], pa.int32()
                    ),
                    "line_hash": pa.array(
                        map(xxhash.xxh3_128_digest, line_bytes), pa.binary()
                    ),
                }
            )

    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    return map_batches(
        texts,
        hash_batches,
        "doc_id long, text_hash long, line_no int, line_hash binary",
    )


def drop_lines(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """Remove from ``docs`` the materialized ``lines`` that ``index`` assigns to another document."""
    repeated = materialize(index.repeated())
    digest = xxhash64("line_hash")
    candidates = BloomFilter.of(repeated, digest).admitted(lines, digest)
    id_col, hash_col, dropped_col, lines_col = map(
        spare_name, ("id", "hash", "dropped", "lines")
    )
    lines_to_drop = (
        skew_aware_join(candidates, repeated, ["line_hash"], spread="doc_id")
        .filter(~col("doc_id").eqNullSafe(col("owner")))
        .groupBy(col("doc_id").alias(id_col), col("text_hash").alias(hash_col))
        .agg(collect_set("line_no").alias(dropped_col))
    )
    text = null_to_empty("text")
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        xxhash64(text) == col(hash_col)
    )
    keep_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(keep_indices, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_cols = {
        "text": when(col(dropped_col).isNull(), text).otherwise(cleaned_text),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return (
        docs.join(lines_to_drop, join_condition, "left")
        .withColumn(lines_col, split(text, "\n"))
        .withColumns(output_cols)
        .drop(id_col, hash_col, dropped_col, lines_col)
    )
