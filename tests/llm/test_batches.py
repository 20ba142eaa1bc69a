"""Tests for the size of Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, repeat

from wickline.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY, map_batches


def batch_sizes(spark, rows: int, text_length: int) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts = spark.range(rows, numPartitions=1).select(
        repeat(lit("z"), text_length).alias("text")
    )
    return [
        row.size for row in map_batches(texts, measure_batches, "size long").collect()
    ]


def test_batch_size_is_bounded_for_long_texts(spark):
    sizes = batch_sizes(spark.newSession(), 200, 100_000)
    assert sum(sizes) == 20_000_000 and max(sizes) <= BATCH_BYTES + 100_000


def test_text_exceeding_batch_size_is_not_split(spark):
    assert batch_sizes(spark.newSession(), 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_respects_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, 32 << 20)
    assert batch_sizes(session, 200, 100_000) == [20_000_000]
