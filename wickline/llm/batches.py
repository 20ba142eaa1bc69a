"""Apply Python functions to Arrow batches while keeping executor memory usage low and stable."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: pa.Schema | str
) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows, such as full documents.

    Several copies of each batch are held off-heap, so this sets the session's
    :data:`BATCH_BYTES_CONF_KEY` to :data:`BATCH_BYTES` unless it is already configured. Rows are
    never split or truncated.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def map_and_release_memory(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    spark_schema = (
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
    return rows.mapInArrow(map_and_release_memory, spark_schema)


def release_memory() -> None:
    """Return freed memory to the OS so workers reused across tasks do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
