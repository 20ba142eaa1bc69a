"""Cluster utilities for shared scratch storage, checkpointing and task code serialization."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

Result = TypeVar("Result")

_MAX_BROADCAST_ROWS = 100_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wickline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the planner has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, and a join multiplies estimates.
    With iterative self-joins, the estimate's digit count doubles each step until planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Unlike a checkpoint, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    rows: DataFrame, *keys: Column | str, ranges: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions.

    AQE coalesces partitions by input size, leaving too little parallelism for a stage whose work
    or output is far larger than its input. An explicit partition count prevents coalescing.
    If ``ranges`` is set, use range partitioning with at least that many partitions.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    if ranges is None:
        return rows.repartition(num_partitions, *keys)
    return rows.repartitionByRange(max(num_partitions, ranges), *keys)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and, if few, hint a broadcast to avoid a shuffle join. Assumes narrow rows."""
    return broadcast(rows) if rows.count() <= _MAX_BROADCAST_ROWS else rows


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the broadcast threshold. Runs no job."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
