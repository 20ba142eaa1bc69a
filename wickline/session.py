"""Recommended SparkSession settings for these jobs. None of them affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps no statistics for the default INT96, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One plan with several windows needs more generated classes than the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Partition discovery does not need a separate task for each pair's directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with :data:`SETTINGS`. The deployment sets master, memory and partitions."""
    return SparkSession.builder.appName("wickline").config(map=SETTINGS)
