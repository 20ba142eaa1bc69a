"""Base class and helpers for streaming jobs: file sources, checkpointing and replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline.cluster import new_scratch_path
from wickline.sources.tables import writer_without_float_dictionaries
from wickline.sources.versioned import VersionedTable

_POLL_SECONDS = 5


class StreamJob(ABC):
    """A streaming job that keeps its output tables and checkpoints in one folder."""

    #: The schema of the input stream.
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the latest committed batch."""

    def read(self, input_path: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet files in ``input_path`` as a stream."""
        return read_parquet_stream(self.spark, input_path, self.schema, files_per_batch)

    def start(
        self, rows: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, triggering at an interval like ``"1 minute"``.

        Without an interval, the queries process all available data and then stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.outputs(rows).items()
        ]

    def catch_up(self, input_path: str, files_per_batch: int | None = None) -> None:
        """Process the files added to ``input_path`` since the last run, then return."""
        await_queries(self.start(self.read(input_path, files_per_batch)))

    def compact(self) -> None:
        """Compact the job's versioned tables ahead of schedule. Safe while the job is running."""
        for table in vars(self).values():
            if isinstance(table, VersionedTable):
                table.compact()

    def replay(
        self, rows: DataFrame, arrival_col: str, num_batches: int = 3
    ) -> DataFrame:
        """Backfill a new job from a stored table, ordered by the timestamp in ``arrival_col``.

        All rows are replayed in batches of roughly equal size, restarting the job between batches.
        """
        return self.replay_feeds({"": (rows, arrival_col)}, num_batches)

    def replay_feeds(
        self, feeds: Mapping[str, tuple[DataFrame, str]], num_batches: int = 3
    ) -> DataFrame:
        """Replay several tables together, as in :meth:`replay`.

        ``feeds`` maps each input subfolder to a table and its arrival time column. The first feed
        determines the batch boundaries for all feeds.
        """
        input_path = new_scratch_path(self.spark, "replay")
        rows, arrival_col = next(iter(feeds.values()))
        probabilities = [i / num_batches for i in range(1, num_batches + 1)]
        quantiles = (
            rows.agg(
                percentile_approx(unix_micros(arrival_col), probabilities, 100)
            ).first()[0]
            or []
        )
        boundaries = sorted(set(quantiles[:-1]))
        for batch_index in range(len(boundaries) + 1):
            for folder, (rows, arrival_col) in feeds.items():
                boundary_flags = (
                    when(unix_micros(arrival_col) > boundary, 1).otherwise(0)
                    for boundary in boundaries
                )
                batch = rows.filter(sum(boundary_flags, lit(0)) == batch_index)
                writer_without_float_dictionaries(batch).parquet(
                    f"{input_path}/{folder}", mode="append"
                )
            self.catch_up(input_path)
        return self.result()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in a folder as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def foreach_batch_writer(
    rows: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its batch ID to ``write_batch``.

    Spark reruns a batch if the query stopped before checkpointing it, so ``write_batch`` must be
    idempotent. It should commit to versioned tables under the batch ID and read them as of the
    previous batch. A retry then computes the same rows and writes only the missing commits.
    """
    return rows.writeStream.outputMode("update").foreachBatch(write_batch)


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop them all and raise."""
    try:
        all_terminated = False
        while not all_terminated:
            all_terminated = all(
                [query.awaitTermination(_POLL_SECONDS) for query in queries]
            )
    finally:
        for query in queries:
            query.stop()
