"""An LSM-style index of line hashes, persisted across batches as levels of sorted runs."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from wickline.cluster import shuffle_partitions
from wickline.sources.folders import Folder

_ENTRY_SCHEMA = "line_hash binary, n_docs long, owner long"
_DONE_MARKER_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)\.done")


@dataclass(frozen=True)
class SortedRun:
    """Index entries for batches ``first`` to ``last``, bucketed and sorted by hash."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        """The name of the run's folder."""
        return (
            f"level{self.level}-batches{self.first}-{self.last}-buckets{self.buckets}"
        )

    def replaces(self, other: SortedRun) -> bool:
        """Return whether ``other`` has been compacted into this run."""
        return self.level > other.level and self.first <= other.first <= self.last


class LineIndex:
    """Tracks the document count and the largest ``doc_id`` for each line hash.

    Each batch is filtered by a sort-merge anti join against the existing runs, to drop entries that
    cannot change the result, and the rest is written as a level-0 run. When a level has ``fanout``
    runs, they are compacted into one run at the next level. All runs use the same bucketing, so
    only the new batch is shuffled. Counts are capped at ``min_docs``, which must not change for a
    given folder.

    A run is committed once its marker file exists, so an interrupted job can safely retry the same
    batches. Compacted runs are no longer read, but they are not deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 3, fanout: int = 4
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1 and fanout at least 2.")
        self._spark = spark
        self._min_docs = min_docs
        self._fanout = fanout
        self._folder = Folder(spark, folder)

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        markers = filter(
            None, map(_DONE_MARKER_PATTERN.fullmatch, self._folder.names())
        )
        committed = [SortedRun(*map(int, marker.groups())) for marker in markers]
        active = [
            run
            for run in committed
            if not any(other.replaces(run) for other in committed)
        ]
        return sorted(active, key=lambda run: run.first)

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index a batch of ``line_hash`` and ``doc_id`` rows from documents in no earlier batch.

        Batch ids are consecutive and start at 0. A batch that has already been added is skipped.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} must be added before batch {batch_id}."
            )
        if batch_id == next_batch_id:
            num_buckets = runs[0].buckets if runs else shuffle_partitions(self._spark)
            line_docs = lines.select(
                "line_hash", col("doc_id").alias("owner")
            ).distinct()
            entries = self._merged(line_docs.withColumn("n_docs", lit(1)))
            new_entries = reduce(
                self._unsettled, runs, entries.repartition(num_buckets, "line_hash")
            )
            self._write(SortedRun(0, batch_id, batch_id, num_buckets), new_entries)
        self._compact()

    def repeated(self) -> DataFrame:
        """Return ``line_hash`` and ``owner`` for each line in at least ``min_docs`` documents."""
        entries = self._merged(self._read_all(self.runs()))
        return entries.filter(col("n_docs") >= self._min_docs).drop("n_docs")

    def _unsettled(self, entries: DataFrame, run: SortedRun) -> DataFrame:
        """Drop entries that cannot change the count or the owner recorded in ``run``."""
        saturated = self._read(run).filter(col("n_docs") >= self._min_docs)
        saturated = saturated.select(
            col("line_hash").alias("known"), col("owner").alias("holder")
        )
        is_redundant = (col("line_hash") == col("known")) & (
            col("owner") <= col("holder")
        )
        return entries.join(saturated.hint("merge"), is_redundant, "left_anti")

    def _merged(self, entries: DataFrame) -> DataFrame:
        n_docs = least(F.sum("n_docs"), lit(self._min_docs)).alias("n_docs")
        return entries.groupBy("line_hash").agg(n_docs, F.max("owner").alias("owner"))

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self._fanout :]
            first_run = latest_runs[0]
            last_run = latest_runs[-1]
            if len(latest_runs) < self._fanout or first_run.level != last_run.level:
                return
            compacted_run = SortedRun(
                first_run.level + 1, first_run.first, last_run.last, first_run.buckets
            )
            self._write(compacted_run, self._merged(self._read_all(latest_runs)))

    def _read_all(self, runs: list[SortedRun]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _ENTRY_SCHEMA)
        # A union of bare columnar scans reports bucketed partitioning without co-locating buckets.
        # Any row-based operator in between, such as this filter, makes that partitioning hold.
        return reduce(
            DataFrame.union, (self._read(run).filter("n_docs > 0") for run in runs)
        )

    # Spark keeps bucketing metadata only in the catalog, so each run is temporarily registered as
    # an external table. Dropping an external table does not delete its files.

    def _write(self, run: SortedRun, entries: DataFrame) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(
            table, format="parquet", path=f"{self._folder.full_path}/{table}"
        )
        self._spark.sql(f"DROP TABLE {table}")
        if run.name in self._folder.names():
            self._folder.rename(run.name, f"unfinished_{uuid.uuid4().hex}")
        self._folder.rename(table, run.name)
        self._folder.mark(f"{run.name}.done")

    def _read(self, run: SortedRun) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        location = f"{self._folder.full_path}/{run.name}".replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return entries
