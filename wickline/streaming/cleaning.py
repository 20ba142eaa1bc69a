"""Streaming jobs that parse staged files, deduplicate bars and apply revisions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, max_by, some, when
from pyspark.sql.streaming import DataStreamWriter

from wickline.cluster import held, run_concurrently
from wickline.functions.paths import parent_folder
from wickline.operators.nearby import build_timestamp_filter
from wickline.operators.slices import drop_null_series_keys
from wickline.plans.ingest import CLEANING_REJECTS, get_rejected_files
from wickline.schema import (
    BAR_COLUMNS,
    CLEANED_SCHEMA,
    DELIVERED_SCHEMA,
    FILE_PATH,
    MINUTELY,
    PAIR,
    REVISION_SCHEMA,
    STAGED_ARCHIVE_SCHEMA,
    TIME,
    VALUES,
)
from wickline.sources import price_csv, tables
from wickline.sources.files import FileTree
from wickline.sources.folders import Folder
from wickline.sources.versioned import VersionedTable
from wickline.streaming.job import StreamJob, foreach_batch_writer


class CleanStaged(StreamJob):
    """Parses incoming staged CSV files and appends typed rows, with their lineage, exactly once."""

    schema = f"{STAGED_ARCHIVE_SCHEMA}, rows_before bigint"

    def catch_up_on_csv(self, csv_root: str) -> None:
        """Ingest the CSV files added to the per-pair folders of ``csv_root`` since the last run.

        Spark's file stream source would skip some file names and load each file whole. New files
        are therefore first packed into Parquet, large ones in chunks, and published atomically to
        the job's input folder.
        """
        input_path = f"{self.folder}/inbox"
        delivery_id = uuid.uuid4().hex
        files = FileTree(self.spark, csv_root)
        input_folder = Folder(self.spark, input_path)
        if input_folder.names():
            ingested = self.spark.read.schema(self.schema).parquet(
                input_path, recursiveFileLookup=True
            )
            files = files.only(files.listing().join(ingested, FILE_PATH, "left_anti"))
        files.texts(lit(True)).write.parquet(f"{input_path}/_{delivery_id}")
        input_folder.rename(f"_{delivery_id}", f"delivery-{delivery_id}")
        self.catch_up(f"{input_path}/delivery-*")

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        bars = price_csv.parse_numbered_rows(rows).select(
            FILE_PATH,
            "row_in_file",
            parent_folder(FILE_PATH).alias(PAIR),
            *price_csv.typed_columns(),
        )
        rejected = get_rejected_files(price_csv.header_states(rows))
        writers = {
            tables.CLEANED_TABLE: tables.clustered(bars).writeStream.partitionBy(PAIR),
            CLEANING_REJECTS: rejected.writeStream,
        }
        return {
            name: writer.format("parquet").option("path", f"{self.folder}/{name}")
            for name, writer in writers.items()
        }

    def result(self) -> DataFrame:
        output_schema = f"{FILE_PATH} string, row_in_file int, {CLEANED_SCHEMA}"
        return tables.read_bars(
            self.spark, self.folder, tables.CLEANED_TABLE, output_schema
        )

    def rejected(self) -> DataFrame:
        """Return the ``file_path`` and ``reason`` of each file that failed header validation."""
        reader = self.spark.read.schema(f"{FILE_PATH} string, reason string")
        return reader.parquet(f"{self.folder}/{CLEANING_REJECTS}")


class DropCopies(StreamJob):
    """Appends each distinct bar once, however late a duplicate arrives. Restated bars are all kept.

    No watermark could ever expire the deduplication state, so no state store is used. Instead, each
    batch is deduplicated against the stored bars with matching pairs and timestamps.
    """

    schema = DELIVERED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = VersionedTable(spark, f"{folder}/bars", CLEANED_SCHEMA)

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "bars": foreach_batch_writer(
                drop_null_series_keys(rows, MINUTELY).select(*BAR_COLUMNS), self._store
            )
        }

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        existing = build_timestamp_filter(batch)(self.bars.read(as_of=batch_id - 1))
        combined = batch.withColumn("_new", lit(True)).union(
            existing.withColumn("_new", lit(False))
        )
        deduplicated = combined.groupBy(*BAR_COLUMNS).agg(every("_new").alias("_new"))
        self.bars.commit(deduplicated.filter("_new"), batch_id)

    def result(self) -> DataFrame:
        return self.bars.read()


class ApplyRevisions(StreamJob):
    """Upserts the highest revision of each revised bar and counts its distinct revisions.

    A withdrawn bar is kept as a tombstone with null values. Redelivered revisions are deduplicated
    against a log of those already processed.
    """

    schema = REVISION_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = f"{PAIR} string, {TIME} timestamp, revision_id bigint"
        value_schema = ", ".join(f"{name} float" for name in VALUES)
        output_schema = (
            f"{key_schema}, withdrawn boolean, {value_schema}, revision_count bigint"
        )
        self.seen = VersionedTable(spark, f"{folder}/seen", key_schema)
        self.current = VersionedTable(
            spark, f"{folder}/current", output_schema, MINUTELY.instant
        )

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        is_withdrawn = col("withdrawn").eqNullSafe(True)
        value_cols = [when(~is_withdrawn, col(name)).alias(name) for name in VALUES]
        revisions = drop_null_series_keys(rows, MINUTELY).select(
            PAIR, TIME, "revision_id", is_withdrawn.alias("withdrawn"), *value_cols
        )
        return {"current": foreach_batch_writer(revisions, self._store)}

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = [PAIR, TIME, "revision_id"]
        filter_to_batch = build_timestamp_filter(batch)
        seen = filter_to_batch(self.seen.read(as_of=batch_id - 1))
        existing = filter_to_batch(self.current.read(as_of=batch_id - 1))
        update_cols = ["revision_id", "withdrawn", *VALUES]
        with held(
            batch.dropDuplicates(key_cols).join(seen, key_cols, "left_anti")
        ) as new_revisions:
            updated = (
                new_revisions.withColumns({"revision_count": lit(1), "_new": lit(True)})
                .unionByName(existing, allowMissingColumns=True)
                .groupBy(PAIR, TIME)
                .agg(
                    *[max_by(name, "revision_id").alias(name) for name in update_cols],
                    F.sum("revision_count").alias("revision_count"),
                    some("_new").alias("_new"),
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.seen.commit(new_revisions, batch_id),
                lambda: self.current.commit(updated.filter("_new"), batch_id),
            )

    def result(self) -> DataFrame:
        return self.current.read()
