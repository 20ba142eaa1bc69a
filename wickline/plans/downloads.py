"""Incrementally load a landing folder, tracking the outcome of every file in a ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from wickline.cluster import broadcast_if_small, materialize
from wickline.functions.paths import currency_pair_from_path
from wickline.functions.times import instant
from wickline.operators.crowding import salted_join
from wickline.plans.ingest import REJECTED, SKIPPED, route
from wickline.schema import CLEANED_SCHEMA, FILE_PATH, MAJOR_PAIRS, PAIR, TIME, Series
from wickline.sources import tables
from wickline.sources.files import FileSet, open_files
from wickline.sources.price_csv import typed_columns
from wickline.sources.versioned import VersionedTable

LOADED, DUPLICATE = "loaded", "duplicate"

_LOAD_NUMBER = "load_number"
_BARS_SCHEMA = f"{FILE_PATH} string, {CLEANED_SCHEMA}, {_LOAD_NUMBER} int"
_LEDGER_SCHEMA = (
    f"{FILE_PATH} string, {_LOAD_NUMBER} int, {PAIR} string, outcome string, "
    "reason string, modified_at timestamp, sha256 string"
)


class IncrementalDownloadLoader:
    """Loads each download into a typed table exactly once and records every file in a ledger.

    Each load writes to its own partition, which becomes visible only after its ledger entries are
    committed. An interrupted load can therefore be safely rerun.
    """

    def __init__(
        self, spark: SparkSession, root: str, pairs: Sequence[str] = MAJOR_PAIRS
    ):
        self._spark = spark
        self._bars = f"{root}/bars"
        self._pairs = pairs
        ledger_series = Series(time="modified_at", step=1)
        self.ledger = VersionedTable(
            spark, f"{root}/ledger", _LEDGER_SCHEMA, series=ledger_series
        )

    def load(self, landing: str | FileSet, through: datetime | None = None) -> None:
        """Load files not in the ledger, optionally only those modified at or before ``through``.

        A file is ``skipped`` if its name matches no pair, ``rejected`` if it fails the staging
        checks, a ``duplicate`` if it is byte-identical to an earlier loaded file for the same pair,
        and ``loaded`` otherwise.
        """
        load_number = self.ledger.latest_version() + 2
        processed_files = self.ledger.read()
        files = open_files(self._spark, landing)
        listing = files.listing()
        if through:
            listing = listing.filter(col("modified_at") <= instant(through))
        new_files = materialize(listing.join(processed_files, FILE_PATH, "left_anti"))
        files = files.only(new_files)
        pair = currency_pair_from_path(FILE_PATH, self._pairs)
        routed = route(files, self._pairs)
        file_metadata = materialize(
            new_files.withColumns({PAIR: pair, _LOAD_NUMBER: lit(load_number)})
            .join(routed.rejected, FILE_PATH, "left")
            .join(files.digests(pair.isNotNull()), FILE_PATH, "left")
        )
        ledger_entries = materialize(_with_outcome(file_metadata, processed_files))
        duplicate_files = ledger_entries.filter(col("outcome") == DUPLICATE).select(
            FILE_PATH
        )
        rows = routed.rows.join(
            broadcast_if_small(duplicate_files), FILE_PATH, "left_anti"
        )
        bars = rows.select(FILE_PATH, PAIR, *typed_columns())
        tables.write_bars(bars, self._bars, f"{_LOAD_NUMBER}={load_number}")
        self.ledger.commit(ledger_entries)

    def bars(self) -> DataFrame:
        """Return the rows of all committed loads, with their ``file_path`` and ``load_number``."""
        stored_bars = tables.read_partitioned(self._spark, self._bars, _BARS_SCHEMA)
        return stored_bars.filter(col(_LOAD_NUMBER) <= self.ledger.latest_version() + 1)

    def account(self) -> DataFrame:
        """Return each file's load number, pair, outcome, stored row count and time range."""
        bars_by_file = self.bars().groupBy(FILE_PATH)
        time_bounds = F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time")
        return (
            self.ledger.read()
            .select(FILE_PATH, _LOAD_NUMBER, PAIR, "outcome")
            .join(
                bars_by_file.agg(count("*").alias("row_count"), *time_bounds),
                FILE_PATH,
                "left",
            )
            .fillna({"row_count": 0})
        )


def _with_outcome(files: DataFrame, ledger: DataFrame) -> DataFrame:
    dedup_keys = [PAIR, "sha256"]
    arrival_order = struct(_LOAD_NUMBER, "modified_at", FILE_PATH)
    valid_files = files.filter(col(PAIR).isNotNull() & col("reason").isNull())
    loaded_files = ledger.filter(col("outcome") == LOADED)
    candidates = valid_files.unionByName(loaded_files, allowMissingColumns=True)
    originals = candidates.groupBy(*dedup_keys).agg(
        F.min(arrival_order)[FILE_PATH].alias("_original")
    )
    outcome = (
        when(col(PAIR).isNull(), SKIPPED)
        .when(col("reason").isNotNull(), REJECTED)
        .when(col("_original") != col(FILE_PATH), DUPLICATE)
        .otherwise(LOADED)
    )
    return salted_join(files, originals, dedup_keys, "left").withColumn(
        "outcome", outcome
    )
