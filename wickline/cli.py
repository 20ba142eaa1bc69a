"""The command line: run a job on folders of one's choice, or print or store a standard report."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline import queries
from wickline.operators.candles import RESOLUTIONS
from wickline.plans import exploration, features, ingest, maintenance
from wickline.plans.archive import archive
from wickline.plans.downloads import IncrementalDownloadLoader
from wickline.plans.resolutions import store_resolutions
from wickline.schema import MAJOR_PAIRS, minute_series
from wickline.session import session_builder
from wickline.sources import tables
from wickline.sources.files import open_files
from wickline.streaming.candles import LiveCandles
from wickline.streaming.chain import LiveFeatures
from wickline.streaming.cleaning import ApplyRevisions, CleanStaged, DropCopies
from wickline.streaming.job import await_queries
from wickline.streaming.monitors import (
    LiveIndicators,
    LiveLevels,
    LiveSessions,
    LiveTopSwings,
)

STREAMING_JOBS = {
    "clean": CleanStaged,
    "candles": LiveCandles,
    "dedupe": DropCopies,
    "revisions": ApplyRevisions,
    "indicators": LiveIndicators,
    "top-swings": LiveTopSwings,
    "sessions": LiveSessions,
    "levels": LiveLevels,
    "features": LiveFeatures,
}

_PATH_OPTIONS = {
    "landing": "folder tree of downloads, or a .parquet archive of them",
    "staging": "folder for the staged CSV files",
    "pair_folders": "folder with one folder of CSV files per pair, or a .parquet archive of them",
    "root": "folder under which tables are stored",
    "cleaned": "Parquet table of minute bars",
    "hourly": "Parquet table of hourly bars",
    "inbox": "folder in which Parquet files arrive; for features, under bars/ and revisions/",
    "folder": "folder of input tables",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, then store its result at ``--output`` or print its first rows."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        result = options.run(spark or session_builder().getOrCreate(), options)
    except (ValueError, FileExistsError) as refusal:
        parser.exit(2, f"{parser.prog}: {refusal}\n")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _inventory(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List downloads with their pair and what staging would do with them."""
    return ingest.inventory(open_files(spark, options.landing), options.pairs)


def _stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage downloads as CSV by pair, and list the rejected files."""
    staged = ingest.stage(
        spark, options.landing, options.staging, options.pairs, options.strict
    )
    return staged.rejected


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store staged CSV as the cleaned table, and list the rejected files."""
    return ingest.clean(spark, options.pair_folders, options.root).rejected


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the downloads that are new since the last load to the typed table, and list all files."""
    downloads = IncrementalDownloadLoader(spark, options.root, options.pairs)
    downloads.load(options.landing)
    return downloads.account()


def _archive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compress staged CSV by pair and month, clean from that archive, and list what it holds."""
    return archive(spark, options.pair_folders, options.root).rows


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store sound and faulty bars apart, and list the faulty ones."""
    return maintenance.validate(
        tables.read_partitioned(spark, options.cleaned), options.root
    )


def _resample(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store coarser bars, and list the coarsest."""
    bars = tables.read_partitioned(spark, options.cleaned)
    stored = store_resolutions(
        bars, options.root, options.minutes, minute_series(bars.columns)
    )
    return stored[max(stored)]


def _explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store all resolutions, and rank the hourly and daily bars."""
    return exploration.explore(spark, options.cleaned, options.root)


def _features(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the forecasting table from hourly bars."""
    hourly = tables.read_partitioned(spark, options.hourly)
    if options.output:
        return features.build_feature_table(hourly)
    return features.preview_features(hourly, options.rows)


def _chain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Go from downloads to the forecasting table, resuming a run that stopped."""
    return features.features_from_landing(
        spark, options.landing, options.staging, options.root, options.pairs
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on what has arrived or, with --every, until stopped."""
    job = STREAMING_JOBS[options.name](spark, options.root)
    await_queries(
        job.start(job.read(options.inbox, options.files_per_batch), options.every)
    )
    return job.result()


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fold the batches that a streaming job has stored into snapshots."""
    job = STREAMING_JOBS[options.name](spark, options.root)
    job.compact()
    return job.result()


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the standard reports."""
    return queries.catalog()[options.name](spark, options.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *paths: str, names: Sequence[str] = ()) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            added.add_argument(path, help=_PATH_OPTIONS[path])
        added.add_argument(
            "--output", help="new folder to store the result in, as Parquet"
        )
        added.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )
        added.set_defaults(run=run)
        return added

    inventory = command(_inventory, "landing")
    stage = command(_stage, "landing", "staging")
    stage.add_argument(
        "--strict", action="store_true", help="stop at an unknown extension"
    )
    command(_clean, "pair_folders", "root")
    load = command(_load, "landing", "root")
    command(_archive, "pair_folders", "root")
    command(_validate, "cleaned", "root")
    resample = command(_resample, "cleaned", "root")
    resample.add_argument("--minutes", type=int, nargs="+", default=RESOLUTIONS)
    command(_explore, "cleaned", "root")
    command(_features, "hourly")
    chain = command(_chain, "landing", "staging", "root")
    for routing in (inventory, stage, load, chain):
        routing.add_argument(
            "--pairs", nargs="+", default=MAJOR_PAIRS, help="in order of priority"
        )
    stream = command(_stream, "inbox", "root", names=list(STREAMING_JOBS))
    stream.add_argument("--every", help='interval between batches, such as "1 minute"')
    stream.add_argument("--files-per-batch", type=int)
    command(_compact, "root", names=list(STREAMING_JOBS))
    command(_report, "folder", names=sorted(queries.catalog()))
    return parser
