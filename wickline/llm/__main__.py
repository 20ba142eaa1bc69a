"""Run one of the standard corpus reports, and print its first rows or store it."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wickline.llm import queries
from wickline.session import session_builder

REPORTS = (
    queries.exact_copies,
    queries.repeated_lines,
    queries.near_duplicates,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.url_verdicts,
    queries.archived_pages,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m wickline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument("folder", help="folder of input tables")
        subparser.add_argument(
            "--output", help="new folder to store the result in, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    result = args.report(spark or session_builder().getOrCreate(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


if __name__ == "__main__":
    main()
