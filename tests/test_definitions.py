"""Tests that reports match their SQL definitions and handle empty input tables."""

from __future__ import annotations

from importlib.resources import files

import pytest

from tests.comparing import assert_same_rows, run_duckdb_sql
from wickline import queries
from wickline.operators import crowding, deliveries
from wickline.sources.price_csv import parse_texts
from wickline.sources.tables import load

REPORTS = queries.catalog()
REPORTS_WITH_SQL = sorted(
    name for name in REPORTS if (files(queries) / "sql" / f"{name}.sql").is_file()
)


def test_overlap_reports_match_sql_with_tiling_and_salting(spark, awkward, monkeypatch):
    monkeypatch.setattr(crowding, "CROWD", 1)
    parsed_df = parse_texts(load(spark, awkward, "staged_files")).rows
    actual_reports = {
        "staged_file_overlaps": deliveries.find_file_overlaps(
            parsed_df, files_per_tile=1
        ),
        "staged_file_redundancy": deliveries.compute_file_redundancy(parsed_df),
    }
    for name, report in actual_reports.items():
        assert_same_rows(
            report, run_duckdb_sql(queries.load_sql_definition(name), awkward)
        )


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_returns_no_rows_for_empty_input(spark, empty, name):
    assert REPORTS[name](spark, empty).collect() == []
