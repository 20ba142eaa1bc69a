"""Helpers for comparing results against SQL and brute-force reference implementations."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to plain tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[_cast_to_utc(column).to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def assert_same_rows(
    actual: Rows, expected: Rows, relative: float = 1e-9, absolute: float = 1e-13
) -> None:
    """Assert that rows match in any order. For two tables, also compare column names and types."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(
            expected
        ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual, expected = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(
                _is_close(a, b, relative, absolute)
                for a, b in zip(actual_row, expected_row)
            )
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    has_timezone = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(pa.timestamp("us", "UTC")) if has_timezone else column


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    dtypes = [_cast_to_utc(column).type for column in table.columns]
    type_names = [
        f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)
        for dtype in dtypes
    ]
    return list(zip(table.column_names, type_names))


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot misalign rows."""
    exact = [str(value) for value in row if not isinstance(value, float | None)]
    rounded = [
        "" if v is None else f"{v + 0.0:.6e}"
        for v in row
        if isinstance(v, float | None)
    ]
    return exact, rounded


def _is_close(
    actual: object, expected: object, relative: float, absolute: float
) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=relative, abs_tol=absolute
        )
    return actual == expected
