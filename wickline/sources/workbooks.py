"""Read bars from Excel workbooks. Python workers extract raw cells; Spark expressions parse them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    inline,
    lower,
    nullifzero,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.cluster import repartition_by_keys, materialize
from wickline.functions.numbers import parse_decimal
from wickline.functions.times import format_time, from_day_count, parse_time
from wickline.schema import FILE_PATH, HEADER, TEXT_COLUMNS, TIME, VALUES
from wickline.sources.price_csv import ACCEPTED, ParsedFiles, header_state, text_columns
from wickline.sources.xlsx import DECODING_ERRORS, NUMBER, OTHER, first_tab_rows

_ROWS_PER_BLOCK = 5_000
_BLOCK_SCHEMA = (
    f"{FILE_PATH} string, block int, problem string, header array<string>, "
    "rows array<struct<sheet_row: int, cells: array<string>, kinds: string>>"
)


class Workbooks:
    """Decodes the first sheet of each workbook once and materializes the result.

    A compressed sheet is not splittable, so each is decoded by a single task; the format limits it
    to about a million rows. A workbook with any decoding error produces no rows.

    Args:
        files: One row per workbook, with ``file_path`` and ``file_bytes``.
    """

    def __init__(self, files: DataFrame):
        arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

        def iter_blocks(path: str, content: bytes) -> Iterator[dict]:
            try:
                rows = first_tab_rows(content)
            except DECODING_ERRORS as error:
                yield {
                    FILE_PATH: path,
                    "block": 0,
                    "problem": f"{type(error).__name__}: {error}",
                }
                return
            header = rows[0][1] if rows else None
            for block_index, start in enumerate(
                range(1, max(len(rows), 2), _ROWS_PER_BLOCK)
            ):
                block_rows = rows[start : start + _ROWS_PER_BLOCK]
                yield {
                    FILE_PATH: path,
                    "block": block_index,
                    "header": header,
                    "rows": block_rows,
                }

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, content in zip(*batch.columns):
                    for block in iter_blocks(path.as_py(), content.as_py()):
                        yield pa.RecordBatch.from_pylist([block], arrow_schema)

        repartitioned = repartition_by_keys(
            files.select(FILE_PATH, "file_bytes"), FILE_PATH
        )
        self._blocks = materialize(
            repartitioned.mapInArrow(decode_batches, _BLOCK_SCHEMA)
        )

    def unreadable(self) -> DataFrame:
        """Return the ``file_path`` and ``problem`` of each workbook that could not be decoded."""
        return self._blocks.where(col("problem").isNotNull()).select(
            FILE_PATH, "problem"
        )

    def as_text(self) -> ParsedFiles:
        """Return the workbooks in the same form as parsed CSV files: raw cell text, by position.

        Excel serial dates are converted to the vendor timestamp format.
        """
        state = header_state(col("header"), col("problem").isNull())
        files = self._blocks.where(col("block") == 0).select(
            FILE_PATH, state.alias("header_state")
        )
        time_col = TEXT_COLUMNS[0]
        formatted_time = when(
            col("kinds").startswith(NUMBER), format_time(from_day_count(time_col))
        )
        rows = (
            self._blocks.where(state == ACCEPTED)
            .select(FILE_PATH, inline("rows"))
            .select(FILE_PATH, "kinds", *text_columns("cells"))
            .withColumn(time_col, coalesce(formatted_time, time_col))
            .drop("kinds")
        )
        return ParsedFiles(files, rows)

    def as_bars(self) -> DataFrame:
        """Return typed bars with ``file_path`` and ``sheet_row``, resolving columns by name."""
        header_names = transform("header", lambda cell: lower(cell))
        positions = [
            nullifzero(array_position(header_names, name.lower())) for name in HEADER
        ]

        def get_cell(field_index: int) -> tuple[Column, Column]:
            position = col("_places")[field_index].cast("int")
            return try_element_at("cells", position), substring("kinds", position, 1)

        text, cell_type = get_cell(0)
        typed_cols = {
            TIME: when(cell_type == NUMBER, from_day_count(text)).otherwise(
                parse_time(text)
            )
        }
        for field_index, name in enumerate(VALUES, start=1):
            text, cell_type = get_cell(field_index)
            typed_cols[name] = when(cell_type != OTHER, parse_decimal(text))
        return (
            self._blocks.withColumn("_places", array(*positions))
            .select(FILE_PATH, "_places", inline("rows"))
            .select(
                FILE_PATH,
                "sheet_row",
                *[value.alias(name) for name, value in typed_cols.items()],
            )
        )
