"""Parse vendor CSV files, validating each file's header separately.

Spark's CSV source either applies one header to all files by position or fails the whole scan on the
first mismatch. This parser reports files with an unexpected header and reads the rest.

Files are UTF-8 with one row per line, comma-separated and optionally double-quoted. A byte-order
mark and blank lines are ignored. Cells are read by position as untrimmed strings, null if empty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    get,
    is_valid_utf8,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from wickline.cluster import broadcast_if_small, repartition_by_keys, materialize
from wickline.functions.arrays import evaluate_once
from wickline.functions.numbers import parse_number
from wickline.functions.times import parse_time
from wickline.schema import FILE_PATH, HEADER, TEXT_COLUMNS, TIME, VALUES

ACCEPTED = "accepted"
EMPTY = "empty"
MISMATCH = "mismatch"
UNREADABLE = "unreadable"

# Texts larger than LONG_TEXT_BYTES are repartitioned in blocks of LINES_PER_BLOCK lines for parsing.
LONG_TEXT_BYTES = 256 << 10
LINES_PER_BLOCK = 5_000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_VISIBLE_LINE = r"(?U)(?<![^\r\n])[^\S\r\n]*+\S[^\r\n]*+"
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


class ParsedFiles(NamedTuple):
    """The result of parsing a set of files.

    Attributes:
        files: Every ``file_path`` with its ``header_state``.
        rows: The data rows of the accepted files: ``file_path`` and the six text columns.
    """

    files: DataFrame
    rows: DataFrame

    def union(self, other: ParsedFiles) -> ParsedFiles:
        """Return the union of both results."""
        return ParsedFiles(
            self.files.unionByName(other.files), self.rows.unionByName(other.rows)
        )


def typed_columns() -> list[Column]:
    """Parse the six text columns into a timestamp and OHLCV values. Invalid values become null."""
    time_col, *value_cols = TEXT_COLUMNS
    parsed_values = [
        parse_number(text).alias(name) for text, name in zip(value_cols, VALUES)
    ]
    return [parse_time(time_col).alias(TIME), *parsed_values]


def header_state(cells: Column, is_readable: Column) -> Column:
    """Return a file's header state from its first row. ``cells`` is null if the file has no rows."""
    header_names = transform(F.slice(cells, 1, len(HEADER)), lambda cell: lower(cell))
    return (
        when(~is_readable, UNREADABLE)
        .when(cells.isNull(), EMPTY)
        .when(header_names == lit([name.lower() for name in HEADER]), ACCEPTED)
        .otherwise(MISMATCH)
    )


def text_columns(cells: str) -> list[Column]:
    """Extract the first six elements of a cell array as columns, null where empty or missing."""
    elements = [get(cells, index) for index in range(len(TEXT_COLUMNS))]
    return [
        when(cell != "", cell).alias(name) for cell, name in zip(elements, TEXT_COLUMNS)
    ]


def parse_texts(texts: DataFrame, spread: bool = True) -> ParsedFiles:
    """Parse rows of ``file_path`` and ``file_text``.

    Each row holds a whole file or a chunk prepared by :func:`make_chunks_parseable`.
    """
    return ParsedFiles(
        header_states(texts), parse_numbered_rows(texts, spread).drop("row_in_file")
    )


def header_states(texts: DataFrame) -> DataFrame:
    """Return the ``header_state`` of each file."""
    header_chunks = texts.filter(_row_offset(texts).isNull())
    return header_chunks.select(FILE_PATH, _header_state_column().alias("header_state"))


def parse_numbered_rows(texts: DataFrame, spread: bool = True) -> DataFrame:
    """Return the data rows of the accepted files, with a 1-based ``row_in_file``.

    If ``spread`` is set, large texts are repartitioned. All others are parsed without a shuffle.
    """
    accepted = texts.filter(_header_state_column() == ACCEPTED).withColumns(
        {"_lines": _lines(), "_before": coalesce(_row_offset(texts), lit(0))}
    )

    def split_into_blocks(files: DataFrame) -> DataFrame:
        block_starts = sequence(lit(0), size("_lines") - 1, lit(LINES_PER_BLOCK))
        return files.withColumn("_start", explode(block_starts)).select(
            FILE_PATH,
            (col("_before") + col("_start")).alias("_ahead"),
            F.slice("_lines", col("_start") + 2, LINES_PER_BLOCK).alias("_block"),
        )

    needs_repartition = (octet_length("file_text") > LONG_TEXT_BYTES) & lit(spread)
    blocks = split_into_blocks(accepted.filter(~needs_repartition))
    if spread:
        blocks = blocks.union(
            repartition_by_keys(
                split_into_blocks(accepted.filter(needs_repartition)),
                FILE_PATH,
                "_ahead",
            )
        )
    row_in_file = (col("_ahead") + col("_offset") + 1).cast("int")
    return (
        blocks.select(
            FILE_PATH, "_ahead", posexplode("_block").alias("_offset", "_line")
        )
        .withColumn("_cells", _cells(col("_line")))
        .select(FILE_PATH, row_in_file.alias("row_in_file"), *text_columns("_cells"))
    )


def make_chunks_parseable(parts: DataFrame) -> DataFrame:
    """Convert file chunks, split at line breaks, into texts that can be parsed independently.

    ``parts`` has ``file_path``, ``file_text`` and an increasing ``part`` number starting at 0. A
    first pass finds the chunk that determines each file's header state. If the file is accepted,
    each later chunk gets a header and a ``rows_before`` offset; otherwise only that chunk is kept.
    """
    part, state = col("part"), col("_state")
    # A byte-order mark is ignored only at the very start of a file.
    line_break = when(part > 0, "\n").otherwise("")
    texts = parts.withColumn("file_text", concat(line_break, "file_text"))
    file_window = Window.partitionBy(FILE_PATH)
    file_state = F.min(struct(state != UNREADABLE, state == EMPTY, part, state)).over(
        file_window
    )
    preceding_window = file_window.orderBy(part).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (col("_verdict._state") == ACCEPTED) & (
        part > col("_verdict.part")
    )
    chunk_offsets = materialize(
        texts.withColumns({"_state": _header_state_column(), "_n": size(_lines())})
        .withColumns(
            {"_verdict": file_state, "_earlier": F.sum("_n").over(preceding_window)}
        )
        .filter(is_continuation | (part == col("_verdict.part")))
        .select(
            FILE_PATH,
            part,
            when(is_continuation, col("_earlier") - 1).alias("rows_before"),
        )
    )
    header = when(col("rows_before").isNotNull(), ",".join(HEADER)).otherwise("")
    return texts.join(broadcast_if_small(chunk_offsets), [FILE_PATH, "part"]).select(
        FILE_PATH, concat(header, "file_text").alias("file_text"), "rows_before"
    )


def _row_offset(texts: DataFrame) -> Column:
    return (
        col("rows_before") if "rows_before" in texts.columns else lit(None).cast("long")
    )


def _lines() -> Column:
    return regexp_extract_all(_strip_bom(col("file_text")), lit(_VISIBLE_LINE), 0)


def _header_state_column() -> Column:
    first_line = regexp_extract(_strip_bom(col("file_text")), _VISIBLE_LINE, 0)
    is_readable = is_valid_utf8("file_text")
    return evaluate_once(
        first_line,
        lambda line: header_state(when(line != "", _cells(line)), is_readable),
    )


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _cells(line: Column) -> Column:
    """Return a line's leading cells. ``from_csv`` is slow, so it only parses lines with a quote."""
    parsed = from_csv(
        line, ", ".join(f"{name} string" for name in TEXT_COLUMNS), _CSV_OPTIONS
    )
    parsed_cells = evaluate_once(
        parsed, lambda row: array(*[row[name] for name in TEXT_COLUMNS])
    )
    return when(line.contains('"'), parsed_cells).otherwise(
        split(line, ",", len(HEADER) + 1)
    )
