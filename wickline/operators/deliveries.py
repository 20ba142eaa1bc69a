"""Data quality and overlap reports for staged files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
)

from wickline.cluster import repartition_by_keys, materialize
from wickline.functions.numbers import is_decimal
from wickline.functions.paths import parent_folder
from wickline.functions.times import MINUTE, parse_time, period_index
from wickline.operators.crowding import salted_join
from wickline.schema import FILE_PATH, PAIR, TEXT_COLUMNS, TIME
from wickline.sources.price_csv import ACCEPTED, ParsedFiles

# The minutes present in a file are encoded as bitmasks covering this many minutes each.
_BLOCK_MINUTES = 60
# When more files than this cover one block, they are compared in tiles of about this size.
FILES_PER_TILE = 256


def audit_files(parsed: ParsedFiles) -> DataFrame:
    """Report each file's ``header_state`` and, if accepted, row and error counts and time range."""
    time_column, *numeric_columns = TEXT_COLUMNS
    invalid_cells = sum(
        when(is_decimal(name), 0).otherwise(1) for name in numeric_columns
    )
    counts = {
        "data_rows": F.count("*"),
        "bad_times": count_if(col(TIME).isNull()),
        "bad_numbers": F.sum(invalid_cells),
    }
    file_stats = (
        parsed.rows.withColumn(TIME, parse_time(time_column))
        .groupBy(FILE_PATH)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
    )
    is_accepted = col("header_state") == ACCEPTED
    return parsed.files.join(file_stats, FILE_PATH, "left").select(
        FILE_PATH,
        parent_folder(FILE_PATH).alias(PAIR),
        "header_state",
        *[when(is_accepted, coalesce(name, lit(0))).alias(name) for name in counts],
        "first_time",
        "last_time",
    )


def compute_file_redundancy(rows: DataFrame) -> DataFrame:
    """Count each file's ``distinct_times`` and how many also appear in an earlier-sorting path.

    A file is ``redundant`` if its ``repeated_times`` equals its ``distinct_times``: all such files
    can be dropped together without losing any minute. Unlike :func:`find_file_overlaps`, this
    returns one row per file regardless of the number of duplicates.
    """
    file_minutes = materialize(_delivered_minutes(rows).distinct())
    first_paths = file_minutes.groupBy(PAIR, "_minute").agg(
        F.min(FILE_PATH).alias("_first")
    )
    return (
        salted_join(file_minutes, first_paths, [PAIR, "_minute"])
        .groupBy(FILE_PATH, PAIR)
        .agg(
            F.count("*").alias("distinct_times"),
            count_if(col(FILE_PATH) != col("_first")).alias("repeated_times"),
        )
        .withColumn("redundant", col("repeated_times") == col("distinct_times"))
    )


def find_file_overlaps(
    rows: DataFrame, files_per_tile: int = FILES_PER_TILE
) -> DataFrame:
    """Find pairwise file overlaps per currency pair, with the count and range of shared minutes.

    Files are self-joined on one-hour blocks, and a skewed block is tiled across many tasks. The
    cost is therefore proportional to the output size, which is quadratic in the number of copies of
    a file; prefer :func:`compute_file_redundancy` for heavily duplicated data.
    """
    block_keys = [PAIR, "_block"]
    offset = pmod("_minute", lit(_BLOCK_MINUTES)).cast("int")
    masks = materialize(
        _delivered_minutes(rows)
        .groupBy(FILE_PATH, PAIR, (col("_minute") - offset).alias("_block"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), offset)).alias(
                "_mask"
            )
        )
    )
    tile_counts = masks.groupBy(*block_keys).agg(
        ceil(F.count("*") / files_per_tile).alias("_tiles")
    )
    with_tile_counts = salted_join(masks, tile_counts, block_keys)
    join_keys = [*block_keys, "_first_tile", "_second_tile"]

    def build_join_side(side: str, other: str) -> DataFrame:
        tiled = with_tile_counts.select(
            *block_keys,
            col(FILE_PATH).alias(f"{side}_path"),
            col("_mask").alias(f"_{side}_mask"),
            pmod(xxhash64(FILE_PATH), "_tiles").alias(f"_{side}_tile"),
            explode(sequence(lit(0), col("_tiles") - 1)).alias(f"_{other}_tile"),
        )
        return repartition_by_keys(tiled, *join_keys)

    shared_mask = col("_first_mask").bitwiseAND(col("_second_mask"))

    def highest_bit_to_time(mask: Column) -> Column:
        return timestamp_seconds((col("_block") + length(F.bin(mask)) - 1) * MINUTE)

    return (
        build_join_side("first", "second")
        .join(build_join_side("second", "first"), join_keys)
        .filter((col("first_path") < col("second_path")) & (shared_mask != 0))
        .groupBy("first_path", "second_path", PAIR)
        .agg(
            F.sum(bit_count(shared_mask)).alias("shared_times"),
            F.min(highest_bit_to_time(shared_mask.bitwiseAND(-shared_mask))).alias(
                "shared_from"
            ),
            F.max(highest_bit_to_time(shared_mask)).alias("shared_to"),
        )
    )


def _delivered_minutes(rows: DataFrame) -> DataFrame:
    minute = period_index(parse_time(TEXT_COLUMNS[0]), MINUTE)
    file_minutes = rows.select(
        FILE_PATH, parent_folder(FILE_PATH).alias(PAIR), minute.alias("_minute")
    )
    return file_minutes.dropna()
