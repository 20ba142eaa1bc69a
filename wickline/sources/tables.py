"""Read and write tables partitioned by pair: typed bars as Parquet and staged rows as CSV.

A table is always a named folder under the job's root. Overwriting a table leaves the rest of the
root untouched, and fails if the folder contains something other than a table.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from wickline.cluster import repartition_by_keys
from wickline.functions.paths import parent_folder
from wickline.functions.times import period_index
from wickline.schema import HEADER, MINUTELY, PAIR, SHORT_NAMES, TEXT_COLUMNS, Series
from wickline.sources.folders import Folder, relative_file_path

CLEANED_TABLE = "cleaned"
STAGED_TABLE = "pairs"

# Each file covers about this many time steps of a single pair.
_BARS_PER_FILE = 1 << 20
_STAGED_ROWS_PER_FILE = 500_000

_STAGED_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marks a completed write, though Spark can be configured not to create it.
_SUCCESS_MARKER = "_SUCCESS"

# Spark writes empty strings and nulls to the same partition, so an empty pair needs a sentinel.
_EMPTY_PAIR = "__EMPTY_PAIR__"


def resolution_table_name(minutes: int) -> str:
    """Return the table name for bars of the given resolution."""
    return f"resolution_{minutes}min"


def table_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def clustered(
    bars: DataFrame, series: Series = MINUTELY, in_ranges: bool = False
) -> DataFrame:
    """Cluster bars by pair and time bucket so a partitioned write produces few, time-sorted files.

    Bucket size is bounded if the series has unique timestamps. Otherwise a rebalance hint lets
    adaptive query execution split buckets skewed by duplicates. Set ``in_ranges`` to skip the
    shuffle when the bars are already range-partitioned by pair and time.
    """
    encoded = bars.withColumn(
        PAIR, when(col(PAIR) == "", _EMPTY_PAIR).otherwise(col(PAIR))
    )
    bucketed = encoded.withColumn(
        "_stretch", period_index(series.time, _BARS_PER_FILE * series.step)
    )
    if in_ranges:
        partitioned = encoded
    elif series.unique:
        partitioned = repartition_by_keys(bucketed, PAIR, "_stretch").drop("_stretch")
    else:
        partitioned = bucketed.hint("rebalance", PAIR, "_stretch").drop("_stretch")
    return (
        partitioned
        if bars.isStreaming
        else partitioned.sortWithinPartitions(PAIR, series.time)
    )


def writer_without_float_dictionaries(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for floating-point columns.

    Dictionary-encoding prices can dominate the runtime of a large write and saves little space.
    """
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in float_cols}
    )


def write_bars(
    bars: DataFrame,
    root: str,
    name: str,
    series: Series = MINUTELY,
    in_ranges: bool = False,
) -> None:
    """Write bars to the Parquet table ``name``, partitioned by pair and :func:`clustered`."""
    path = _check_overwrite_path(bars.sparkSession, root, name)
    clustered_bars = clustered(bars, series, in_ranges)
    # Range partitioning produces smaller files, which gain least from dictionary-encoding prices.
    writer = (
        writer_without_float_dictionaries(clustered_bars)
        if in_ranges
        else clustered_bars.write
    )
    writer.partitionBy(PAIR).parquet(path, mode="overwrite")


def read_bars(
    spark: SparkSession, root: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by :func:`write_bars`, taking the pair from its partition folders."""
    return read_partitioned(spark, f"{root}/{name}", schema)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table of bars in which the pair is a data column or a partition column.

    Short column names such as ``time`` and ``open`` are expanded to their full names. Reading an
    empty table requires a ``schema``.
    """
    if schema is None:
        # Partition type inference would read the pair "007" as the number 7.
        data_schema = spark.read.parquet(path).drop(PAIR).schema
        schema = StructType([*StructType.fromDDL(f"{PAIR} string"), *data_schema])
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    pair = when(col(PAIR) == _EMPTY_PAIR, "").otherwise(col(PAIR))
    bars = spark.read.schema(schema).parquet(path).withColumn(PAIR, pair)
    return bars.select(*schema.names).withColumnsRenamed(SHORT_NAMES)


def write_report(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Write a side output to the unpartitioned Parquet table ``name`` and read it back."""
    path = _check_overwrite_path(rows.sparkSession, root, name)
    rows.hint("rebalance").write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_staged(rows: DataFrame, root: str) -> None:
    """Write the six raw text columns as CSV with the vendor header to ``pairs/<pair>/``.

    Downloads are routed to only a few pairs, so each task writes its own rows without a shuffle.
    """
    path = _check_overwrite_path(rows.sparkSession, root, STAGED_TABLE)
    renamed = rows.select(
        PAIR, *[col(old).alias(new) for old, new in zip(TEXT_COLUMNS, HEADER)]
    )
    (
        renamed.write.partitionBy(PAIR)
        .options(maxRecordsPerFile=_STAGED_ROWS_PER_FILE, **_STAGED_CSV_OPTIONS)
        .csv(path, mode="overwrite")
    )
    # Spark names partition folders like "currency_pair=EURUSD", but cleaning expects just the pair.
    table_folder = Folder(rows.sparkSession, path)
    _mark_complete(table_folder)
    for name in table_folder.names():
        if name.startswith(f"{PAIR}="):
            table_folder.rename(name, unquote(name.removeprefix(f"{PAIR}=")))


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows written by :func:`write_staged`. A mismatched header is an error."""
    path = f"{root}/{STAGED_TABLE}"
    staged = (
        spark.read.schema(", ".join(f"{name} string" for name in HEADER))
        .options(
            multiLine=True,
            enforceSchema=False,
            recursiveFileLookup=True,
            **_STAGED_CSV_OPTIONS,
        )
        .csv(path)
    )
    pair = parent_folder(relative_file_path(spark, path))
    return staged.select(pair, *HEADER).toDF(PAIR, *TEXT_COLUMNS)


def reset_table(spark: SparkSession, root: str, name: str) -> str:
    """Create or truncate a table and return its path, so tasks can write files to it directly."""
    path = _check_overwrite_path(spark, root, name)
    empty_df = spark.range(0).withColumn(PAIR, col("id").cast("string"))
    empty_df.write.partitionBy(PAIR).parquet(path, mode="overwrite")
    _mark_complete(Folder(spark, path))
    return path


def _mark_complete(table_folder: Folder) -> None:
    if _SUCCESS_MARKER not in table_folder.names():
        table_folder.mark(_SUCCESS_MARKER)


def _check_overwrite_path(spark: SparkSession, root: str, name: str) -> str:
    """Return a table's path after checking that any existing contents were written by Spark."""
    path = f"{root}/{name}"
    entries = Folder(spark, path).names()
    unexpected = [
        entry
        for entry in entries
        if not entry.startswith(("_", ".", "part-", f"{PAIR}="))
    ]
    if unexpected and _SUCCESS_MARKER not in entries:
        raise FileExistsError(
            f"Will not replace {path}: {unexpected[0]} is not part of a table."
        )
    return path
