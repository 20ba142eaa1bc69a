"""Helpers for building small test corpora. All texts, labels and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "bad bits count digest fingerprint head host keep_id kept key label length line_hash n_lines "
    "node offset owner path place root row score seed size source tokens word"
).split()


def random_words(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklnprv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def random_chars(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    """Generate a random string from the given alphabet."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each given position with a placeholder."""
    return " ".join(
        f"x{i}x" if i in positions else word for i, word in enumerate(text.split())
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, random_words(904, 60_000)),
        (905, "z" * 300_000),
        (906, "Ünï çödé \U0001f600 ÉCOLE\x00 fin"),
        (907, random_words(907, 30)),
        (907, random_words(907, 30)),
        (907, random_words(908, 30)),
        (None, random_words(909, 30)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a mostly null column for each conflicting name that is not already in the schema."""
    filler_col = when(F.hash(rows.columns[0]) % 3 == 0, "extra")
    return rows.withColumns(
        {
            name: filler_col
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions and add the conflicting columns."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id long, text string")


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, label)`` tuples."""
    return table(spark, rows, "doc_id long, label int")


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def held_out_accuracy(
    report: DataFrame, true_labels: dict[int, int], num_folds: int, fold: int
) -> float:
    """Assert that the given fold was held out and return the accuracy on its labelled documents."""
    rows = report.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    return sum(row.predicted == true_labels[row.doc_id] for row in eval_rows) / len(
        eval_rows
    )


def uses_python_workers(rows: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    return bool(
        re.search(
            "Python|Arrow|Pandas", rows._jdf.queryExecution().sparkPlan().toString()
        )
    )
