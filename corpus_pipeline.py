"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve the input schema. Edge cases are handled as documented by each
stage's operator: the first stage drops null and empty texts, the third deduplicates repeated
rows, extra columns are passed through regardless of their names, and every stage accepts an
empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from wickline.cluster import new_scratch_path
from wickline.llm.decontamination import drop_contaminated
from wickline.llm.jaccard_join import drop_near_duplicates
from wickline.llm.joins import split_by_ids
from wickline.llm.line_dedup import drop_repeated_lines
from wickline.llm.quality import fit_quality
from wickline.llm.queries import (
    MIN_QUALITY_SCORE,
    packing_plan,
    read_labels,
    read_table,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a low nearest-neighbour quality score or contain no words."""
    scores = fit_quality(docs, read_labels(spark, sf_dir, "quality")).score(docs)
    return split_by_ids(docs, scores.filter(col("score") < MIN_QUALITY_SCORE))[1]


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents and recompute ``n_chars`` if present."""
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, allowing for word substitutions."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a training sequence and offset."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result under ``spark.checkpoint.dir``."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
