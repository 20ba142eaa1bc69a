"""Standard corpus reports. Each takes a Spark session and a folder of input tables.

The inputs are ``documents``, ``labels``, ``pages`` and ``benchmark``, stored as ``<name>.parquet``.
The ``sql`` folder holds DuckDB reference queries for some reports, which the tests compare against.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wickline.cluster import new_scratch_path
from wickline.llm.decontamination import summarize_contamination
from wickline.llm.exact_dedup import list_copies
from wickline.llm.jaccard_join import near_duplicate_classes
from wickline.llm.line_dedup import drop_repeated_lines
from wickline.llm.markov import fit_randomness, build_training_samples
from wickline.llm.packing import pack_pieces
from wickline.llm.quality import fit_quality
from wickline.llm.secret_scan import PATTERN_KINDS, find_secrets
from wickline.llm.token_pieces import tokenize_into_pieces
from wickline.llm.toxicity import fit_toxicity
from wickline.llm.url_filters import UrlRule, classify_urls, label_by_content
from wickline.llm.warc import read_warc, write_warc

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
MIN_TOXIC_SCORE = 0.3
MIN_QUALITY_SCORE = 0.5
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_sql_definition(name: str) -> str:
    """Read the query in ``sql/<name>.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop frequent lines and return each document's line counts and cleaned-text hash."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(4) == 2
    model = fit_toxicity(docs, read_labels(spark, folder, "toxic").filter(~held_out))
    return _predictions(model.score(docs), held_out, MIN_TOXIC_SCORE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates transitively, at 80% Jaccard similarity of five-word shingles."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL based on ``URL_RULES`` or its path template's spam rate."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(pages, URL_RULES, label_by_content(pages))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a hash of each document's pattern matches, plus all its secret spans."""
    docs = read_table(spark, folder, "documents")
    secrets_df = find_secrets(docs, fit_randomness(build_training_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, storing duplicates as revisit records, and read the records back."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_path)
    return read_warc(spark, warc_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the retained document."""
    duplicate_groups = list_copies(read_table(spark, folder, "documents"))
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in 2048-token training sequences."""
    return packing_plan(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that match a 13-token span of a benchmark item with at most two changes."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return summarize_contamination(docs, benchmark)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(3) == 1
    model = fit_quality(docs, read_labels(spark, folder, "quality").filter(~held_out))
    return _predictions(model.score(docs), held_out, MIN_QUALITY_SCORE)


def read_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``doc_id`` and the named column, aliased to ``label``, from the labels table."""
    return read_table(spark, folder, "labels").select(
        "doc_id", col(name).alias("label")
    )


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token IDs with a checksum.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
