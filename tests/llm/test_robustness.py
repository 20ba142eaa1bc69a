"""Tests for executor loss, executors without the package installed, and invalid UTF-8 input."""

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, labels, random_words, replace_words
from wickline.llm import queries
from wickline.llm.abuse_evidence import AbuseFeatureExtractor
from wickline.llm.bin_completion import complete_bins
from wickline.llm.exact_dedup import mark_copies
from wickline.llm.jaccard_join import near_duplicate_classes
from wickline.llm.quality import fit_quality, term_vectors
from wickline.llm.token_groups import link_groups
from wickline.llm.token_pieces import CachingEncoder
from wickline.llm.toxicity import fit_toxicity
from wickline.llm.warc_records import WarcReader


def test_results_are_unchanged_after_losing_shuffle_files_and_cached_blocks(spark):
    rows = [(i, replace_words(random_words(i % 9, 150), i % 4)) for i in range(60)]
    operators = (mark_copies, near_duplicate_classes, queries.packing_plan)
    results = [operator(documents(spark, rows)) for operator in operators]
    snapshots = [result.toArrow() for result in results]
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    for result, expected in zip(results, snapshots):
        assert_same_rows(result, expected)


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_code = [
        WarcReader,
        CachingEncoder,
        AbuseFeatureExtractor,
        complete_bins,
        link_groups,
        term_vectors,
    ]
    script = "import pickle, sys; sys.modules['wickline'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(executor_code)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The corrupt text is synthetic test data.
    raw_df = spark.createDataFrame(
        [(1, b"caf\xe9 noir"), (2, b"plain")], "doc_id long, text binary"
    )
    malformed_df = raw_df.withColumn("text", col("text").cast("string"))
    sanitized_df = documents(
        spark, [(1, "caf\N{REPLACEMENT CHARACTER} noir"), (2, "plain")]
    )
    labels_df = labels(spark, [(1, 1), (2, 0)])
    for model in (
        fit_quality(malformed_df, labels_df),
        fit_toxicity(malformed_df, labels_df),
    ):
        assert_same_rows(
            model.score(malformed_df), model.score(sanitized_df), absolute=1e-6
        )
    plans = (queries.packing_plan(docs) for docs in (malformed_df, sanitized_df))
    assert_same_rows(*[plan.select("doc_id", "ids_crc32") for plan in plans])
