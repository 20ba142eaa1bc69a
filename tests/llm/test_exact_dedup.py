"""Tests for exact deduplication and the Bloom filters and joins it shares with other operators."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id, udf, xxhash64

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    uses_python_workers,
)
from wickline.llm import joins, queries
from wickline.llm.__main__ import main
from wickline.llm.bloom import BloomFilter
from wickline.llm.exact_dedup import drop_exact_duplicates, list_copies, mark_copies

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def max_partition_fraction(rows) -> float:
    sizes = [row[1] for row in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_marks_exact_duplicates(spark):
    docs = documents(
        spark, [(1, "a"), (2, "A"), (3, "a"), (4, None), (5, ""), (None, "a")]
    )
    lower_hash, upper_hash, empty_hash = (
        sha256(text).hexdigest() for text in (b"a", b"A", b"")
    )
    expected = [
        (1, 3, 3, False, lower_hash),
        (2, 2, 1, True, upper_hash),
        (3, 3, 3, True, lower_hash),
        (4, 5, 2, False, empty_hash),
        (5, 5, 2, True, empty_hash),
        (None, 3, 3, False, lower_hash),
    ]
    assert_same_rows(mark_copies(docs).select(*RESULT_COLUMNS), expected)


def test_report_matches_reference_sql_without_python_workers(spark, typical):
    report = queries.exact_copies(spark, typical)
    assert not uses_python_workers(report)
    assert_same_rows(
        report, run_duckdb_sql(queries.read_sql_definition("exact_copies"), typical)
    )


def test_list_copies_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    text_udf = udf(
        lambda doc_id: read_count.add(1) or str(doc_id % 7)
    ).asNondeterministic()
    docs = spark.range(10).select(
        col("id").alias("doc_id"), text_udf("id").alias("text")
    )
    assert sum(row.kept for row in list_copies(docs).collect()) == 7
    assert read_count.value == 10
    assert list_copies(documents(spark, [])).count() == 0


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("find_copies", [mark_copies, list_copies])
def test_edge_case_rows_match_reference_sql(spark, find_copies):
    docs = documents(
        spark, edge_case_rows() + [(i, random_words(i % 40, 9)) for i in range(70)]
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(
            queries.read_sql_definition("exact_copies")
        ).to_arrow_table()
    assert_same_rows(find_copies(docs).select(*RESULT_COLUMNS), expected)


def test_cli_writes_report(spark, typical, tmp_path):
    main(["exact_copies", typical, "--output", str(tmp_path / "out")], spark)
    assert spark.read.parquet(str(tmp_path / "out")).columns == RESULT_COLUMNS


def test_deduplication_preserves_input_columns(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None)])
    assert_same_rows(drop_exact_duplicates(docs), docs.filter("doc_id > 1").distinct())
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_bloom_filter_has_low_false_positive_rate(spark):
    rows = spark.range(20_000).union(spark.range(100))
    digest = xxhash64("id")
    candidates = BloomFilter.of_repeats(rows, digest).admitted(rows, digest)
    assert candidates.filter("id < 100").count() == 200
    assert candidates.filter("id >= 100").count() < 200


def test_large_duplicate_group_is_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(16_000, numPartitions=2).filter("id < 8000")
    docs = skewed_df.selectExpr("id doc_id", "string(id < 0) text")
    duplicates = mark_copies(docs).filter(
        "NOT kept AND group_size = 8000 AND keep_id = 7999"
    )
    assert duplicates.count() == 7_999 and max_partition_fraction(duplicates) < 0.55


def test_skew_join_spreads_hot_key_when_table_exceeds_broadcast_limit(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    rows = spark.range(8_000, numPartitions=1).withColumn("key", least("id", lit(9)))
    joined = joins.skew_aware_join(
        rows, spark.range(5, 10).toDF("key"), ["key"], spread="id"
    )
    assert joined.count() == 7_995 and max_partition_fraction(joined) < 0.55
