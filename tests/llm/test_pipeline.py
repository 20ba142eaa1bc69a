"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.comparing import as_tuples
from tests.llm.corpus import documents, edge_case_rows, random_words, replace_words

FOOTER = "Subscribe to our made-up newsletter today."
BENCHMARK_ITEM = random_words(1_000, 25)


def write_input_tables(
    spark, data_dir, rows: list[tuple], label_rows: list[tuple]
) -> str:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality = [(i, f"{random_words(i, 80)}\n{FOOTER}") for i in range(40)]
    low_quality = [
        (i, "!! ".join(random_words(i, 80).upper().split())) for i in range(40, 70)
    ]
    duplicate_and_contaminated = [
        (70, replace_words(random_words(3, 80), 40)),
        (
            71,
            f"{random_words(71, 40)} {replace_words(BENCHMARK_ITEM, 5, 15)} {random_words(72, 40)}",
        ),
    ]
    label_rows = [(i, int(i < 40)) for i in range(5, 65)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        high_quality + low_quality + duplicate_and_contaminated + edge_case_rows(),
        label_rows,
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        prev_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_dtypes
        dropped_ids[name] = {
            row[0]
            for row in prev_docs[["doc_id"]].exceptAll(docs[["doc_id"]]).collect()
        }
    assert dropped_ids.pop("quality_classifier") - {905, 906} == {
        *range(40, 70),
        901,
        902,
        903,
        None,
    }
    assert dropped_ids == {
        "line_dedup": set(),
        "jaccard_join": {70, 907},
        "decontamination": {71},
    }
    assert as_tuples(docs.filter(col("text").contains(FOOTER)).select("doc_id")) == [
        (39,)
    ]
    assert docs.filter("n_chars <> length(text)").count() == 0
    assert docs.filter("doc_id = 907").count() == 2


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, random_words(1, 3_000)), (2, random_words(1, 3_000)), (3, BENCHMARK_ITEM)],
    ],
)
def test_run_packs_retained_documents(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, rows, []))
    assert {"piece", "sequence_id", "offset"} < set(packed.columns)
    assert {row.doc_id for row in packed.collect()} == {
        doc_id for doc_id, _ in rows[:1]
    }
