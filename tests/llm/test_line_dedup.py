"""Tests for line-level deduplication and the levelled runs of the line index."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.llm.corpus import documents, edge_case_rows, random_words
from wickline.llm import queries
from wickline.llm.line_dedup import drop_lines, drop_repeated_lines, hash_lines
from wickline.llm.line_index import LineIndex
from wickline.sources.folders import Folder

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]
NOTICE = "All rights reserved."


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def make_docs_with_shared_lines(num_docs: int) -> list[tuple]:
    rng = random.Random(1)
    line_pool = [random_words(seed, rng.randint(2, 8)) for seed in range(2 * num_docs)]
    return [
        (i, "\n".join([NOTICE, *rng.choices(line_pool, k=5)])) for i in range(num_docs)
    ]


def test_drops_repeated_lines(spark):
    short, accented = "nineteen characters", "É" * 20
    rows = [
        (1, f"{NOTICE}\n{short}\n\t{NOTICE.upper()} \r\n{accented}"),
        (2, f"{NOTICE}\n{short}\n{accented}\n{accented}\n"),
        (3, f"{NOTICE}\n{NOTICE}\n{short}\n{accented.lower()}"),
        (0, NOTICE),
    ]
    expected = [
        (1, f"{short}\n{accented}", 4, 2),
        (2, f"{short}\n{accented}\n{accented}\n", 5, 1),
        (3, rows[2][1], 4, 0),
        (0, "", 1, 1),
    ]
    cleaned = drop_repeated_lines(documents(spark, rows), batches=1)
    assert_same_rows(cleaned.select(*RESULT_COLUMNS), expected)


def test_report_matches_reference_sql(spark, typical):
    expected = run_duckdb_sql(queries.read_sql_definition("repeated_lines"), typical)
    assert_same_rows(queries.repeated_lines(spark, typical), expected)


@pytest.mark.usefixtures("either_plan")
def test_edge_case_rows_match_brute_force(spark):
    long_text = "\n".join(f"{NOTICE}\nline {i}" for i in range(30_000))
    rows = [
        *make_docs_with_shared_lines(30),
        *edge_case_rows(),
        (None, NOTICE),
        (5, NOTICE),
        (-7, long_text),
    ]
    rows += rows[:2]
    docs = documents(spark, rows)
    cleaned = drop_repeated_lines(docs)
    assert_same_rows(cleaned.select(*RESULT_COLUMNS), brute_force_line_dedup(rows))
    assert_same_rows(cleaned.select("doc_id", "owner"), docs.select("doc_id", "owner"))


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_index_compacts_runs_across_failures_and_replayed_batches(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path / "it's an index"), fanout=2)

    rows = make_docs_with_shared_lines(25)
    docs = documents(spark, rows)
    lines = hash_lines(docs).cache()
    batches = [lines.filter(f"doc_id % 5 = {batch_id}") for batch_id in range(5)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "mark", raise_connection_error)
        open_index().add(0, batches[0])
    with pytest.raises(ValueError, match="Batch 0"):
        open_index().add(1, batches[1])
    for batch_id in (0, 1, 1, 2, 0, 3, 4):
        open_index().add(batch_id, batches[batch_id])
    index = open_index()
    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert (
        "Exchange"
        not in index.repeated()._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        drop_lines(docs, lines, index).select(*RESULT_COLUMNS),
        brute_force_line_dedup(rows),
    )
    assert not spark.catalog.listTables(pattern="line_run*")


def test_known_repeated_lines_are_not_reindexed(spark, tmp_path):
    rows = [(i, f"{NOTICE}\n{random_words(i, 9)}") for i in range(6)]
    lines = hash_lines(documents(spark, rows))
    index = LineIndex(spark, str(tmp_path))
    index.add(0, lines.filter("doc_id >= 3"))
    index.add(1, lines.filter("doc_id < 3"))
    assert [
        spark.read.parquet(f"{tmp_path}/{run.name}").count() for run in index.runs()
    ] == [4, 3]
