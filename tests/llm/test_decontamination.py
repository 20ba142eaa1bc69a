"""Tests for spaced-seed decontamination against a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    uses_python_workers,
    read_sample_rows,
    table,
    replace_words,
)
from wickline.llm import queries
from wickline.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    summarize_contamination,
    drop_contaminated,
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def brute_force_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    matches = defaultdict(list)
    for doc_id, doc_words in ((doc_id, text.split()) for doc_id, text in rows):
        for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
            for doc_start in range(len(doc_words) - 12):
                for item_start in range(len(item_words) - 12):
                    mismatches = sum(
                        doc_words[doc_start + i] != item_words[item_start + i]
                        for i in range(13)
                    )
                    if mismatches <= 2:
                        matches[doc_id, item_id, doc_start - item_start].append(
                            (doc_start, mismatches)
                        )
    return [
        (
            *key[:2],
            windows[0][0],
            windows[-1][0] + 13,
            min(mismatches for _, mismatches in windows),
        )
        for key, windows in matches.items()
    ]


def test_matches_any_two_substitutions_but_not_three(spark):
    item = random_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (i, f"so {replace_words(item, *positions)} on")
        for i, positions in enumerate(substitutions)
    ]
    overlaps = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, [(7, item)])
    )
    assert_same_rows(overlaps, [(i, 7, 1, 14, 2) for i in range(78)])


@pytest.mark.usefixtures("either_plan")
def test_repetitive_texts_match_brute_force(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices("ab", k=rng.randint(13, 40)))) for i in range(46)]
    rows, items = texts[:40], texts[40:]
    overlaps = find_benchmark_overlaps(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(overlaps, brute_force_overlaps(rows, items))


def test_handles_edge_case_rows_and_short_items(spark):
    long = random_words(1, 30)
    short = random_words(2, 9)
    tiny = random_words(3, 6)
    items = [(1, long), (1, long), (None, short), (3, tiny), (4, None), (5, "")]
    contaminated = [
        (1, f"{random_words(4, 50_000)} {long.upper().replace(' ', ', ')}"),
        (2, short),
        (2, short),
        (3, f"{short}\n{long}"),
    ]
    clean = [*edge_case_rows(), (4, replace_words(short, 8)), (5, tiny)]
    docs = documents(spark, contaminated + clean)
    expected = [(1, True, 1, 30, 1), *[(2, True, 1, 9, None)] * 2, (3, True, 2, 30, 1)]
    expected += [(doc_id, False, 0, 0, None) for doc_id, _ in clean]
    assert_same_rows(summarize_contamination(docs, benchmark(spark, items)), expected)
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark, items)), documents(spark, clean)
    )


def test_empty_inputs_produce_no_overlaps(spark):
    rows = [(1, random_words(1, 20))]
    assert (
        summarize_contamination(documents(spark, []), benchmark(spark, rows)).count()
        == 0
    )
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_report_flags_documents_containing_benchmark_items(spark, typical):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text) for (text,) in read_sample_rows(typical, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_sample_rows(typical, "documents", "doc_id", "text")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.benchmark_contamination(spark, typical)
    flagged_ids = {row[0] for row in as_tuples(report) if row[1]}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    assert not uses_python_workers(report)
