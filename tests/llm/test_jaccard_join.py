"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    read_sample_rows,
    replace_words,
)
from wickline.llm import group_matrix, queries, signatures
from wickline.llm.components import connected_components
from wickline.llm.jaccard_join import (
    drop_near_duplicates,
    find_linked_documents,
    near_duplicate_classes,
)


def brute_force_near_duplicates(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbours = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        union_sizes = {
            j: len(shingles) + len(shingle_sets[j]) - overlaps[j] for j in overlaps
        }
        neighbours.append(
            {j for j in overlaps if 100 * overlaps[j] >= percent * union_sizes[j]}
        )

    def find_component_id(start_node: int) -> int | None:
        visited = frontier = {start_node}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier)) - visited
        ):
            visited = visited | frontier
        return min({rows[node][0] for node in visited} - {None}, default=None)

    indexed_ids = enumerate(doc_id for doc_id, _ in rows)
    return [
        (doc_id, len(shingle_sets[i]), find_component_id(i), len(neighbours[i]))
        for i, doc_id in indexed_ids
    ]


def families() -> list[tuple]:
    """Generate near duplicates around the threshold, a chain, truncated texts and boilerplate."""
    rng = random.Random(3)
    chain_words = random_words(2, 400).split()
    texts = [
        replace_words(random_words(0, 120), *rng.sample(range(120), rng.randint(0, 4)))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(random_words(4, 60).split()[:length]) for length in range(1, 60, 2)
    ]
    texts += [
        f"{random_words(5, 60)} {random_words(100 + seed, seed % 20)}"
        for seed in range(60)
    ]
    texts += [
        replace_words(random_words(6, 9_000), *range(start, 9_000, 85))
        for start in (0, 0, 1, 40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_near_duplicates(spark):
    rows = [
        (7, "a b c d e f g h i"),
        (5, "A\tB  c\nd e f g h"),
        (3, "a b c d e f g"),
        (2, "a b"),
        (1, " a  B "),
        (0, "a b c"),
        (8, "É"),
        (9, "é"),
    ]
    expected = [
        (7, 5, 5, 1),
        (5, 4, 5, 1),
        (3, 3, 3, 0),
        (2, 1, 1, 1),
        (1, 1, 1, 1),
        (0, 1, 0, 0),
    ]
    expected += [(8, 1, 8, 0), (9, 1, 9, 0)]
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


@pytest.mark.usefixtures("either_plan")
def test_near_duplicates_and_edge_case_rows_match_brute_force(spark):
    rows = [*families(), *edge_case_rows(), (None, random_words(0, 120))]
    actual = near_duplicate_classes(documents(spark, rows), group_size=50)
    assert_same_rows(actual, brute_force_near_duplicates(rows))


@pytest.mark.usefixtures("either_plan")
def test_skipping_connected_sets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(group_matrix, "_FEW_PARTS", 1)
    rows = [*families(), *edge_case_rows(), (None, random_words(0, 120))]
    expected = [
        (doc_id, root)
        for doc_id, _, root, degree in brute_force_near_duplicates(rows)
        if degree
    ]
    assert_same_rows(
        find_linked_documents(documents(spark, rows), group_size=25), expected
    )


def test_large_near_duplicate_cluster_needs_about_one_comparison_per_group(
    spark, monkeypatch
):
    original_compare = group_matrix.GroupMatrix._compare
    pair_counts = []

    def compare_spy(matrix, pairs):
        pair_counts.append(pairs.count())
        return original_compare(matrix, pairs)

    monkeypatch.setattr(group_matrix.GroupMatrix, "_compare", compare_spy)
    rows = [(i, f"{random_words(0, 103)} x{i}") for i in range(400)]
    linked = find_linked_documents(documents(spark, rows), group_size=20)
    assert_same_rows(linked, [(i, 0) for i in range(400)])
    # 400 sets of 100 shingles fill 100 groups, giving 5,050 possible group pairs.
    assert pair_counts[0] == 100 and sum(pair_counts) < 1_500


@pytest.mark.parametrize(
    "width, percent, common", [(1, 50, 30), (2, 67, 1), (3, 100, 1_000)]
)
def test_custom_thresholds_match_brute_force_on_small_vocabulary(
    spark, monkeypatch, width, percent, common
):
    monkeypatch.setattr(signatures, "_MAX_COMMON_TOKENS", common)
    rng = random.Random(width)
    vocabulary = "abcdefghijklmnopqrstuvwxyz0123"[: 30 // width**2]
    rows = [
        (i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 14)))) for i in range(300)
    ]
    actual = near_duplicate_classes(
        documents(spark, rows), width, percent, group_size=10
    )
    assert_same_rows(actual, brute_force_near_duplicates(rows, width, percent))


def test_report_matches_brute_force(spark, typical):
    rows = read_sample_rows(typical, "documents", "doc_id", "text")
    assert_same_rows(
        queries.near_duplicates(spark, typical), brute_force_near_duplicates(rows)
    )


def test_keeps_one_row_per_cluster(spark):
    text = random_words(1, 100)
    rows = [
        (3, text),
        (2, replace_words(text, 50)),
        (4, "b"),
        (4, "b"),
        (5, ""),
        (6, None),
    ]
    docs = documents(spark, rows)
    assert_same_rows(drop_near_duplicates(docs), docs.filter("doc_id <> 3").distinct())


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_plan_size_estimate_stays_bounded_on_long_path_graph(spark):
    roots = connected_components(
        spark.range(64).selectExpr("id", "id + 1 AS following")
    )
    assert (
        int(str(roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 1 << 20
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    roots = dict(
        as_tuples(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
