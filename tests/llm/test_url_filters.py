"""Tests for URL filter rules and path templates. All URLs are synthetic."""

from __future__ import annotations

import pytest

from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import random_words, read_sample_rows, table
from wickline.llm import queries
from wickline.llm.url_filters import classify_urls, label_by_content


def pages(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def make_url_labels(spark, rows):
    return table(spark, rows, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/x" * 50_000
    cases = {
        "https://A.Example.ORG/es/1?x=/y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://b.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        f"http://a.com/fr{long_path}": ("a.com", f"/fr{long_path}", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    labels_df = make_url_labels(
        spark, [(url, False) for url in cases] + [(None, True), ("://com/", None)]
    )
    classified_df = classify_urls(pages(spark, cases), queries.URL_RULES, labels_df)
    expected = [(page_id, *row) for page_id, row in enumerate(cases.values())]
    assert_same_rows(classified_df.drop("template", "badness"), expected)


@pytest.mark.usefixtures("either_plan")
def test_templates_generalise_merge_and_block_urls(spark):
    label_rows = [(f"http://shop.test/item/{i}.html", i == 0) for i in range(60)]
    label_rows += [
        (f"http://shop.test/tag/{random_words(i, 1)}{'x' * i}/feed", True)
        for i in range(30)
    ]
    label_rows += [
        (f"http://farm.test/{segment}/{i}", True) for segment in "ab" for i in range(10)
    ]
    label_rows += [(f"http://good.test/{i}", False) for i in range(200)]
    label_rows.append(("http://one.test/", True))
    cases = {
        "http://shop.test/item/777.html": ("shop.test/item/{n}.html", "allow"),
        "http://shop.test/tag/unseen/feed": ("shop.test/tag/*/feed", "block"),
        "http://shop.test/tag/unseen/other/deep": ("shop.test/tag/*", "block"),
        "http://shop.test/about": ("shop.test", "allow"),
        "http://farm.test/c/99/": ("farm.test/*/{n}", "block"),
        "http://one.test/": ("one.test", "allow"),
        "http://unknown.test/tag/x/feed": (None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, cases), [], make_url_labels(spark, label_rows)
    )
    rows = sorted(
        as_tuples(classified_df.select("page_id", "template", "verdict", "badness"))
    )
    assert [row[1:3] for row in rows] == list(cases.values())
    assert rows[5][3] == pytest.approx((1 + 2 * 52 / 311) / 3)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "http://a.com/de/", None)] * 2 + [(None, "http://a.com/fr/", "")]
    pages_df = table(spark, rows, "page_id long, url string, html string")
    classified_df = classify_urls(
        pages_df, queries.URL_RULES, label_by_content(pages_df)
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"),
        [(1, "block")] * 2 + [(None, "allow")],
    )
    assert (
        classify_urls(
            pages(spark, []), queries.URL_RULES, make_url_labels(spark, [])
        ).count()
        == 0
    )


def test_report_classifies_every_page_and_blocks_few_without_matching_rule(
    spark, typical
):
    rows = queries.url_verdicts(spark, typical).collect()
    assert_same_rows(
        [row[:1] for row in rows], read_sample_rows(typical, "pages", "page_id")
    )
    verdicts = [row.verdict for row in rows if row.rule is None]
    assert 0 < verdicts.count("block") < 0.1 * len(verdicts)
