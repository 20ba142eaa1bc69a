"""Classify URLs by explicit rules, falling back to learned path templates."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate, when

from wickline.llm.columns import null_to_empty
from wickline.llm.path_templates import TemplateTree

# Keywords that indicate gambling, pharmacy and adult spam.
SPAM_WORDS = "bets betting casino cialis jackpot pills porn viagra xxx".split()

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        """Return whether the rule matches a row's ``host`` and ``path``."""
        host = col("host")
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & col("path").startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns parsed from ``url``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, and the path from there to a
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lowercase_host, "path": path})


def label_by_content(pages: DataFrame, words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Label each page's ``url`` as ``bad`` if its ``html`` has any of ``words``. Skip null HTML."""
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
    fetched_pages = pages.filter(col("html").isNotNull())
    return fetched_pages.select("url", col("html").rlike(pattern).alias("bad"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labels: DataFrame,
    max_badness: float = 0.7,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``badness``.

    The longest matching rule takes precedence, with ties broken by order in ``rules``. If none
    matches, a URL is blocked when its template's smoothed bad-page rate exceeds ``max_badness``.
    Templates are learned from the ``url`` and ``bad`` columns of ``labels``.

    A null or malformed URL has an empty host and path. A host without labels has no template and
    is allowed. Null labels are ignored. Duplicate pages are preserved, and duplicate labels each
    count. Other columns are ignored. Empty input yields an empty DataFrame.
    """
    tree = TemplateTree.fit(with_host_and_path(labels.select("url", "bad")))
    urls = with_host_and_path(pages.select("page_id", "url")).drop("url")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [when(rule.fits(), rule.host + rule.path) for rule in sorted_rules]
    rule_verdicts = [when(rule.fits(), rule.verdict) for rule in sorted_rules]
    template_verdict = when(col("badness") > max_badness, "block").otherwise("allow")
    return tree.classify(urls, spread="page_id").select(
        "page_id",
        "host",
        "path",
        coalesce(*rule_names, lit(None).cast("string")).alias("rule"),
        coalesce(*rule_verdicts, template_verdict).alias("verdict"),
        "template",
        "badness",
    )
