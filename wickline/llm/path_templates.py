"""Per-host trees of URL path templates, with the bad-page rate under each template.

The trees for all hosts are built together, one level at a time, using aggregations and joins. This
avoids task skew even when a single host accounts for a third of all pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_replace,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wickline.cluster import materialize
from wickline.llm.joins import skew_aware_join

_WILDCARD = "*"
_MAX_DEPTH = 6
_MAX_SEGMENT_LENGTH = 48
_HEX_ID_PATTERN = r"(?i)\A(?=.*\d)(?=.*[a-f])[0-9a-f-]{12,}\z"


@dataclass(frozen=True)
class TemplateTree:
    """Tree nodes by level, hosts first, as ``node`` (hash of the template path) and ``badness``."""

    levels: list[DataFrame]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        min_pages: int = 5,
        min_z: float = 3.0,
        smoothing: float = 2.0,
    ) -> TemplateTree:
        """Fit the trees on rows of ``host``, ``path`` and ``bad``.

        Numbers, IDs and long slugs in a segment are replaced with placeholders. A segment gets its
        own branch if it has at least ``min_pages`` labels and either has no siblings or its
        bad-page rate differs from theirs by more than ``min_z`` standard errors. All other segments
        and their subtrees are merged into the ``*`` branch. A node's ``badness`` is its bad-page
        rate, smoothed with ``smoothing`` pseudo-counts towards its parent's rate (the global rate
        for a host).
        """
        valid_df = labelled.filter(col("bad").isNotNull() & (col("host") != ""))
        paths = valid_df.groupBy(*_start()).agg(
            count_if("bad").alias("bad"), count("*").alias("pages")
        )
        paths = materialize(paths)
        depth, global_bad_rate = paths.agg(
            F.max(size("segments")), try_divide(F.sum("bad"), F.sum("pages"))
        ).first()

        def aggregate_nodes(rows: DataFrame, prior: Column) -> DataFrame:
            badness = (F.sum("bad") + smoothing * F.max(prior)) / (
                F.sum("pages") + smoothing
            )
            return materialize(
                rows.groupBy("node").agg(*_count_aggregates(), badness.alias("badness"))
            )

        levels = [aggregate_nodes(paths, lit(global_bad_rate or 0.0))]
        for level in range(depth or 0):
            paths = paths.filter(size("segments") > level)
            segment = get("segments", level).alias("segment")
            parents = levels[-1].toDF("node", "all_bad", "all_pages", "prior")
            branches = paths.groupBy("node", segment).agg(*_count_aggregates())
            branches = skew_aware_join(branches, parents, ["node"], spread="segment")
            keep_branch = (col("pages") >= min_pages) & _is_significant_branch(min_z)
            label = when(keep_branch, col("segment")).otherwise(_WILDCARD)
            levels.append(
                aggregate_nodes(
                    branches.withColumn("node", _child_node_id(label)), col("prior")
                )
            )
            if level + 1 < depth:
                child_paths = _descend(paths, levels[-1], level, "segments")
                paths = materialize(child_paths.select(*paths.columns))
        return cls([nodes.select("node", "badness") for nodes in levels])

    def classify(self, urls: DataFrame, spread: str) -> DataFrame:
        """Add the deepest matching ``template`` and its ``badness`` for each ``host`` and ``path``.

        Both are null for an unknown host. ``spread`` names a column that distinguishes rows, used
        to distribute skewed join keys.
        """
        rows = skew_aware_join(
            urls.select("*", *_start()), self.levels[0], ["node"], spread, "left"
        )
        rows = rows.withColumn(
            "template", when(col("badness").isNotNull(), col("host"))
        )
        for level, nodes in enumerate(self.levels[1:]):
            rows = _descend(materialize(rows), nodes, level, spread)
            child_template = concat("template", lit("/"), "label")
            rows = (
                rows.withColumn("template", coalesce(child_template, "template"))
                .withColumn("badness", coalesce("found", "badness"))
                .drop("label", "found")
            )
        return rows.drop("node", "segments")


def _start() -> list[Column]:
    """Return the root ``node`` and normalized ``segments``; the last holds any remaining path."""

    def normalize_segment(segment: Column) -> Column:
        return (
            when(length(segment) > _MAX_SEGMENT_LENGTH, "{text}")
            .when(segment.rlike(_HEX_ID_PATTERN), "{id}")
            .otherwise(regexp_replace(segment, r"\d+", "{n}"))
        )

    segments = array_remove(split(btrim("path", lit("/")), "/+", _MAX_DEPTH), "")
    return [
        xxhash64("host").alias("node"),
        transform(segments, normalize_segment).alias("segments"),
    ]


def _count_aggregates() -> list[Column]:
    return [F.sum("bad").alias("bad"), F.sum("pages").alias("pages")]


def _child_node_id(label: Column) -> Column:
    return xxhash64("node", label)


def _is_significant_branch(min_z: float) -> Column:
    """Compare a branch with its siblings using a two-proportion z-test; pass if it has none."""
    pages = col("pages")
    pooled_rate = col("all_bad") / col("all_pages")
    sibling_pages = col("all_pages") - pages
    variance = (
        pooled_rate * (1 - pooled_rate) * pages * sibling_pages / col("all_pages")
    )
    return (sibling_pages == 0) | (
        F.abs(col("bad") - pooled_rate * pages) > min_z * sqrt(variance)
    )


def _descend(rows: DataFrame, nodes: DataFrame, level: int, spread: str) -> DataFrame:
    """Advance each row to the child node matching its segment, falling back to ``*``.

    Adds the child's ``label`` and its badness as ``found``. If no child matches, both are null and
    ``node`` is unchanged.
    """
    segment = get("segments", level)
    for name, label in (("own", segment), ("any", lit(_WILDCARD))):
        lookup_df = nodes.select(
            col("node").alias("wanted"), col("badness").alias(name)
        )
        keyed_df = rows.withColumn("wanted", _child_node_id(label))
        rows = skew_aware_join(keyed_df, lookup_df, ["wanted"], spread, "left").drop(
            "wanted"
        )
    badness = when(segment.isNotNull(), coalesce("own", "any"))
    label = when(
        badness.isNotNull(), when(col("own").isNotNull(), segment).otherwise(_WILDCARD)
    )
    node = when(badness.isNotNull(), _child_node_id(label)).otherwise(col("node"))
    return rows.withColumns({"node": node, "label": label, "found": badness}).drop(
        "own", "any"
    )
