"""A distributed token-group matrix, and selection of the group pairs to compare."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wickline.cluster import repartition_by_keys, materialize, materialize_as_parquet
from wickline.llm.batches import map_batches
from wickline.llm.components import connected_components
from wickline.llm.joins import skew_aware_join
from wickline.llm.token_groups import (
    GROUPS_SCHEMA,
    LINKS_SCHEMA,
    SETS_SCHEMA,
    build_groups,
    link_groups,
    open_groups,
)

# Up to this many groups, comparing all pairs is cheaper than working out which to prune.
_FEW_PARTS = 8


@dataclass(frozen=True)
class GroupMatrix:
    """Families of similar sets, each partitioned into groups. All three tables are materialized.

    Attributes:
        groups: The ``members`` of each ``part`` of a ``family``.
        families: Each ``family`` with its number of ``parts``.
        neighbours: Candidate (``family``, ``neighbour``) pairs, listed in one direction only.
        percent: Minimum Jaccard similarity for two sets to be linked, as a percentage.
        group_size: Approximate number of sets per group.
    """

    groups: DataFrame
    families: DataFrame
    neighbours: DataFrame
    percent: int
    group_size: int

    def every_link(self) -> DataFrame:
        """Return :data:`LINKS_SCHEMA` rows counting each link once. Quadratic in family size."""
        return self._compare(_all_group_pairs(self._sized_neighbours()))

    def spanning_links(self) -> DataFrame:
        """Return :data:`LINKS_SCHEMA` rows with the same components as :meth:`every_link`.

        Link counts are not preserved. The groups of a large family are first compared along a
        spanning tree, which connects most near-duplicates in linear time. Further links within a
        component are redundant, so the family is then regrouped by component, and only the sets
        that are still disconnected are compared exhaustively.
        """
        family_pairs = self._sized_neighbours()
        is_large = least("parts", "other_parts") > _FEW_PARTS
        large_pairs = materialize(family_pairs.filter(is_large))
        if large_pairs.isEmpty():
            return self.every_link()
        links = self._compare(
            _all_group_pairs(family_pairs.filter(~is_large)).union(
                _tree_pairs(large_pairs)
            )
        )
        roots = connected_components(links.select("fingerprint", "root")).toDF(
            "fingerprint", "root"
        )
        return links.union(self._still_apart(large_pairs, roots).every_link())

    def _sized_neighbours(self) -> DataFrame:
        neighbour_sizes = self.families.toDF("neighbour", "other_parts")
        return self.neighbours.join(self.families, "family").join(
            neighbour_sizes, "neighbour"
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        left_keys = ["family", "part"]
        right_keys = ["neighbour", "other_part"]
        return materialize_as_parquet(
            pairs.join(self.groups.toDF(*left_keys, "left").hint("merge"), left_keys)
            .join(self.groups.toDF(*right_keys, "right").hint("merge"), right_keys)
            .select("left", "right")
            .transform(
                map_batches, partial(link_groups, percent=self.percent), LINKS_SCHEMA
            )
        )

    def _still_apart(self, large_pairs: DataFrame, roots: DataFrame) -> GroupMatrix:
        """Build the matrix for ``large_pairs``, pruning comparisons made redundant by ``roots``.

        Each original family is split into blocks, which become the new families: one for each
        component that needs more than one group, and one for all remaining sets.
        """
        groups = skew_aware_join(
            self.groups,
            materialize(distinct_families(large_pairs)),
            ["family"],
            spread="part",
        )
        members = materialize(self._with_blocks(groups, roots))
        num_groups = required_group_count(self.group_size).alias("parts")
        blocks = materialize(members.groupBy("family", "core", "block").agg(num_groups))
        neighbours = materialize(_unconnected_blocks(large_pairs, blocks))
        families = blocks.select(col("block").alias("family"), "parts")
        families = materialize(families.join(distinct_families(neighbours), "family"))
        block_members = members.select(col("block").alias("family"), "fingerprint")
        assignments = skew_aware_join(
            block_members, families, ["family"], spread="fingerprint"
        )
        sets = map_batches(groups.select("members"), open_groups, SETS_SCHEMA)
        part = pmod(xxhash64("fingerprint"), "parts")
        regrouped = materialize_groups(
            sets.join(assignments.withColumn("part", part), "fingerprint")
        )
        return replace(self, groups=regrouped, families=families, neighbours=neighbours)

    def _with_blocks(self, groups: DataFrame, roots: DataFrame) -> DataFrame:
        """Return one row per set with its ``block``; ``core`` is a single-component block's root."""
        exploded_sets = inline(arrays_zip("members.fingerprints", "members.sizes"))
        sets_with_roots = materialize(
            groups.select("family", exploded_sets.alias("fingerprint", "size"))
            .join(roots, "fingerprint", "left")
            .withColumn("root", coalesce("root", "fingerprint"))
        )
        sizes = sets_with_roots.groupBy("family", "root").agg(
            required_group_count(self.group_size).alias("parts")
        )
        cores = (
            sizes.filter(col("parts") > 1).drop("parts").withColumn("core", col("root"))
        )
        joined = skew_aware_join(
            sets_with_roots,
            materialize(cores),
            ["family", "root"],
            "fingerprint",
            how="left",
        )
        return joined.withColumn("block", xxhash64("family", "core"))


def required_group_count(group_size: int) -> Column:
    """Aggregate the ``size`` column into a required group count, weighting large sets more."""
    weight = F.sum(greatest("size", lit(group_size)))
    return least(ceil(weight / group_size**2), F.count("*"))


def distinct_families(neighbours: DataFrame) -> DataFrame:
    """Return each distinct ``family`` that appears on either side of a pair."""
    return neighbours.select(
        explode(array("family", "neighbour")).alias("family")
    ).distinct()


def materialize_groups(sets: DataFrame) -> DataFrame:
    """Materialize :data:`SETS_SCHEMA` rows as :data:`GROUPS_SCHEMA`, by ``family`` and ``part``."""
    collected_sets = collect_list(struct(*SETS_SCHEMA.names)).alias("sets")
    grouped = sets.groupBy("family", "part").agg(collected_sets)
    return materialize(map_batches(grouped, build_groups, GROUPS_SCHEMA))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _all_group_pairs(family_pairs: DataFrame) -> DataFrame:
    """Return each group pair of neighbouring families once, partitioned by group, not family."""
    left_groups = family_pairs.withColumn("part", _explode_range(col("parts")))
    return (
        repartition_by_keys(left_groups, "family", "part")
        .withColumn("other_part", _explode_range(col("other_parts")))
        .filter(
            (col("family") != col("neighbour")) | (col("part") <= col("other_part"))
        )
        .select("family", "part", "neighbour", "other_part")
    )


def _tree_pairs(family_pairs: DataFrame) -> DataFrame:
    """Return one pair per group: a binary tree within a family, or a matching between families."""
    step = col("step")
    is_same_family = col("family") == col("neighbour")
    return family_pairs.withColumn(
        "step", _explode_range(greatest("parts", "other_parts"))
    ).select(
        "family",
        when(is_same_family, shiftright(step, 1))
        .otherwise(step % col("parts"))
        .alias("part"),
        "neighbour",
        (step % col("other_parts")).alias("other_part"),
    )


def _unconnected_blocks(neighbours: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block pairs of neighbouring families not yet known to share a component.

    The larger block comes second, since comparisons are distributed over that side's groups.
    """
    pairs = neighbours.select("family", "neighbour")
    symmetric_pairs = pairs.union(pairs.select("neighbour", "family")).distinct()
    neighbour_blocks = blocks.toDF(
        "neighbour", "other_core", "other_block", "other_parts"
    )
    return (
        symmetric_pairs.join(blocks, "family")
        .join(neighbour_blocks, "neighbour")
        .filter(array("parts", "block") <= array("other_parts", "other_block"))
        .filter(coalesce(col("core") != col("other_core"), lit(True)))
        .select(col("block").alias("family"), col("other_block").alias("neighbour"))
    )
