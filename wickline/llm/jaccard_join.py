"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups, each stored as the union of its members' shingles.
A query's overlap with the union is an upper bound on its overlap with any member, so members are
compared only when that bound is high enough. Candidate groups are found through an inverted index
on the rare tokens from :mod:`wickline.llm.signatures`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    pmod,
    xxhash64,
)

from wickline.cluster import materialize
from wickline.llm.bloom import BloomFilter
from wickline.llm.columns import select_id_and_text
from wickline.llm.components import connected_components
from wickline.llm.group_matrix import (
    GroupMatrix,
    distinct_families,
    materialize_groups,
    required_group_count,
)
from wickline.llm.joins import skew_aware_join, split_by_ids
from wickline.llm.shingles import profile_shingle_sets
from wickline.llm.signatures import compute_signatures


def near_duplicate_classes(
    docs: DataFrame, width: int = 5, percent: int = 80, group_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and ``n_links`` counts directly linked rows. Both are exact, barring collisions of
    64-bit shingle hashes. Identical sets are compared once. Each family of near-duplicates is split
    into groups of about ``group_size`` sets (fewer for large sets), which are compared by matrix
    multiplication. This is quadratic in family size, but never materializes document pairs.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``width`` words is
    a single shingle. Text that is null or has no words has no shingles or links. Identical rows are
    duplicates of each other and are all returned. A null ``doc_id`` is linked like any other, but
    is never the ``component_id`` of a component with a non-null id. Other columns are ignored.
    Empty input gives empty output.
    """
    return _classify(docs, width, percent, group_size, GroupMatrix.every_link)


def find_linked_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, group_size: int = 512
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document that has a near-duplicate.

    The components match :func:`near_duplicate_classes`, including in edge cases. Links are not
    counted, so already connected sets are skipped and a large cluster of very similar documents
    takes roughly linear time.
    """
    components = _classify(docs, width, percent, group_size, GroupMatrix.spanning_links)
    return components.filter(col("n_links") > 0).select("doc_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`near_duplicate_classes`.

    Rows that share a ``doc_id`` are kept or dropped together, then deduplicated by text.
    """
    linked = materialize(find_linked_documents(docs, width, percent))
    duplicates, unique = split_by_ids(docs, linked)
    keep_ids = linked.select(col("component_id").alias("head")).distinct()
    representatives = duplicates.join(
        keep_ids, duplicates["doc_id"].eqNullSafe(keep_ids["head"]), "left_semi"
    )
    return unique.union(representatives.dropDuplicates(["doc_id", "text"]))


def _classify(
    docs: DataFrame,
    width: int,
    percent: int,
    group_size: int,
    find_links: Callable[[GroupMatrix], DataFrame],
) -> DataFrame:
    if width < 1 or group_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and group_size must be positive, and percent from 1 to 100."
        )
    texts = select_id_and_text(docs)
    profiles = materialize(profile_shingle_sets(texts, width).drop("tokens"))
    sets = materialize(
        profiles.filter(col("size") > 0)
        .groupBy("fingerprint", "key", "size")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )
    members = materialize(_with_family(compute_signatures(texts, sets, width, percent)))
    families, neighbours = _find_candidate_families(members, group_size)
    groups = _build_groups(texts, members, families, width)
    links = find_links(GroupMatrix(groups, families, neighbours, percent, group_size))
    components = _assign_components(sets, links)
    return skew_aware_join(
        profiles, components, ["fingerprint"], spread="doc_id", how="left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _with_family(signatures: DataFrame) -> DataFrame:
    """Add a ``family`` column holding the most frequent token in each set's signature.

    Sets that share a frequent token therefore map to few families, however many sets there are.
    """
    max_frequency = element_at("signature", -1)["frequency"]
    family = F.filter("signature", lambda entry: entry["frequency"] == max_frequency)[
        0
    ]["token"]
    return signatures.withColumn("family", family).withColumn(
        "signature", col("signature.token")
    )


def _find_candidate_families(
    members: DataFrame, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate families with their ``parts`` counts, and the family pairs to compare."""
    family_tokens = members.select(
        "family", explode("signature").alias("token")
    ).distinct()
    overlapping_pairs = (
        family_tokens.join(
            family_tokens.withColumnRenamed("family", "neighbour"), "token"
        )
        .filter(col("family") < col("neighbour"))
        .select("family", "neighbour")
    )
    num_groups = required_group_count(group_size).alias("parts")
    family_sizes = members.groupBy("family").agg(num_groups, count("*").alias("n_sets"))
    self_pairs = family_sizes.filter(col("n_sets") > 1).select("family", "family")
    neighbours = materialize(overlapping_pairs.union(self_pairs).distinct())
    families = family_sizes.join(distinct_families(neighbours), "family").select(
        "family", "parts"
    )
    return materialize(families), neighbours


def _build_groups(
    texts: DataFrame, members: DataFrame, families: DataFrame, width: int
) -> DataFrame:
    """Materialize one row per ``family`` and ``part``, with the union of its full shingle sets."""
    assignments = skew_aware_join(
        members.drop("signature"), families, ["family"], spread="key"
    ).select(
        "family",
        pmod("key", "parts").alias("part"),
        "fingerprint",
        "copies",
        xxhash64("first_id").alias("source"),
    )
    id_hash = xxhash64("doc_id")
    candidates = BloomFilter.of(assignments, col("source")).admitted(texts, id_hash)
    return materialize_groups(
        profile_shingle_sets(candidates, width, with_tokens=True)
        .select("fingerprint", id_hash.alias("source"), "tokens")
        .dropDuplicates(["fingerprint", "source"])
        .join(assignments, ["fingerprint", "source"])
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each set that has a duplicate or a link."""
    roots = connected_components(links.select("fingerprint", "root")).toDF(
        "fingerprint", "root"
    )
    link_counts = links.groupBy("fingerprint").agg(F.sum("links").alias("partners"))
    linked = materialize(
        sets.join(link_counts, "fingerprint", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
        .filter(col("n_links") > 0)
        .join(roots, "fingerprint", "left")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labelled = skew_aware_join(linked, component_ids, ["root"], spread="fingerprint")
    return materialize(labelled.select("fingerprint", "component_id", "n_links"))
