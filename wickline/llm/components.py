"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from wickline.cluster import materialize, materialize_as_parquet
from wickline.llm.joins import skew_aware_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. In each iteration a node keeps only its smallest parent, links its
    other parents to that one, and points to its grandparent (pointer jumping), until every component
    is a star.
    """
    src, dst = map(col, edge_list.columns)
    directed_cols = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    edges = materialize_as_parquet(
        edge_list.filter(src != dst).select(*directed_cols).distinct()
    )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )
        parent_edges = (
            skew_aware_join(edges, min_parents, ["node"], spread="parent")
            .filter(col("parent") != col("root"))
            .select("parent", "root", lit(True))
        )
        grandparents = skew_aware_join(
            min_parents,
            min_parents.toDF("root", "above"),
            ["root"],
            spread="node",
            how="left",
        )
        shortcut_edges = grandparents.select(
            "node", coalesce("above", "root"), col("above").isNotNull()
        )
        next_edges = parent_edges.union(shortcut_edges).toDF("node", "parent", "moved")
        edges = materialize_as_parquet(
            next_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return min_parents
