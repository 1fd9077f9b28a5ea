"""Connected components of an undirected graph, by hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize, materialize_and_measure


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component. Roots are omitted.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent and all other
    edges to the parents of their endpoints. The edge count never grows and path lengths halve, so the graph converges
    to stars in a few iterations. High-degree nodes are handled by map-side aggregation and skew joins.
    """
    edges = materialize(_orient_edges(edge_list))
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        with_parents = skew_join(
            skew_join(edges, parents, "node"),
            parents.toDF("root", "above"),
            "root",
            "left",
        )
        is_parent_edge = F.col("root") == F.col("parent")
        updated_edges = with_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("above", "root").alias("other"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("has_moved"),
        )
        updated_edges, any_changed = materialize_and_measure(
            updated_edges, F.bool_or("has_moved")
        )
        if not any_changed:
            return parents.toDF("node", "root")
        edges = _orient_edges(updated_edges.drop("has_moved"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.filter("node != root").distinct()
