"""Reachability and path lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.graph.propagation import propagate
from tablewarden.scratch import materialize_unless_scan


def shortest_path_lengths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest-path `depth` from each `origin` to every reachable `node`, including the origin itself."""
    return propagate(
        origins.select("origin", F.col("origin").alias("node"), _depth(0)), 0, edges
    )


def reachable(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` in or reachable from `start_nodes`, with its `depth` from the nearest start node."""
    return propagate(start_nodes.select("node", _depth(0)).distinct(), 0, edges)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return `src`, `dst` and the shortest-path `depth` for each pair of distinct nodes connected by a path."""
    edges = materialize_unless_scan(edges.filter(F.col("src") != F.col("dst")))
    pairs = propagate(
        edges.select("src", F.col("dst").alias("node"), _depth(1)), 1, edges
    )
    return pairs.filter(F.col("src") != F.col("node")).select(
        "src", F.col("node").alias("dst"), "depth"
    )


def longest_path_lengths(acyclic_edges: DataFrame) -> DataFrame:
    """Return each `node` that has an incoming edge, with the `length` of the longest path ending at it."""
    edges = materialize_unless_scan(acyclic_edges)
    dst_nodes = edges.select(F.col("dst").alias("node"), _depth(1)).distinct()
    return propagate(dst_nodes, 1, edges, best=F.max).withColumnRenamed(
        "depth", "length"
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def union_with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with its reverse to traverse both directions at once. Nodes become `directed_node` structs."""
    forward_edge = F.struct(
        directed_node(F.lit(True), "src").alias("src"),
        directed_node(F.lit(True), "dst").alias("dst"),
    )
    backward_edge = F.struct(
        directed_node(F.lit(False), "dst").alias("src"),
        directed_node(F.lit(False), "src").alias("dst"),
    )
    return edges.select(F.inline(F.array(forward_edge, backward_edge)))


def directed_node(is_forward: Column, node_col: str) -> Column:
    return F.struct(is_forward.alias("forward"), F.col(node_col).alias("name"))


def _depth(depth: int) -> Column:
    return F.lit(depth).alias("depth")
