"""Strongly connected components, computed without building the transitive closure.

Nodes in the same component have the same ancestors and descendants. Each node is assigned a pseudo-random rank
and labelled with its lowest-ranked ancestor and lowest-ranked descendant, including itself. If both labels are
the same node (the pivot), it belongs to that pivot's component. Edges between nodes with different labels cannot
be part of a cycle and are dropped. The remaining graph decomposes quickly as this repeats with new ranks.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.graph.paths import union_with_reversed_graph
from tablewarden.operators.graph.propagation import propagate
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize_and_measure, materialize_unless_scan

# The first trim removes most of a lineage graph. Later trims only prune around the remaining components.
_FIRST_TRIM_LAYERS = 5
_LATER_TRIM_LAYERS = 2


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (its smallest node) and `size` for components with at least two nodes."""
    remaining_edges = edges.filter(F.col("src") != F.col("dst"))
    assignments = [remaining_edges.limit(0).toDF("node", "pivot")]
    is_assigned = F.col("ancestor") == F.col("descendant")
    for seed in count():
        trimmed = _trim_sources_and_sinks(
            materialize_unless_scan(remaining_edges),
            _LATER_TRIM_LAYERS if seed else _FIRST_TRIM_LAYERS,
        )
        remaining_edges, edge_count = materialize_and_measure(trimmed, F.count("*"))
        if not edge_count:
            break
        labels, unassigned_count = materialize_and_measure(
            _propagate_min_ranks(remaining_edges, seed), F.count_if(~is_assigned)
        )
        assignments.append(labels.filter(is_assigned).select("node", "ancestor"))
        if not unassigned_count:
            break
        remaining_edges = _induced_subgraph(
            remaining_edges, labels.filter(~is_assigned)
        )
    pivots = reduce(DataFrame.union, assignments)
    components = pivots.groupBy("pivot").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(pivots, components.filter(F.col("size") > 1), "pivot").drop(
        "pivot"
    )


def _trim_sources_and_sinks(edges: DataFrame, num_layers: int) -> DataFrame:
    """Remove `num_layers` layers of source and sink nodes, which cannot be part of a cycle."""
    adjacency = edges.select(
        F.stack(F.lit(2), "src", "dst", F.lit(True), "dst", "src", F.lit(False))
    )
    adjacency = adjacency.toDF("node", "neighbour", "enters_neighbour")

    def find_internal_nodes(active_adjacency: DataFrame) -> DataFrame:
        has_in_and_out_edges = F.bool_or("enters_neighbour") & ~F.bool_and(
            "enters_neighbour"
        )
        node_flags = active_adjacency.groupBy(F.col("neighbour").alias("node")).agg(
            has_in_and_out_edges.alias("is_two_sided")
        )
        return node_flags.filter("is_two_sided").select("node")

    internal_nodes = find_internal_nodes(adjacency)
    for _ in range(num_layers - 1):
        internal_nodes = find_internal_nodes(
            skew_join(internal_nodes, adjacency, "node")
        )
    return _induced_subgraph(edges, internal_nodes)


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges whose endpoints both appear in `nodes` and match on all of its columns other than `node`."""
    label_cols = nodes.columns[1:]
    outgoing_edges = skew_join(edges, nodes.toDF("src", *label_cols), "src")
    return skew_join(
        outgoing_edges, nodes.toDF("dst", *label_cols), ["dst", *label_cols], "semi"
    ).select("src", "dst")


def _propagate_min_ranks(edges: DataFrame, seed: int) -> DataFrame:
    """Return `node`, `ancestor` and `descendant` by propagating the minimum rank in both directions at once."""
    bidirectional_edges = union_with_reversed_graph(edges)
    nodes = bidirectional_edges.select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    initial_label = F.struct(
        F.xxhash64(F.lit(seed), "node.name").alias("rank"), "node.name"
    )
    labels = propagate(
        nodes.withColumns({"label": initial_label, "depth": F.lit(0)}),
        0,
        bidirectional_edges,
    )
    return labels.groupBy(F.col("node.name").alias("node")).agg(
        F.max(F.when(F.col("node.forward"), F.col("label.name"))).alias("ancestor"),
        F.max(F.when(~F.col("node.forward"), F.col("label.name"))).alias("descendant"),
    )
