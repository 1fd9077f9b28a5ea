"""Structural analysis of the table graph: cycle detection, rebuild order and table importance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.lineage.edges import TABLE_EDGE, table_graph
from tablewarden.operators.graph.components import strongly_connected_components
from tablewarden.operators.graph.paths import longest_path_lengths, reverse_edges
from tablewarden.operators.graph.ranking import page_rank
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize


def find_cycles(lineage_log: DataFrame) -> DataFrame:
    """Find tables that depend on themselves, directly or transitively. A cycle's ID is its smallest table name."""
    edges = materialize(table_graph(lineage_log))
    self_loops = edges.filter(F.col("src") == F.col("dst")).withColumnRenamed(
        "src", "node"
    )
    return (
        strongly_connected_components(edges)
        .join(self_loops, "node", "full")
        .select(
            F.col("node").alias("table_name"),
            F.coalesce("component", "node").alias("circle_id"),
            F.coalesce("size", F.lit(1)).alias("circle_size"),
            F.col("dst").isNotNull().alias("feeds_itself"),
        )
    )


def compute_rebuild_levels(lineage_log: DataFrame) -> DataFrame:
    """Assign each table the earliest level (`wave`) after all its dependencies. Tables in a cycle share a level."""
    edges = materialize(lineage_log.select(TABLE_EDGE).distinct().toDF("src", "dst"))
    components = materialize(
        strongly_connected_components(edges.dropna()).select("node", "component")
    )

    def map_to_component(df: DataFrame, column: str) -> DataFrame:
        joined = skew_join(df, components.toDF(column, "circle"), column, "left")
        return joined.withColumn(column, F.coalesce("circle", column)).select(
            df.columns
        )

    dag_edges = (
        map_to_component(map_to_component(edges, "src"), "dst")
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    tables = (
        edges.select(F.explode(F.array("src", "dst")).alias("table_name"))
        .dropna()
        .distinct()
    )
    table_components = map_to_component(
        tables.withColumn("node", F.col("table_name")), "node"
    )
    levels = skew_join(
        table_components, longest_path_lengths(dag_edges), "node", "left"
    )
    return levels.select("table_name", F.coalesce("length", F.lit(0)).alias("wave"))


def importance(lineage_log: DataFrame) -> DataFrame:
    """Score tables by PageRank on the reversed graph, so a table ranks higher the more depends on it."""
    edges = materialize(table_graph(lineage_log).filter(F.col("src") != F.col("dst")))
    scores = page_rank(reverse_edges(edges))
    out_degrees = edges.groupBy(F.col("src").alias("node")).count()
    return scores.join(out_degrees, "node", "left").select(
        F.col("node").alias("table_name"),
        F.coalesce("count", F.lit(0)).alias("direct_targets"),
        "score",
    )
