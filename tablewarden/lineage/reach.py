"""Upstream and downstream lineage of tables and columns, at any depth. All functions support cyclic graphs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import is_successful, table_requests
from tablewarden.lineage.edges import column_graph, table_graph
from tablewarden.names import SERVICE_ACCOUNT
from tablewarden.operators.graph import paths
from tablewarden.plans.column_flow import HASH
from tablewarden.scratch import materialize
from tablewarden.sources.literals import create_literal_df


def table_closure(lineage_log: DataFrame) -> DataFrame:
    """Return the transitive closure of the table graph: every upstream/downstream pair and its depth."""
    return paths.transitive_closure(table_graph(lineage_log)).toDF(
        "upstream_table", "downstream_table", "depth"
    )


def analyze_table_impact(
    lineage_log: DataFrame, audit_events: DataFrame, table: str
) -> DataFrame:
    """Return the tables upstream and downstream of `table`, each with its user count."""
    roots = create_literal_df(
        lineage_log.sparkSession,
        [(True, table), (False, table)],
        "forward boolean, name string",
    )
    start_nodes = roots.select(
        paths.directed_node(F.col("forward"), "name").alias("node")
    )
    related_tables = (
        paths.reachable(
            paths.union_with_reversed_graph(table_graph(lineage_log)), start_nodes
        )
        .filter(F.col("depth") > 0)
        .select(
            F.when(F.col("node.forward"), "downstream")
            .otherwise("upstream")
            .alias("direction"),
            F.col("node.name").alias("table_name"),
            "depth",
        )
    )
    return _with_user_count(related_tables, audit_events)


def find_unread_tables(lineage_log: DataFrame, audit_events: DataFrame) -> DataFrame:
    """Find tables that jobs write but no user has read, either directly or through a downstream table.

    Reads by service accounts are ignored because they come from the jobs themselves. Reads by unknown callers count.
    """
    is_service_account = F.col("user_identity.subject_kind").eqNullSafe(SERVICE_ACCOUNT)
    reads = table_requests(audit_events).filter(
        is_successful() & (F.col("operation") == "READ") & ~is_service_account
    )
    used_tables = paths.reachable(
        paths.reverse_edges(table_graph(lineage_log)),
        reads.selectExpr("table_name AS node"),
    )
    return (
        lineage_log.dropna(subset="target_table")
        .groupBy(F.col("target_table").alias("table_name"))
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.max("run_at").alias("written_at"),
        )
        .join(used_tables.selectExpr("node AS table_name"), "table_name", "anti")
    )


def trace_column_origins(lineage_log: DataFrame) -> DataFrame:
    """Trace each derived column back to its origins, the upstream columns that have no sources of their own."""
    edges = materialize(column_graph(lineage_log).filter(F.col("src") != F.col("dst")))
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("is_target", "origin")
    )
    origins = (
        endpoints.groupBy("origin")
        .agg(F.max("is_target").alias("is_target"))
        .filter(F.col("is_target") == 0)
    )
    distances = paths.shortest_path_lengths(edges, origins)
    return distances.filter(F.col("depth") > 0).select(
        "node.*",
        F.col("origin.table_name").alias("origin_table"),
        F.col("origin.column_name").alias("origin_column"),
        "depth",
    )


def find_pii_columns(securables: DataFrame, lineage_log: DataFrame) -> DataFrame:
    """Find columns tagged as PII and all downstream columns that receive their data unhashed."""
    tags = securables.select(
        F.col("securable").alias("table_name"),
        F.explode("pii_columns").alias("column_name"),
    )
    origins = tags.dropna().select(
        F.struct("table_name", "column_name").alias("origin")
    )
    return (
        paths.shortest_path_lengths(_unmasked_column_graph(lineage_log), origins)
        .groupBy("node.table_name", "node.column_name")
        .agg(F.min("depth").alias("depth"), F.count("*").alias("tagged_sources"))
    )


def find_untagged_pii(
    securables: DataFrame, lineage_log: DataFrame, audit_events: DataFrame
) -> DataFrame:
    """Find tables with untagged columns that receive PII, along with each table's user count."""
    tables = (
        find_pii_columns(securables, lineage_log)
        .filter(F.col("depth") > 0)
        .groupBy("table_name")
        .agg(F.count("*").alias("untagged_columns"), F.min("depth").alias("depth"))
    )
    return _with_user_count(tables, audit_events)


def find_unmasked_copies(
    lineage_log: DataFrame, table: str, columns: Iterable[str]
) -> DataFrame:
    """Return `table_name` and `column_name` for `columns` and every column derived from them without hashing."""
    column_refs = [(table, column) for column in columns]
    sources = create_literal_df(
        lineage_log.sparkSession, column_refs, "table_name string, column_name string"
    )
    return paths.reachable(
        _unmasked_column_graph(lineage_log), sources.select(F.struct("*").alias("node"))
    ).select("node.*")


def _unmasked_column_graph(lineage_log: DataFrame) -> DataFrame:
    return column_graph(lineage_log.filter(~F.col("transform_kind").eqNullSafe(HASH)))


def _with_user_count(tables: DataFrame, audit_events: DataFrame) -> DataFrame:
    """Add the number of distinct `users` who have successfully requested each `table_name`."""
    requests = table_requests(audit_events).filter(is_successful())
    user_counts = requests.groupBy("table_name").agg(
        F.count_distinct("email").alias("users")
    )
    return (
        tables.join(user_counts, "table_name", "left")
        .select(*tables.columns, "users")
        .fillna(0)
    )
