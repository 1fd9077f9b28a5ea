"""Direct table- and column-level dependencies derived from the lineage log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import epoch_micros
from tablewarden.operators.joins import skew_join

TABLE_EDGE = ["source_table", "target_table"]
COLUMN_EDGE = ["source_table", "source_column", "target_table", "target_column"]


def table_graph(lineage_log: DataFrame) -> DataFrame:
    """Return the distinct table-level edges as `src` and `dst`."""
    return lineage_log.select(TABLE_EDGE).dropna().distinct().toDF("src", "dst")


def column_graph(lineage_log: DataFrame) -> DataFrame:
    """Return the distinct column-level edges. `src` and `dst` are structs of `table_name` and `column_name`."""
    endpoints = (
        F.struct(
            F.col(f"{side}_table").alias("table_name"),
            F.col(f"{side}_column").alias("column_name"),
        )
        for side in ("source", "target")
    )
    return (
        lineage_log.select(COLUMN_EDGE)
        .dropna()
        .distinct()
        .select(*endpoints)
        .toDF("src", "dst")
    )


def table_edges(lineage_log: DataFrame) -> DataFrame:
    """Return each table-level edge with its run count and its first and last run times."""
    return (
        lineage_log.dropna(subset=TABLE_EDGE)
        .groupBy(TABLE_EDGE)
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
    )


def column_edges(lineage_log: DataFrame) -> DataFrame:
    """Return each column-level edge with its run count and whether it appears in the target table's latest run."""
    latest_runs = lineage_log.groupBy("target_table").agg(
        F.max(F.struct("run_at", "run_id"))["run_id"].alias("latest_run")
    )
    edge_runs = lineage_log.select(*COLUMN_EDGE, "run_id").dropna().distinct()
    return (
        skew_join(edge_runs, latest_runs, "target_table")
        .groupBy(COLUMN_EDGE)
        .agg(
            F.count("*").alias("runs"),
            F.bool_or(F.col("run_id") == F.col("latest_run")).alias("is_current"),
        )
    )


def find_stale_tables(lineage_log: DataFrame) -> DataFrame:
    """Return tables with a direct source written after their own last write, along with the newest such source."""
    last_writes = lineage_log.groupBy("target_table").agg(F.max("run_at"))
    edges = skew_join(
        table_graph(lineage_log), last_writes.toDF("src", "source_written_at"), "src"
    )
    edges = skew_join(edges, last_writes.toDF("dst", "written_at"), "dst")
    return (
        edges.filter(F.col("source_written_at") > F.col("written_at"))
        .groupBy(F.col("dst").alias("table_name"), "written_at")
        .agg(
            F.count("*").alias("newer_sources"),
            F.min_by(
                "src", F.struct(-epoch_micros(F.col("source_written_at")), "src")
            ).alias("newest_source"),
            F.max("source_written_at").alias("source_written_at"),
        )
    )
