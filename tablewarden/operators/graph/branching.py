"""Branching factor, used to decide whether two-hop steps, which halve the iteration count, are worth the cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def average_branching_factor(edges: DataFrame) -> float:
    """Return the average number of successor edges per edge, computed from node degrees to avoid a self-join."""
    endpoints = edges.selectExpr(
        "stack(2, src, 1D, 0D, dst, 0D, 1D) AS (node, outs, ins)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("outs").alias("outs"), F.sum("ins").alias("ins")
    )
    return degrees.selectExpr("sum(ins * outs) / sum(outs)").first()[0] or 0.0
