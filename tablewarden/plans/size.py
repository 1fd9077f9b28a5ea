"""Plan-based size checks that don't trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewarden.plans.tree import analyzed_plan, items

_ROW_WISE_OPERATORS = {"Project", "Filter", "Generate", "SubqueryAlias", "View"}
_MIN_PARTITION_BYTES = 2**20


def input_bytes(query: DataFrame) -> int:
    """Return the total on-disk size of the sources that `query` reads."""
    return sum(
        int(leaf.computeStats().sizeInBytes())
        for leaf in items(analyzed_plan(query).collectLeaves())
    )


def fits_broadcast(query: DataFrame) -> bool:
    """Return whether Spark's size estimate for `query`, based on its input files, is within the broadcast threshold."""
    threshold = (
        query.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(query._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def fits_single_partition(*queries: DataFrame) -> bool:
    """Return whether AQE would coalesce all `queries` into one partition, so a shuffle would only add a job."""
    return (
        all(map(fits_broadcast, queries))
        and sum(map(input_bytes, queries)) <= _MIN_PARTITION_BYTES
    )


def is_scan(query: DataFrame) -> bool:
    """Return whether `query` is a scan with only row-wise transformations, so recomputing it needs no shuffle."""
    node = analyzed_plan(query)
    while node.nodeName() in _ROW_WISE_OPERATORS:
        node = node.child()
    return node.children().isEmpty()
