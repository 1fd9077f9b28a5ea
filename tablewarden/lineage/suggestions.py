"""Infer dependencies from the audit log, where one table was read shortly before another was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import is_successful, table_requests
from tablewarden.functions.times import MINUTE_MS, floor_div
from tablewarden.lineage.edges import TABLE_EDGE, table_graph
from tablewarden.operators.joins import fan_out_join
from tablewarden.scratch import materialize, make_broadcastable

_BUCKET_KEY = ["session_id", "slot"]


def infer_edges_from_sessions(
    audit_events: DataFrame, lineage_log: DataFrame, within_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find table pairs where one was read and the other written up to `within_ms` later in the same session.

    Events are grouped into time buckets (`slot`) of `within_ms`. A write matches a table if and only if it occurs at
    or after that table's first read in the same bucket, or within `within_ms` of its last read in the previous one.
    Reads can therefore be aggregated per session, bucket and table, so a write joins each candidate table only once.
    """
    activity = materialize(_bucket_activity(audit_events, within_ms))
    is_write = F.col("write_id").isNotNull()
    reads = activity.filter(~is_write).select(
        *_BUCKET_KEY, F.col("table_name").alias("source_table"), "first_ms", "until_ms"
    )
    writes = activity.filter(is_write).select(
        *_BUCKET_KEY,
        F.col("table_name").alias("target_table"),
        F.col("first_ms").alias("write_ms"),
    )
    follows_read = (F.col("write_ms") >= F.col("first_ms")) | (
        F.col("write_ms") <= F.col("until_ms")
    )
    inferred_edges = (
        fan_out_join(reads, make_broadcastable(writes), _BUCKET_KEY)
        .filter(follows_read & (F.col("source_table") != F.col("target_table")))
        .groupBy(TABLE_EDGE)
        .agg(
            F.count("*").alias("writes"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    recorded_edges = (
        table_graph(lineage_log)
        .toDF(*TABLE_EDGE)
        .withColumn("is_recorded", F.lit(True))
    )
    return inferred_edges.join(recorded_edges, TABLE_EDGE, "left").fillna(False)


def _bucket_activity(audit_events: DataFrame, within_ms: int) -> DataFrame:
    """Return one row per write, with its `write_id`, and one per session, bucket and table covered by a read window.

    `first_ms` is the time of the bucket's first request. `until_ms` is when the previous bucket's reads expire.
    """
    event_ms = F.col("event_ms")
    event_bucket = floor_div(F.col("event_ms"), within_ms)
    is_read = F.col("operation") == "READ"
    return (
        table_requests(audit_events)
        .filter(is_successful() & F.col("operation").isin("READ", "READ_WRITE"))
        .dropna(subset=["table_name", "session_id"])
        .withColumn(
            "slot",
            F.explode(F.sequence(event_bucket, event_bucket + is_read.cast("int"))),
        )
        .groupBy(
            *_BUCKET_KEY,
            "table_name",
            F.when(~is_read, F.col("event_id")).alias("write_id"),
        )
        .agg(
            F.min(F.when(F.col("slot") == event_bucket, event_ms)).alias("first_ms"),
            F.max(F.when(F.col("slot") > event_bucket, event_ms + within_ms)).alias(
                "until_ms"
            ),
        )
    )
