"""Sessionization of user activity that stays exact when late events extend or merge earlier sessions.

Spark's `session_window` sorts all of a user's events in one task, and without a watermark it has to emit all
sessions with every batch. Here events are pre-aggregated by user and time slot. A slot is one session gap long,
so its events always share a session. Even the busiest user contributes only a few dozen rows per day to the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.audit.events import flatten, was_denied
from tablewarden.functions.times import MINUTE_MS, floor_div
from tablewarden.operators.mutations import (
    update_incremental_aggregates,
    read_incremental_aggregates,
)
from tablewarden.scratch import materialize
from tablewarden.sources.stored_table import Batch
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming.deduplication import (
    WEEK_COLUMN,
    deduplicate_events,
    to_week_partition,
)
from tablewarden.streaming.runner import run_batches

_SESSIONS_SCHEMA = f"email string, start_ms bigint, end_ms bigint, events bigint, denied bigint, {WEEK_COLUMN} date"


def maintain_sessions(
    warehouse: Warehouse, audit_events: DataFrame, gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Merge an event stream into the stored sessions, and return them. Inactivity over `gap_ms` ends a session."""
    sessions = warehouse.table("user_sessions", partition_by=WEEK_COLUMN).create(
        _SESSIONS_SCHEMA
    )
    processed_events = warehouse.table(
        "user_session_events", partition_by=WEEK_COLUMN
    ).create(f"event_id bigint, {WEEK_COLUMN} date")

    def merge_sessions(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, gap_ms).select(
            "*", to_week_partition(F.col("end_ms"))
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_events = materialize(deduplicate_events(batch_df, processed_events))
        update_incremental_aggregates(
            sessions,
            _build_activity_spans(new_events, gap_ms).select(
                "*", to_week_partition(F.col("end_ms"))
            ),
            merge_sessions,
            batch,
        )
        processed_events.append(
            new_events.select("event_id", WEEK_COLUMN), batch, rebalance=False
        )

    events = (
        flatten(audit_events)
        .dropna(subset="email")
        .withColumn("is_denied", was_denied())
    )
    events = events.select(
        "event_id",
        "email",
        "event_ms",
        "is_denied",
        to_week_partition(F.col("event_ms")),
    )
    run_batches(events, warehouse.checkpoint(sessions.name), process_batch)
    return read_incremental_aggregates(sessions, merge_sessions).drop(WEEK_COLUMN)


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each user's activity spans that overlap or are at most `gap_ms` apart."""
    user_window = Window.partitionBy("email").orderBy("start_ms", "end_ms")
    previous_max_end_ms = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", F.col("start_ms") - previous_max_end_ms > gap_ms
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("email", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("events").alias("events"),
            F.sum("denied").alias("denied"),
        )
        .drop("session")
    )


def _build_activity_spans(events: DataFrame, gap_ms: int) -> DataFrame:
    return (
        events.groupBy("email", floor_div(F.col("event_ms"), gap_ms).alias("slot"))
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            F.count("*").alias("events"),
            F.count_if("is_denied").alias("denied"),
        )
        .drop("slot")
    )
