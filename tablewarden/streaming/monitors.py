"""Running totals and alerts on the audit stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import flatten, table_requests, was_denied
from tablewarden.functions.times import HOUR_MS, floor_div
from tablewarden.operators.joins import skew_join
from tablewarden.operators.mutations import (
    update_incremental_aggregates,
    read_incremental_aggregates,
)
from tablewarden.sources.stored_table import Batch, StoredTable
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming.deduplication import WEEK_COLUMN, to_week_partition
from tablewarden.streaming.runner import run_batches

_USER_WINDOW_KEYS = ["email", "window_start", WEEK_COLUMN]


def maintain_request_totals(warehouse: Warehouse, audit_events: DataFrame) -> DataFrame:
    """Maintain and return the request count, denial count and last request time per table and UTC day."""
    requests = table_requests(audit_events).select(
        "event_date",
        "table_name",
        to_week_partition(F.col("event_ms")),
        F.lit(1).cast("bigint").alias("queries"),
        was_denied().eqNullSafe(True).cast("bigint").alias("denied"),
        F.col("event_ms").alias("last_ms"),
    )
    totals = warehouse.table("table_request_totals", partition_by=WEEK_COLUMN).create(
        requests.schema
    )
    run_batches(
        requests,
        warehouse.checkpoint(totals.name),
        lambda batch_df, batch: update_incremental_aggregates(
            totals, batch_df, _aggregate_totals, batch
        ),
    )
    return read_incremental_aggregates(totals, _aggregate_totals).drop(WEEK_COLUMN)


def maintain_denial_alerts(
    warehouse: Warehouse, audit_events: DataFrame, min_denials: int = 5
) -> DataFrame:
    """Maintain and return an alert for each user and sliding ten-minute window with at least `min_denials` denials.

    Distinct counts aren't additive, so the denials are also stored and each batch recomputes the affected windows.
    Only the alerts for those windows are written.
    """
    start_ms = F.unix_millis("window_start")
    hour = floor_div(start_ms, HOUR_MS).alias("hour")
    denials = (
        flatten(audit_events)
        .filter(was_denied() & F.col("email").isNotNull())
        .withColumn(
            "window_start", F.window("date_time", "10 minutes", "5 minutes")["start"]
        )
        .select(
            "email",
            "window_start",
            to_week_partition(start_ms),
            hour,
            "event_id",
            "table_name",
        )
    )
    history = warehouse.table("denials", partition_by=WEEK_COLUMN).create(
        denials.schema
    )
    alerts = warehouse.table("denial_alerts", partition_by=WEEK_COLUMN).create(
        _count_denials(history.read()).schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_first_batch = history.is_blank()
        affected_denials = history.append(
            batch_df, batch, widen=True, rebalance=False
        ).read_back()
        if not is_first_batch:
            affected_denials = _filter_to_affected_windows(history, affected_denials)
        update_incremental_aggregates(
            alerts,
            _count_denials(affected_denials).filter(F.col("denials") >= min_denials),
            _get_max_counts,
            batch,
        )

    run_batches(denials, warehouse.checkpoint(alerts.name), process_batch)
    return read_incremental_aggregates(alerts, _get_max_counts).drop(WEEK_COLUMN)


def _filter_to_affected_windows(history: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Return the stored denials whose user and window appear in `batch_df`. Row groups for other hours are skipped.

    At most 168 hours per affected week are collected to the driver. Denials stored with a null hour are always read.
    """
    hours_sql = (
        ", ".join(map(str, batch_df.select(F.collect_set("hour")).first()[0])) or "NULL"
    )
    candidates = history.read(history.partitions_of(batch_df)).filter(
        f"hour IN ({hours_sql}) OR hour IS NULL"
    )
    return skew_join(
        candidates,
        batch_df.select(_USER_WINDOW_KEYS).distinct(),
        _USER_WINDOW_KEYS,
        "semi",
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("event_date", "table_name", WEEK_COLUMN).agg(
        F.sum("queries").alias("queries"),
        F.sum("denied").alias("denied"),
        F.max("last_ms").alias("last_ms"),
    )


def _count_denials(denials: DataFrame) -> DataFrame:
    return denials.groupBy(_USER_WINDOW_KEYS).agg(
        F.count_distinct("event_id").alias("denials"),
        F.count_distinct("table_name").alias("tables_tried"),
    )


def _get_max_counts(alerts: DataFrame) -> DataFrame:
    """Return the maximum counts per user and window. Counts never decrease, so these are also the latest."""
    return alerts.groupBy(_USER_WINDOW_KEYS).agg(
        *(F.max(name).alias(name) for name in ("denials", "tables_tried"))
    )
