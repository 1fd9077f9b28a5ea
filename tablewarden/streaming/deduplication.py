"""Deduplication of audit events, regardless of how late they or their duplicates arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import catalog_events
from tablewarden.functions.times import week_start, utc_date
from tablewarden.names import CATALOG_SERVICE
from tablewarden.scratch import materialize, make_broadcastable
from tablewarden.sources.stored_table import Batch, StoredTable
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming.runner import run_batches

WEEK_COLUMN = "week"


def to_week_partition(epoch_ms: Column) -> Column:
    """Return the week partition column that streaming tables use for an event time."""
    return week_start(utc_date(epoch_ms)).alias(WEEK_COLUMN)


def deduplicate_events(events: DataFrame, history: StoredTable) -> DataFrame:
    """Return the distinct rows of a batch whose `event_id` is not in the week-partitioned `history` table.

    Duplicates share an event time, so only IDs from the batch's weeks are read. A semi join first reduces them to
    the IDs in the batch, which for a typical batch size avoids shuffling the stored rows.
    """
    if history.is_blank():
        return events.distinct()
    events = materialize(events.distinct())
    duplicate_ids = (
        history.read(history.partitions_of(events))
        .select("event_id")
        .join(events, "event_id", "semi")
    )
    return events.join(make_broadcastable(duplicate_ids), "event_id", "anti")


def store_catalog_events(warehouse: Warehouse, audit_events: DataFrame) -> DataFrame:
    """Append deduplicated catalog service events to that service's table, and return the table."""
    events = catalog_events(audit_events).select(
        "event_id",
        "workspace_id",
        "action_name",
        "email",
        "date_time",
        "event_date",
        "table_name",
        "error_message",
        to_week_partition(F.col("event_ms")),
    )
    table = warehouse.table(CATALOG_SERVICE, partition_by=WEEK_COLUMN).create(
        events.schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(deduplicate_events(batch_df, table), batch, rebalance=False)

    run_batches(events, warehouse.checkpoint(table.name), process_batch)
    return table.read().drop(WEEK_COLUMN)
