"""Audit log maintenance: compaction, retention and pseudonymization."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import pseudonym
from tablewarden.functions.times import DAY_MS, day_start_ms
from tablewarden.operators.compaction import TARGET_ROWS, compact, file_counts
from tablewarden.operators.mutations import delete_where, insert_missing
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def events_table(warehouse: Warehouse, period_days: int | None = None) -> StoredTable:
    """Return the events table, partitioned by workspace. `period_days` also splits it by time for retention deletes."""
    period = f"event_ms div {period_days * DAY_MS}" if period_days else None
    return warehouse.table("audit_events", partition_by="workspace_id", period=period)


def compaction_list(warehouse: Warehouse) -> StoredTable:
    """Return the registry where data stewards can look up the `securable` of each auto-compacted table."""
    return warehouse.table("compaction_list")


def register_for_compaction(warehouse: Warehouse, tables: DataFrame) -> None:
    insert_missing(
        compaction_list(warehouse), tables.select("securable"), ["securable"]
    )


def compact_with_report(
    table: StoredTable, target_rows: int = TARGET_ROWS
) -> DataFrame:
    """Compact an audit events table. Return per-workspace statistics and file counts before and after."""
    before = file_counts(table).select(
        "workspace_id", F.col("files").alias("files_before")
    )
    compact(table, target_rows)
    after = file_counts(table).withColumnRenamed("files", "files_after")
    event_stats = (
        table.read()
        .groupBy("workspace_id")
        .agg(
            F.count_distinct("event_id").alias("distinct_events"),
            F.sum(F.greatest(F.size("request_params"), F.lit(0))).alias(
                "param_entries"
            ),
        )
    )
    metrics = [
        "row_count",
        "distinct_events",
        "param_entries",
        "files_before",
        "files_after",
    ]
    combined = before.unionByName(after, allowMissingColumns=True).unionByName(
        event_stats, allowMissingColumns=True
    )
    return combined.groupBy("workspace_id").agg(
        *(F.max(name).alias(name) for name in metrics)
    )


def delete_expired(table: StoredTable, cutoff_date: dt.date) -> None:
    """Delete successful events before `cutoff_date` (UTC). Retain failed events and those with unknown status."""
    delete_where(
        table,
        (F.col("event_ms") < day_start_ms(cutoff_date))
        & (F.col("response.status_code") == 200),
    )


def purge_deleted(table: StoredTable) -> list[str]:
    """Purge deleted rows written by this run. Return the folders from earlier runs that still hold deleted rows."""
    table.purge()
    if remaining := table.superseded_folders():
        _log.warning(
            "Deleted rows remain in %d folders of earlier runs, such as %s",
            len(remaining),
            remaining[0],
        )
    return remaining


def pseudonymize_events(audit_events: DataFrame) -> DataFrame:
    """Drop the source IP and statement text, and hash the email addresses in nested fields."""
    params = F.map_filter("request_params", lambda key, _: key != "statement_text")
    return audit_events.drop("source_ip").withColumns(
        {
            "user_identity": F.col("user_identity").withField(
                "email", pseudonym(F.col("user_identity.email"))
            ),
            "request_params": F.transform_values(
                params,
                lambda key, value: F.when(
                    key == "target_user", pseudonym(value)
                ).otherwise(value),
            ),
        }
    )
