"""Silver layer: cleaned audit events, partitioned so that each service can be read independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import build_object_grants, record_grants
from tablewarden.audit.bronze import BRONZE, bronze_table, read_events
from tablewarden.audit.upkeep import events_table, register_for_compaction
from tablewarden.functions.text import safe_partition_value
from tablewarden.functions.times import millis_to_timestamp, utc_date
from tablewarden.names import ALL_PRIVILEGES, ALL_STAFF, AUDIT_DATABASE
from tablewarden.operators.compaction import compact, opens_file
from tablewarden.plans.size import input_bytes
from tablewarden.scratch import materialize
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import Batch, StoredTable
from tablewarden.sources.warehouse import Warehouse

# Larger writes skip the rebalance shuffle: with few services, each task has enough rows for one file per service.
SMALL_WRITE_BYTES = 32 * 2**20


def service_tables(warehouse: Warehouse) -> StoredTable:
    """Return the per-service tables, stored as one partition each so a single pass over bronze writes them all."""
    return warehouse.table("services", partition_by="service_key")


def service_table_name() -> Column:
    """Return an event's silver table name: its lowercased service name, or "unknown" if that is null or empty."""
    return F.when(F.col("service_name") != "", F.lower("service_name")).otherwise(
        "unknown"
    )


def clean_events(audit_events: DataFrame) -> DataFrame:
    """Add table name, email, time and partition key columns, and drop null-valued request parameters."""
    return audit_events.withColumns(
        {
            "silver_table": service_table_name(),
            "email": F.col("user_identity.email"),
            "date_time": millis_to_timestamp(F.col("event_ms")),
            "event_date": utc_date(F.col("event_ms")),
            "request_params": F.map_filter(
                "request_params", lambda _, value: value.isNotNull()
            ),
            "service_key": safe_partition_value(service_table_name()),
        }
    )


def rebuild_service_tables(
    warehouse: Warehouse, audit_events: DataFrame
) -> StoredTable:
    """Overwrite all per-service tables from `audit_events`, dropping services that do not appear in it."""
    tables = service_tables(warehouse)
    tables.overwrite(clean_events(audit_events), rebalance=_is_small(audit_events))
    return tables


def read_service(warehouse: Warehouse, service: str) -> DataFrame:
    """Read one service's table, using partition pruning to skip the files of other services."""
    is_service = (F.col("service_key") == safe_partition_value(F.lit(service))) & (
        F.col("silver_table") == service
    )
    return service_tables(warehouse).read().filter(is_service).drop("service_key")


def publish_audit_tables(warehouse: Warehouse, audit_events: DataFrame) -> None:
    """Grant all staff access to bronze and to the table of each service in `audit_events`, and enable compaction."""
    services = (
        audit_events.select("service_name")
        .distinct()
        .select(service_table_name().alias("name"))
    )
    table_names = services.union(
        create_literal_df(warehouse.spark, [[BRONZE]], "name string")
    ).distinct()
    tables = materialize(
        table_names.select(
            F.lit("TABLE").alias("securable_type"),
            F.concat(F.lit(f"{AUDIT_DATABASE}."), "name").alias("securable"),
        )
    )
    record_grants(warehouse, build_object_grants(tables, ALL_STAFF, [ALL_PRIVILEGES]))
    register_for_compaction(warehouse, tables)
    enable_auto_compaction(warehouse)


def enable_auto_compaction(warehouse: Warehouse) -> None:
    """Enable compaction on append for the existing audit tables, including any services added later."""
    for table in _existing_tables(warehouse):
        table.mark_for_compaction()


def compact_audit_tables(warehouse: Warehouse, slack: float = 4.0) -> None:
    """Fully compact the audit tables wherever they have `slack` times more files than needed."""
    for table in _existing_tables(warehouse):
        compact(table, slack=slack)


def append_events(warehouse: Warehouse, audit_events: DataFrame, batch: Batch) -> None:
    """Idempotently append a batch of parsed events to the workspace-partitioned and per-service tables."""
    events_table(warehouse).append(audit_events, batch)
    service_tables(warehouse).append(
        clean_events(audit_events), batch, rebalance=_is_small(audit_events)
    )


def storage_report(warehouse: Warehouse) -> DataFrame:
    """Count the current rows, distinct events and files per workspace and per service written by `append_events`."""
    layers = {
        "bronze": (events_table(warehouse), "workspace_id"),
        "silver": (service_tables(warehouse), "silver_table"),
    }
    layer_dfs = (
        table.read().select(
            F.lit(layer), F.col(group_col).cast("string"), "event_id", opens_file(table)
        )
        for layer, (table, group_col) in layers.items()
    )
    combined = DataFrame.union(*layer_dfs).toDF(
        "layer", "part_name", "event_id", "opens_file"
    )
    return combined.groupBy("layer", "part_name").agg(
        F.count("*").alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_if("opens_file").alias("files"),
    )


def update_audit_tables(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load a stream of raw lines through bronze into the per-service tables, and publish all of them.

    Each step checkpoints its progress, so restarting or rerunning without new data writes no duplicate rows.
    """
    bronze = bronze_table(warehouse)
    services = service_tables(warehouse)
    bronze.ingest(lines)
    latest_batch = Batch(BRONZE, bronze.table.version())
    if not services.has_batch(latest_batch):
        events = read_events(bronze, after_batch=services.last_batch(BRONZE))
        services.create(clean_events(events).schema)
        publish_audit_tables(warehouse, events)
        services.append(clean_events(events), latest_batch, rebalance=_is_small(events))


def _existing_tables(warehouse: Warehouse) -> list[StoredTable]:
    tables = warehouse.table(BRONZE), events_table(warehouse), service_tables(warehouse)
    return [table for table in tables if table.exists()]


def _is_small(audit_events: DataFrame) -> bool:
    return input_bytes(audit_events) < SMALL_WRITE_BYTES
