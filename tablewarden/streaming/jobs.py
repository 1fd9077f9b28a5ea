"""Streaming jobs over a folder of input tables. Rerunning a job on the same `root` processes only new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.names import DEFAULT_READER
from tablewarden.sources.inputs import Inputs
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming import access, deduplication, grant_use, monitors, sessions


def stream_silver_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream audit events into the catalog service's table, deduplicating redelivered events."""
    return deduplication.store_catalog_events(
        Warehouse(spark, root), Inputs(spark, data_dir).stream("audit_events")
    )


def stream_table_access_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Keep daily request totals per table up to date as audit events arrive."""
    return monitors.maintain_request_totals(
        Warehouse(spark, root), Inputs(spark, data_dir).stream("audit_events")
    )


def stream_denial_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Raise an alert when a user is repeatedly denied access within ten minutes."""
    return monitors.maintain_denial_alerts(
        Warehouse(spark, root), Inputs(spark, data_dir).stream("audit_events")
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each user's audit events as they arrive."""
    return sessions.maintain_sessions(
        Warehouse(spark, root), Inputs(spark, data_dir).stream("audit_events")
    )


def stream_grant_then_access(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flag tables that a user requested within an hour of being granted access."""
    inputs = Inputs(spark, data_dir)
    return grant_use.match_grants_with_use(
        Warehouse(spark, root),
        inputs.stream("grant_log"),
        inputs.stream("audit_events"),
    )


def stream_permission_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each analyst's current permission from changes that may arrive out of order."""
    feed = Inputs(spark, data_dir).stream("permission_feed")
    return access.maintain_current_permissions(Warehouse(spark, root), feed)


def stream_masked_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    reader: str = DEFAULT_READER,
) -> DataFrame:
    """Append new customer records to a reader's own table, filtered and masked for that reader."""
    inputs = Inputs(spark, data_dir)
    return access.append_masked_customers(
        Warehouse(spark, root),
        inputs.stream("customers"),
        inputs.read("analyst_permissions"),
        reader,
    )
