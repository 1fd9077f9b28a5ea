"""Audit log summaries and catalog service activity reports. Redelivered events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import catalog_events, is_table_request


def list_workspaces(audit_events: DataFrame) -> DataFrame:
    return audit_events.select("workspace_id").distinct().orderBy("workspace_id")


def services(audit_events: DataFrame) -> DataFrame:
    return (
        audit_events.select("service_name").distinct().orderBy(F.desc("service_name"))
    )


def list_action_types(audit_events: DataFrame) -> DataFrame:
    return (
        catalog_events(audit_events)
        .select("action_name")
        .distinct()
        .orderBy("action_name")
    )


def count_actions(audit_events: DataFrame) -> DataFrame:
    """Count events per action, most frequent first. Events with a null action produce one row with a count of 0."""
    counts = (
        catalog_events(audit_events)
        .groupBy("action_name")
        .agg(F.count("action_name").alias("action_count"))
    )
    return counts.orderBy(F.desc("action_count"), "action_name")


def rank_users_by_activity(audit_events: DataFrame) -> DataFrame:
    """Sort users by descending action count. Email breaks ties so equal counts can be split across partitions."""
    counts = (
        catalog_events(audit_events)
        .groupBy("email")
        .agg(F.count("action_name").alias("num_actions"))
    )
    return counts.orderBy(F.desc("num_actions"), "email")


def request_log(audit_events: DataFrame) -> DataFrame:
    """Return all table requests, newest first."""
    requests = catalog_events(audit_events).filter(is_table_request())
    return requests.select(
        "date_time",
        "email",
        "action_name",
        "operation",
        F.col("request_params.is_permissions_enforcing_client").alias("pe_client"),
        "table_name",
        F.col("error_message").alias("error"),
    ).orderBy(F.desc("date_time"), "email", "table_name")


def count_daily_requests(audit_events: DataFrame) -> DataFrame:
    """Count table requests per user, day, operation and table, newest day first.

    Sorting by date alone would send each day to a single task, so user and table are secondary sort keys.
    """
    return (
        catalog_events(audit_events)
        .filter(is_table_request())
        .groupBy("email", "event_date", "operation", "table_name")
        .agg(F.count("*").alias("queries"))
        .orderBy(F.desc("event_date"), "email", "table_name")
    )
