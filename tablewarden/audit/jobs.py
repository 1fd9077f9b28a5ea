"""Audit jobs that read a directory of input tables. Jobs that persist data take a warehouse `root`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.access.grants import (
    GRANT_COLUMNS,
    grants_table,
    issued_grants,
    record_grants,
)
from tablewarden.audit import activity, bronze, estimates, reports, silver, upkeep
from tablewarden.audit.events import flatten
from tablewarden.names import CATALOG_SERVICE
from tablewarden.sources.inputs import Inputs
from tablewarden.sources.warehouse import Warehouse

DEFAULT_RETENTION_START = dt.date(2025, 3, 3)
RETENTION_PERIOD_DAYS = 28


def audit_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered raw audit files with their sizes and timestamps."""
    return bronze.summarize_delivered_files(
        Inputs(spark, data_dir).feed("audit").read()
    )


def audit_bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the delivered audit files into the bronze table and return its main columns."""
    table = bronze.bronze_table(Warehouse(spark, root))
    table.ingest(Inputs(spark, data_dir).feed("audit").stream())
    return flatten(bronze.read_events(table)).select(
        "event_id",
        "workspace_id",
        "event_ms",
        "service_name",
        "action_name",
        "email",
        "status_code",
        "error_message",
        "audit_level",
        F.col("request_params.is_permissions_enforcing_client").alias("pe_client"),
        _param_count(),
    )


def audit_file_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the bronze table and reconcile it against the line count of each delivered file."""
    feed = Inputs(spark, data_dir).feed("audit")
    table = bronze.bronze_table(Warehouse(spark, root))
    table.ingest(feed.stream())
    return table.reconcile(feed.read())


def audit_silver_split(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the per-service tables from all audit events and return their main columns."""
    tables = silver.rebuild_service_tables(
        Warehouse(spark, root), _read_audit_events(spark, data_dir)
    )
    return tables.read().select(
        "silver_table",
        "event_id",
        "workspace_id",
        "action_name",
        "email",
        "date_time",
        "event_date",
        _param_count(),
        F.col("request_params.table_full_name").alias("table_name"),
        "response.error_message",
    )


def audit_tables_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Grant all privileges on every audit table to all staff. Return the grants table with new rows flagged."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    logged_grants = (
        issued_grants(inputs.read("grant_log")).select(GRANT_COLUMNS).distinct()
    )
    grants = grants_table(warehouse)
    record_grants(warehouse, logged_grants)
    silver.publish_audit_tables(warehouse, inputs.read("audit_events"))
    return (
        grants.read()
        .join(logged_grants.withColumn("is_new", F.lit(False)), GRANT_COLUMNS, "left")
        .fillna(True)
    )


def audit_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load delivered audit files through the bronze and silver layers and return the daily table access report."""
    warehouse = Warehouse(spark, root)
    silver.update_audit_tables(
        warehouse, Inputs(spark, data_dir).feed("audit").stream()
    )
    return activity.count_daily_requests(
        silver.read_service(warehouse, CATALOG_SERVICE)
    )


def audit_retention_delete(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    keep_from: dt.date = DEFAULT_RETENTION_START,
) -> DataFrame:
    """Delete expired successful events from the stored audit table and return the remaining events."""
    table = upkeep.events_table(
        Warehouse(spark, root), RETENTION_PERIOD_DAYS
    ).create_as(_read_audit_events(spark, data_dir))
    upkeep.delete_expired(table, keep_from)
    upkeep.purge_deleted(table)
    return table.read().select(
        "event_id", "workspace_id", "event_ms", "response.status_code"
    )


def audit_log_pseudonymize(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a pseudonymized copy of the audit log for sharing and return the masked fields."""
    table = Warehouse(spark, root).table(
        "audit_events_shared", partition_by="workspace_id"
    )
    table.overwrite(upkeep.pseudonymize_events(_read_audit_events(spark, data_dir)))
    return table.read().select(
        "event_id",
        F.col("user_identity").isNotNull().alias("has_identity"),
        "user_identity.email",
        F.col("request_params.target_user").alias("target_user"),
        _param_count(),
    )


def audit_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workspaces that deliver audit events."""
    return activity.list_workspaces(_read_audit_events(spark, data_dir))


def audit_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the services that appear in the audit log."""
    return activity.services(_read_audit_events(spark, data_dir))


def catalog_action_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the action types logged for the catalog service."""
    return activity.list_action_types(_read_audit_events(spark, data_dir))


def catalog_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalog service's actions by frequency."""
    return activity.count_actions(_read_audit_events(spark, data_dir))


def table_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table access request with its time, user, operation, table and error."""
    return activity.request_log(_read_audit_events(spark, data_dir))


def table_access_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count table requests per user, day, operation and table."""
    return activity.count_daily_requests(_read_audit_events(spark, data_dir))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by their number of catalog actions."""
    return activity.rank_users_by_activity(_read_audit_events(spark, data_dir))


def audit_local_hours(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Count events and users per service by local date and hour."""
    return reports.count_activity_by_local_hour(
        _read_audit_events(spark, data_dir), zone
    )


def audit_failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and denials per service and action, with subtotals and a grand total."""
    return reports.failure_rollup(_read_audit_events(spark, data_dir))


def request_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and cardinality of each action's request parameters."""
    return reports.profile_request_params(_read_audit_events(spark, data_dir))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage of each registered table and view."""
    inputs = Inputs(spark, data_dir)
    return reports.summarize_table_usage(
        inputs.read("audit_events"), inputs.read("securables")
    )


def top_tables_per_workspace(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the most requested tables per workspace and week."""
    return reports.weekly_top_tables(_read_audit_events(spark, data_dir), places)


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and tables per workspace and day."""
    return estimates.estimate_daily_reach(_read_audit_events(spark, data_dir))


def approx_rolling_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches per service and use them to estimate rolling 7-day and 28-day distinct users."""
    table = Warehouse(spark, root).table("daily_user_sketches")
    table.overwrite(estimates.daily_user_sketches(_read_audit_events(spark, data_dir)))
    return estimates.estimate_rolling_users(table.read())


def approx_heavy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that receive at least one thousandth of all requests."""
    return estimates.find_heavy_hitter_tables(_read_audit_events(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event delivery lag per service, which indicates when daily reports are complete."""
    return estimates.summarize_delivery_lag(_read_audit_events(spark, data_dir))


def _read_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("audit_events")


def _param_count() -> Column:
    return F.array_size(F.map_keys("request_params")).alias("param_count")
