"""Shared transformations and predicates for audit event jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import millis_to_timestamp, utc_date
from tablewarden.names import CATALOG_SERVICE, TABLE_REQUEST


def flatten(audit_events: DataFrame) -> DataFrame:
    """Add common nested fields and the event timestamp and date as top-level columns. Spark prunes unused ones."""
    event_ms = F.col("event_ms")
    return audit_events.withColumns(
        {
            "email": F.col("user_identity.email"),
            "table_name": F.col("request_params.table_full_name"),
            "operation": F.col("request_params.operation"),
            "status_code": F.col("response.status_code"),
            "error_message": F.col("response.error_message"),
            "date_time": millis_to_timestamp(event_ms),
            "event_date": utc_date(event_ms),
        }
    )


def catalog_events(audit_events: DataFrame) -> DataFrame:
    """Return flattened catalog service events, matching the service name case-insensitively."""
    return flatten(audit_events).filter(F.lower("service_name") == CATALOG_SERVICE)


def table_requests(audit_events: DataFrame) -> DataFrame:
    """Return flattened table read and write requests from all services."""
    return flatten(audit_events).filter(is_table_request())


def deduplicate_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `event_id` and `columns`, then deduplicate. Duplicates are exact copies, so only these need shuffling."""
    return events.select("event_id", *columns).distinct()


def is_table_request() -> Column:
    return F.col("action_name") == TABLE_REQUEST


def is_successful() -> Column:
    return F.col("status_code") == 200


def was_denied() -> Column:
    return F.col("status_code") == 403
