"""The bronze table: raw audit events with all source fields preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.ingest.evolving import EvolvingTable
from tablewarden.sources.warehouse import Warehouse

BRONZE = "bronze"

# Request parameters have different keys for every action, and a partition column needs a fixed type.
_SCHEMA_HINTS = "workspaceId bigint, requestParams map<string, string>"

# Schema of the source fields that reports depend on.
_EVENT_FIELDS = (
    "eventId bigint, workspaceId bigint, timestamp bigint, serviceName string, actionName string, "
    "userIdentity struct<email: string, subjectKind: string>, sessionId string, sourceIp string, "
    "userAgent string, requestParams map<string, string>, "
    "response struct<statusCode: bigint, errorMessage: string>, auditLevel string"
)


def bronze_table(warehouse: Warehouse) -> EvolvingTable:
    return EvolvingTable(warehouse, BRONZE, _SCHEMA_HINTS, partition_by="workspaceId")


def read_events(bronze: EvolvingTable, after_batch: int = -1) -> DataFrame:
    """Read bronze rows using the `audit_events` column names, so the same reports run on both tables."""
    return bronze.read_as(_EVENT_FIELDS, after_batch).select(
        F.col("eventId").alias("event_id"),
        F.col("workspaceId").alias("workspace_id"),
        F.col("timestamp").alias("event_ms"),
        F.col("serviceName").alias("service_name"),
        F.col("actionName").alias("action_name"),
        F.col("userIdentity")
        .cast("struct<email: string, subject_kind: string>")
        .alias("user_identity"),
        F.col("sessionId").alias("session_id"),
        F.col("sourceIp").alias("source_ip"),
        F.col("userAgent").alias("user_agent"),
        F.col("requestParams").alias("request_params"),
        F.col("response")
        .cast("struct<status_code: bigint, error_message: string>")
        .alias("response"),
        F.col("auditLevel").alias("audit_level"),
    )


def summarize_delivered_files(lines: DataFrame) -> DataFrame:
    """Return each delivered file's line count, size in bytes (including newlines) and arrival time."""
    return lines.groupBy("file_path").agg(
        F.substring_index("file_path", "/", -1).alias("file_name"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("size_bytes"),
        F.max("delivered_at").alias("modified_at"),
    )
