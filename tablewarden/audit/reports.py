"""Exact reports across all services. Events are deduplicated, so a redelivered event is counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.access.grants import is_table_or_view
from tablewarden.audit.events import (
    deduplicate_events,
    flatten,
    is_successful,
    table_requests,
    was_denied,
)
from tablewarden.functions.times import HOUR_MS, floor_div, week_start, utc_date
from tablewarden.operators.joins import skew_join
from tablewarden.sources.literals import create_literal_df

_LONG_VALUE_THRESHOLD = 64


def count_activity_by_local_hour(audit_events: DataFrame, timezone: str) -> DataFrame:
    """Count events and distinct users per service by local date and hour in `timezone`."""
    local_ms = F.unix_millis(F.from_utc_timestamp("date_time", timezone))
    return (
        deduplicate_events(
            flatten(audit_events),
            "service_name",
            floor_div(local_ms, HOUR_MS).alias("hour"),
            "email",
        )
        .groupBy("service_name", "hour")
        .agg(
            utc_date(F.col("hour") * HOUR_MS).alias("local_date"),
            F.pmod("hour", F.lit(24)).cast("int").alias("local_hour"),
            F.count("*").alias("events"),
            F.count_distinct("email").alias("users"),
        )
        .drop("hour")
    )


def failure_rollup(audit_events: DataFrame) -> DataFrame:
    """Count errors and denials per action, per service and overall. `grain` is the row's aggregation level."""
    events = deduplicate_events(
        flatten(audit_events),
        "service_name",
        "action_name",
        (F.col("error_message") != "").alias("is_error"),
        was_denied().alias("is_denied"),
        F.when(was_denied(), F.col("email")).alias("denied_user"),
    )
    per_user = events.groupBy("service_name", "action_name", "denied_user").agg(
        F.count("*").alias("events"),
        F.count_if("is_error").alias("errors"),
        F.count_if("is_denied").alias("denied"),
    )
    # A rollup over empty input has no grand total row, so seed it with a row of zeros.
    zero_row = create_literal_df(
        audit_events.sparkSession,
        [(0, 0, 0)],
        "events bigint, errors bigint, denied bigint",
    )
    totals = (
        per_user.unionByName(zero_row, allowMissingColumns=True)
        .rollup("service_name", "action_name")
        .agg(
            *(F.sum(name).alias(name) for name in zero_row.columns),
            F.count_distinct("denied_user").alias("denied_users"),
            F.when(F.grouping("service_name") == 1, "all")
            .when(F.grouping("action_name") == 1, "service")
            .otherwise("action")
            .alias("grain"),
        )
    )
    return totals.filter((F.col("events") > 0) | (F.col("grain") == "all")).select(
        "grain",
        *totals.columns[:-1],
        F.try_divide("errors", "events").alias("error_share"),
    )


def profile_request_params(audit_events: DataFrame) -> DataFrame:
    """Profile the frequency and cardinality of each action's request parameters."""
    action = F.struct("service_name", "action_name").alias("action")
    length = F.length("value")
    # Values can be many kilobytes, so compare long ones by length and SHA-256 digest.
    fingerprint = F.when(
        length > _LONG_VALUE_THRESHOLD, F.sha2("value", 256)
    ).otherwise(F.col("value"))
    entries = audit_events.select(
        "event_id", action, F.explode("request_params").alias("param_key", "value")
    )
    per_key = (
        deduplicate_events(
            entries,
            "action",
            "param_key",
            length.alias("length"),
            fingerprint.alias("value"),
        )
        .groupBy("action", "param_key")
        .agg(
            F.count("*").alias("with_key"),
            F.count("value").alias("with_value"),
            F.count_distinct("length", "value").alias("distinct_values"),
            F.max("length").alias("longest_value"),
        )
    )
    per_action = (
        deduplicate_events(audit_events, action)
        .groupBy("action")
        .agg(F.count("*").alias("action_events"))
    )
    return skew_join(per_key, per_action, "action").select(
        "action.*", *per_key.columns[1:], "action_events"
    )


def summarize_table_usage(audit_events: DataFrame, securables: DataFrame) -> DataFrame:
    """Count reads, writes, denials and users for every registered table and view, including unused ones."""

    def count_successful(operation: str) -> Column:
        return F.count_if(is_successful() & (F.col("operation") == operation))

    requests = table_requests(audit_events).filter(is_successful() | was_denied())
    usage = (
        deduplicate_events(
            requests, "table_name", "operation", "status_code", "email", "event_date"
        )
        .groupBy("table_name")
        .agg(
            count_successful("READ").alias("reads"),
            count_successful("READ_WRITE").alias("writes"),
            F.count_if(was_denied()).alias("denied"),
            F.count_distinct(F.when(is_successful(), F.col("email"))).alias("users"),
            F.max(F.when(is_successful(), F.col("event_date"))).alias("last_used_date"),
        )
    )
    tables = securables.filter(is_table_or_view()).select(
        F.col("securable").alias("table_name")
    )
    return tables.join(usage, "table_name", "left").fillna(0)


def weekly_top_tables(audit_events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most requested tables per workspace and UTC week, with their share of requests."""
    group_key = F.struct(
        "workspace_id", week_start(F.col("event_date")).alias("week_start")
    ).alias("group")
    requests = deduplicate_events(
        table_requests(audit_events).dropna(subset="table_name"),
        group_key,
        "table_name",
    )
    counts = requests.groupBy("group", "table_name").agg(F.count("*").alias("requests"))
    # Compute totals outside this window so Spark can limit each group to its top N rows before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("requests"), "table_name")
    )
    top_tables = counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    totals = counts.groupBy("group").agg(F.sum("requests").alias("total"))
    return top_tables.join(totals, "group").select(
        "group.*",
        "place",
        "table_name",
        "requests",
        (F.col("requests") / F.col("total")).alias("request_share"),
    )
