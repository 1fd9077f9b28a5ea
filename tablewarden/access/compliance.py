"""Compliance checks for unauthorized access, unused grants and grants missing USAGE on parent objects."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import (
    filter_grants_by_privilege,
    is_table_or_view,
    issued_grants,
)
from tablewarden.access.groups import account_memberships, join_effective_grants
from tablewarden.access.permissions import with_effective_permission
from tablewarden.audit.events import deduplicate_events, is_successful, table_requests
from tablewarden.functions.text import is_user
from tablewarden.functions.times import first_ms_from
from tablewarden.operators.joins import fan_out_join, skew_join
from tablewarden.scratch import materialize

# Privilege required for each table operation.
TABLE_PRIVILEGES = {"READ": "SELECT", "READ_WRITE": "MODIFY"}

# Columns that identify an access requirement. Grants are looked up once per key rather than once per request.
REQUIREMENT_KEY = ["email", "securable", "privilege"]


def required_privilege(privileges: Mapping[str, str]) -> Column:
    """Map a request's `operation` to its required privilege, or null if the operation is not in `privileges`."""
    return F.create_map(*(F.lit(item) for pair in privileges.items() for item in pair))[
        F.col("operation")
    ]


def find_earliest_grants(
    requirements: DataFrame,
    privileges: Collection[str],
    grant_log: DataFrame,
    group_members: DataFrame,
) -> DataFrame:
    """Given distinct requirements, return those met by a grant, with the earliest covered event time as `granted_ms`."""
    grants = (
        filter_grants_by_privilege(issued_grants(grant_log), privileges)
        .groupBy("principal", "securable", "privilege")
        .agg(first_ms_from(F.min("issued_at")).alias("granted_ms"))
    )
    effective_grants = join_effective_grants(
        requirements.select(REQUIREMENT_KEY),
        grants,
        group_members,
        ["securable", "privilege"],
    )
    return effective_grants.groupBy(REQUIREMENT_KEY).agg(
        F.min("granted_ms").alias("granted_ms")
    )


def is_granted() -> Column:
    """Return whether a request's `granted_ms` is at or before its `event_ms`, or false if there is no grant."""
    return (F.col("granted_ms") <= F.col("event_ms")).eqNullSafe(True)


def find_unauthorized_access(
    audit_events: DataFrame, grant_log: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Summarize successful table requests made without a grant in effect, per user, table and privilege.

    Grants are never revoked, so if a requirement's first request was authorized, all later ones were too. The first
    pass over the log finds the few remaining requirements, and the second checks only their requests.
    """
    requests = (
        table_requests(audit_events)
        .filter(is_successful())
        .withColumns(
            {
                "securable": F.col("table_name"),
                "privilege": required_privilege(TABLE_PRIVILEGES),
            }
        )
        .select(*REQUIREMENT_KEY, "event_id", "event_ms")
        .dropna()
    )
    first_requests = materialize(
        requests.groupBy(REQUIREMENT_KEY).agg(F.min("event_ms").alias("event_ms"))
    )
    earliest_grants = find_earliest_grants(
        first_requests, TABLE_PRIVILEGES.values(), grant_log, group_members
    )
    unmet_requirements = materialize(
        first_requests.join(earliest_grants, REQUIREMENT_KEY, "left")
        .filter(~is_granted())
        .drop("event_ms")
    )
    return (
        skew_join(requests, unmet_requirements, REQUIREMENT_KEY)
        .filter(~is_granted())
        .groupBy("email", F.col("securable").alias("table_name"), "privilege")
        .agg(
            F.count_distinct("event_id").alias("requests"),
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
        )
    )


def reads_with_permission(
    audit_events: DataFrame, permission_feed: DataFrame, table: str
) -> DataFrame:
    """Return each successful request for `table` with the user's analyst permission as of the request time."""
    reads = table_requests(audit_events).filter(
        is_successful() & (F.col("table_name") == table)
    )
    return with_effective_permission(
        deduplicate_events(reads, "event_ms", "email"), permission_feed
    )


def find_unused_grants(
    grant_log: DataFrame, group_members: DataFrame, audit_events: DataFrame
) -> DataFrame:
    """Return table and view grants that neither the principal nor its direct members have used since being issued."""
    grants = (
        grant_log.filter(
            (F.col("verb") == "GRANT")
            & is_table_or_view()
            & F.col("principal").isNotNull()
        )
        .groupBy("securable", "principal")
        .agg(F.min("issued_at").alias("first_granted_at"))
    )
    last_accesses = (
        table_requests(audit_events)
        .filter(is_successful())
        .groupBy("email", F.col("table_name").alias("securable"))
        .agg(F.max("event_ms").alias("last_ms"))
    )
    grant_accesses = join_effective_grants(
        last_accesses, grants, group_members, ["securable"]
    )
    used_grants = grant_accesses.filter(
        F.col("last_ms") >= first_ms_from(F.col("first_granted_at"))
    ).select("securable", "principal")
    unused_grants = grants.join(
        used_grants.distinct(), ["securable", "principal"], "anti"
    )
    group_sizes = (
        account_memberships(group_members)
        .groupBy(F.col("group_name").alias("principal"))
        .count()
    )
    return skew_join(unused_grants, group_sizes, "principal", "left").select(
        *grants.columns, F.coalesce("count", F.lit(0)).alias("direct_members")
    )


def find_grants_missing_usage(
    grant_log: DataFrame, group_members: DataFrame, securables: DataFrame
) -> DataFrame:
    """Return users who have a grant on a table or view but lack USAGE on its database or catalog.

    The check runs per user and database, and tables are joined back only for users who fail it. Principals
    with direct USAGE on both parents are excluded without expanding their members.
    """
    grants = issued_grants(grant_log)
    usage_grants = materialize(
        filter_grants_by_privilege(grants, ["USAGE"])
        .select("principal", "securable")
        .distinct()
    )
    distinct_grants = grants.select("principal", "securable").distinct()
    table_grants = skew_join(distinct_grants, _table_parents(securables), "securable")
    for parent in ("database", "catalog"):
        parent_usage = usage_grants.select(
            "principal",
            F.col("securable").alias(parent),
            F.lit(True).alias(f"uses_{parent}"),
        )
        table_grants = skew_join(
            table_grants, parent_usage, ["principal", parent], "left"
        )
    candidate_grants = materialize(
        table_grants.filter(
            F.col("uses_database").isNull() | F.col("uses_catalog").isNull()
        )
    )

    user_principals = account_memberships(group_members).union(
        candidate_grants.select("principal", "principal").distinct()
    )
    user_principals = user_principals.toDF("email", "principal").filter(
        is_user(F.col("email"))
    )
    grant_namespaces = candidate_grants.select(
        "principal", F.struct("database", "catalog").alias("place"), "securable"
    )
    user_namespaces = materialize(
        fan_out_join(
            user_principals, grant_namespaces.drop("securable").distinct(), "principal"
        )
    )

    requirements = user_namespaces.select("email", "place").distinct()
    requirements = requirements.withColumn(
        "securable", F.explode(F.array("place.database", "place.catalog"))
    )

    def has_usage(parent: str) -> Column:
        has_grant = F.col("principal").isNotNull() & F.col("securable").eqNullSafe(
            F.col("place")[parent]
        )
        return F.bool_or(has_grant).alias(f"has_{parent}_usage")

    missing_usage = (
        join_effective_grants(requirements, usage_grants, group_members, ["securable"])
        .unionByName(user_namespaces.select("email", "place"), allowMissingColumns=True)
        .groupBy("email", "place")
        .agg(has_usage("database"), has_usage("catalog"))
        .filter(~(F.col("has_database_usage") & F.col("has_catalog_usage")))
    )
    findings = fan_out_join(
        skew_join(user_namespaces, missing_usage, ["email", "place"]),
        grant_namespaces,
        ["principal", "place"],
    )
    return findings.select(
        "email", "securable", "has_database_usage", "has_catalog_usage"
    ).distinct()


def _table_parents(securables: DataFrame) -> DataFrame:
    """Return each table and view with its `database` and `catalog`, which are null if missing from the registry."""
    tables = securables.filter(is_table_or_view()).select(
        "securable", F.col("parent_name").alias("database")
    )
    databases = securables.select(
        F.col("securable").alias("database"), F.col("parent_name").alias("catalog")
    )
    return skew_join(tables, databases, "database", "left")
