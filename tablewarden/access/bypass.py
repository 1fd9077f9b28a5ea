"""Detect grants that let analysts bypass the masked view and read its unmasked source data or a downstream copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import filter_grants_by_privilege, issued_grants
from tablewarden.access.nesting import resolve_members
from tablewarden.access.views import masks
from tablewarden.audit.events import deduplicate_events, is_successful, table_requests
from tablewarden.customers.masking import PII_COLUMNS
from tablewarden.lineage.reach import find_unmasked_copies
from tablewarden.names import CUSTOMER_TABLE
from tablewarden.operators.joins import fan_out_join, skew_join
from tablewarden.scratch import materialize


def find_masking_bypasses(
    permissions: DataFrame,
    lineage_log: DataFrame,
    grant_log: DataFrame,
    group_members: DataFrame,
    audit_events: DataFrame,
) -> DataFrame:
    """Return one row per analyst with only masked permissions and unmasked PII table on which they have SELECT.

    `exposed_columns` counts the table's unmasked PII columns; `requests` counts the analyst's successful requests for it.
    """
    analysts = permissions.groupBy(F.col("analyst_email").alias("email")).agg(
        F.bool_and(masks()).alias("is_masked")
    )
    unmasked_columns = find_unmasked_copies(lineage_log, CUSTOMER_TABLE, PII_COLUMNS)
    exposed_tables = unmasked_columns.groupBy("table_name").agg(
        F.count("*").alias("exposed_columns")
    )
    select_grants = filter_grants_by_privilege(
        issued_grants(grant_log), ["SELECT"]
    ).selectExpr("securable AS table_name", "principal")
    pii_grants = materialize(
        skew_join(select_grants, exposed_tables, "table_name").distinct()
    )
    members = resolve_members(pii_grants, group_members).withColumnRenamed(
        "member", "email"
    )
    masked_grantees = skew_join(members, analysts.filter("is_masked"), "email", "semi")
    bypasses = (
        fan_out_join(masked_grantees, pii_grants, "principal")
        .select("email", "table_name", "exposed_columns")
        .distinct()
    )
    requests = deduplicate_events(
        table_requests(audit_events).filter(is_successful()), "email", "table_name"
    )
    request_counts = requests.groupBy("email", "table_name").agg(
        F.count("*").alias("requests")
    )
    return bypasses.join(request_counts, ["email", "table_name"], "left").fillna(0)
