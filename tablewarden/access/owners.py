"""Ownership tracking for governed objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.nesting import get_active_principals
from tablewarden.functions.text import is_user
from tablewarden.functions.times import utc_now
from tablewarden.operators.joins import skew_join
from tablewarden.operators.mutations import upsert
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

OWNER_COLUMNS = ["securable", "securable_type", "owner_name", "owner_since", "changes"]


def with_current_owner(securables: DataFrame, grant_log: DataFrame) -> DataFrame:
    """Add `owner_name` and `owner_since` from each object's latest ownership change, and a count of `changes`."""
    owner_changes = (
        grant_log.filter((F.col("verb") == "OWNER") & F.col("principal").isNotNull())
        .groupBy("securable")
        .agg(
            F.max(F.struct("issued_at", "statement_id", "principal")).alias("last"),
            F.count("*").alias("changes"),
        )
    )
    return securables.join(owner_changes, "securable", "left").select(
        *securables.columns,
        F.coalesce("last.principal", "first_owner").alias("owner_name"),
        F.coalesce("last.issued_at", "created_at").alias("owner_since"),
        F.coalesce("changes", F.lit(0)).alias("changes"),
    )


def find_orphaned_objects(
    securables: DataFrame, grant_log: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return objects that no staff member owns, directly or through groups at any depth, with the `reason`."""
    owner = F.col("owner_name")
    active_principals = (
        get_active_principals(group_members).toDF("owner_name").filter(owner != "")
    )
    reason = F.when(is_user(owner), "owner not on the staff").when(
        owner != "", "group without staff"
    )
    orphans = skew_join(
        with_current_owner(securables, grant_log),
        active_principals,
        "owner_name",
        "anti",
    )
    return orphans.select(
        "securable",
        "securable_type",
        "owner_name",
        reason.otherwise("no owner").alias("reason"),
    )


def owners_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("owners")


def set_owner(
    warehouse: Warehouse, securable_type: str, securable: str, owner: str
) -> None:
    """Upsert an object's `owner` into the warehouse's owners table, effective immediately."""
    table = owners_table(warehouse)
    previous_change_count = F.lit(None)
    if table.exists():
        previous_change_count = (
            table.read()
            .filter(F.col("securable") == securable)
            .select(F.max("changes"))
            .scalar()
        )
    owner_update = create_literal_df(
        warehouse.spark,
        [(securable, securable_type, owner)],
        "securable string, securable_type string, owner_name string",
    ).withColumns(
        {
            "owner_since": utc_now(),
            "changes": F.coalesce(previous_change_count, F.lit(0)).cast("bigint") + 1,
        }
    )
    upsert(table, owner_update, ["securable"])
