"""Direct group memberships and the grants inherited through them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import GRANT_COLUMNS
from tablewarden.names import ALL_STAFF, ANALYST_GROUP_PREFIX
from tablewarden.operators.joins import fan_out_join, skew_join
from tablewarden.operators.mutations import insert_missing
from tablewarden.schemas import GROUP_MEMBERS
from tablewarden.scratch import materialize_unless_scan, make_broadcastable
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

# Maximum number of groups collected into an array per user. Above this threshold, memberships are joined as rows.
MANY_GROUPS = 100


def members_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("group_members")


def add_member(
    table: StoredTable, member: str, group: str, scope: str = "account"
) -> None:
    """Add a user or group to `group` if it is not already a member."""
    membership = create_literal_df(table.spark, [(member, group, scope)], GROUP_MEMBERS)
    insert_missing(table, membership, membership.columns)


def account_memberships(group_members: DataFrame) -> DataFrame:
    """Return the distinct direct account-level memberships as `member_name` and `group_name`."""
    memberships = group_members.filter(F.col("group_scope") == "account")
    return memberships.select("member_name", "group_name").dropna().distinct()


def get_staff_members(group_members: DataFrame) -> DataFrame:
    """Return the `member_name` of each direct member of the all-staff group."""
    return (
        account_memberships(group_members)
        .filter(F.col("group_name") == ALL_STAFF)
        .select("member_name")
    )


def analyst_group(country: Column) -> Column:
    return F.concat(F.lit(ANALYST_GROUP_PREFIX), country)


def is_member(
    group_members: DataFrame, user: str, group: str, scope: str = "account"
) -> Column:
    """Return a scalar subquery that checks whether `user` is a direct member of `group`."""
    condition = (
        (F.col("member_name") == user)
        & (F.col("group_name") == group)
        & (F.col("group_scope") == scope)
    )
    return group_members.filter(condition).select(F.count("*") > 0).scalar()


def with_membership_flags(
    rows: DataFrame, group_members: DataFrame, user: str
) -> DataFrame:
    """Add `in_workspace_group` and `in_account_group` flags for direct membership of `user` in each `group_name`."""
    scopes = {"in_workspace_group": "workspace", "in_account_group": "account"}
    user_groups = (
        group_members.filter(F.col("member_name") == user)
        .groupBy("group_name")
        .agg(
            *(
                F.bool_or(F.col("group_scope") == scope).alias(flag)
                for flag, scope in scopes.items()
            )
        )
    )
    flags = (F.coalesce(flag, F.lit(False)).alias(flag) for flag in scopes)
    return skew_join(
        rows, make_broadcastable(user_groups), "group_name", "left"
    ).select(*rows.columns, *flags)


def resolve_privileges(grants: DataFrame, group_members: DataFrame) -> DataFrame:
    """Return each user's or group's effective privileges, granted directly or inherited through direct membership."""
    grants = grants.select(GRANT_COLUMNS).distinct()
    memberships = account_memberships(group_members).toDF("holder", "principal")
    inherited_grants = fan_out_join(memberships, grants, "principal").withColumn(
        "is_direct", F.lit(False)
    )
    direct_grants = grants.withColumns(
        {"holder": F.col("principal"), "is_direct": F.lit(True)}
    )
    return (
        direct_grants.unionByName(inherited_grants)
        .groupBy("holder", "securable_type", "securable", "privilege")
        .agg(
            F.bool_or("is_direct").alias("is_direct"),
            F.count_if(~F.col("is_direct")).alias("via_groups"),
        )
    )


def join_effective_grants(
    requirements: DataFrame,
    grants: DataFrame,
    group_members: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Join `requirements` to `grants` on `join_keys`, keeping the grants that apply to each row's `email`.

    A grant applies if its `principal` is the user or a group the user directly belongs to. Grants are never
    expanded per group member, which would produce objects times users rows for an all-staff group. Instead, each
    requirement is expanded to its user's few principals. For the rare user in more than `MANY_GROUPS` groups,
    the join order is reversed: the object's grants are joined first, then filtered by membership.
    """
    memberships = (
        account_memberships(group_members)
        .toDF("email", "principal")
        .filter(F.col("email") != F.col("principal"))
    )
    skewed_users = (
        memberships.groupBy("email")
        .count()
        .filter(F.col("count") > MANY_GROUPS)
        .select("email")
    )
    if skewed_users.isEmpty():
        return _join_by_principal(requirements, grants, memberships, join_keys)
    requirements = materialize_unless_scan(requirements)
    grants = materialize_unless_scan(grants)
    skewed_users = make_broadcastable(skewed_users)
    matched_grants = _join_by_principal(
        requirements,
        grants,
        skew_join(memberships, skewed_users, "email", "anti"),
        join_keys,
    )
    skewed_memberships = skew_join(memberships, skewed_users, "email", "semi")
    group_grants = skew_join(
        grants, skewed_memberships.select("principal").distinct(), "principal", "semi"
    )
    candidate_grants = fan_out_join(
        skew_join(requirements, skewed_users, "email", "semi"), group_grants, join_keys
    )
    return matched_grants.unionByName(
        skew_join(candidate_grants, skewed_memberships, ["email", "principal"], "semi")
    )


def _join_by_principal(
    requirements: DataFrame,
    grants: DataFrame,
    memberships: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Join requirements to their users' direct and group grants. Expects at most `MANY_GROUPS` memberships per user."""
    user_groups = memberships.groupBy("email").agg(
        F.collect_list("principal").alias("_groups")
    )
    principals = F.array_append(F.coalesce("_groups", F.array()), F.col("email"))
    candidates = (
        skew_join(requirements, user_groups, "email", "left")
        .withColumn("principal", F.explode(principals))
        .drop("_groups")
    )
    return skew_join(candidates, grants, ["principal", *join_keys])
