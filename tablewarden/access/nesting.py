"""Resolve nested group memberships and inherited access, supporting arbitrary depth and cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import filter_grants_by_privilege, is_table_or_view
from tablewarden.access.groups import account_memberships, get_staff_members
from tablewarden.functions.text import is_user
from tablewarden.operators.graph.paths import (
    shortest_path_lengths,
    reachable,
    reverse_edges,
    transitive_closure,
)
from tablewarden.operators.joins import fan_out_join, skew_join
from tablewarden.operators.sets import union_sizes
from tablewarden.scratch import materialize


def resolve_nested_memberships(group_members: DataFrame) -> DataFrame:
    """Return each principal's direct and transitive group memberships, with the shortest path length as `depth`."""
    edges, group_edges = _membership_edges(group_members)
    ancestors = transitive_closure(group_edges).toDF("dst", "group_name", "depth")
    indirect_paths = fan_out_join(edges, ancestors, "dst").selectExpr(
        "src", "group_name", "depth + 1 AS depth"
    )
    return (
        indirect_paths.union(edges.withColumn("depth", F.lit(1)))
        .filter(F.col("src") != F.col("group_name"))
        .groupBy(F.col("src").alias("member_name"), "group_name")
        .agg(F.min("depth").alias("depth"))
    )


def get_active_principals(group_members: DataFrame) -> DataFrame:
    """Return each active `principal`: staff users and every group that contains one, directly or transitively."""
    edges, group_edges = _membership_edges(group_members)
    users = (
        get_staff_members(group_members)
        .filter(is_user(F.col("member_name")))
        .toDF("src")
    )
    direct_groups = skew_join(edges, users, "src", "semi").select(
        F.col("dst").alias("node")
    )
    return (
        reachable(group_edges, direct_groups)
        .select("node")
        .union(users)
        .distinct()
        .toDF("principal")
    )


def resolve_members(principals: DataFrame, group_members: DataFrame) -> DataFrame:
    """Expand each `principal` to itself and every direct or transitive `member`, with the minimum `depth`."""
    edges, group_edges = _membership_edges(group_members)
    subgroups = shortest_path_lengths(
        reverse_edges(group_edges),
        principals.select(F.col("principal").alias("origin")).distinct(),
    )
    members = fan_out_join(edges.toDF("member", "node"), subgroups, "node").selectExpr(
        "member", "origin", "depth + 1"
    )
    return (
        subgroups.selectExpr("node AS member", "origin AS principal", "depth")
        .union(members)
        .groupBy("member", "principal")
        .agg(F.min("depth").alias("depth"))
    )


def resolve_users(principals: DataFrame, group_members: DataFrame) -> DataFrame:
    """Return only the users from `resolve_members`, with `member` renamed to `email`."""
    return (
        resolve_members(principals, group_members)
        .withColumnRenamed("member", "email")
        .filter(is_user(F.col("email")))
    )


def resolve_access_paths(grants: DataFrame, group_members: DataFrame) -> DataFrame:
    """Resolve grants, given as distinct (`principal`, `privilege`) rows, to users and their access paths.

    `granted_to` is the nearest principal that gives a user the privilege, `depth` membership hops away. `routes`
    counts all such principals; the grant must be revoked from all of them for the user to lose the privilege.
    """
    nearest = F.min(F.struct("depth", "principal"))
    return (
        skew_join(resolve_users(grants, group_members), grants, "principal")
        .groupBy("email", "privilege")
        .agg(
            nearest["principal"].alias("granted_to"),
            F.min("depth").alias("depth"),
            F.count("*").alias("routes"),
        )
    )


def count_table_users(
    securables: DataFrame, grants: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Count the distinct users who can read or modify each table and view, including through nested groups.

    `indirect_readers` counts users whose read access comes only from a nested group membership.
    """
    tables = securables.filter(is_table_or_view()).select("securable")
    read_write_grants = (
        filter_grants_by_privilege(grants, ["SELECT", "MODIFY"])
        .select("securable", "principal", "privilege")
        .distinct()
    )

    self_memberships = read_write_grants.select(
        "principal", "principal", F.lit(0)
    ).distinct()
    memberships = (
        resolve_nested_memberships(group_members)
        .union(self_memberships)
        .filter(is_user(F.col("member_name")))
    )
    # Build two user sets per principal: all users who hold its grants, and only the direct ones (depth <= 1).
    member_direct_flag = F.explode(
        F.array_distinct(F.array(F.lit(False), F.col("depth") <= 1))
    )
    user_sets = memberships.withColumn("closely", member_direct_flag).select(
        F.struct(F.col("group_name").alias("principal"), "closely").alias("set"),
        F.col("member_name").alias("element"),
    )
    grant_direct_flag = F.explode(
        F.array_distinct(F.array(F.lit(False), F.col("privilege") == "SELECT"))
    )
    sets_by_key = read_write_grants.withColumn("closely", grant_direct_flag).select(
        F.struct("securable", "privilege", "closely").alias("key"),
        F.struct("principal", "closely").alias("set"),
    )

    def count_users(privilege: str, direct_only: bool = False) -> Column:
        condition = (F.col("privilege") == privilege) & (
            F.col("closely") == direct_only
        )
        return F.sum(F.when(condition, F.col("size")).otherwise(0))

    counts = (
        union_sizes(sets_by_key, user_sets)
        .select("key.*", "size")
        .groupBy("securable")
        .agg(
            count_users("SELECT").alias("readers"),
            count_users("MODIFY").alias("writers"),
            (count_users("SELECT") - count_users("SELECT", direct_only=True)).alias(
                "indirect_readers"
            ),
        )
    )
    return tables.join(counts, "securable", "left").fillna(0)


def _membership_edges(group_members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all member-to-group edges and the subset of group-to-group edges.

    Most members are users, which are leaf nodes, so traversals iterate over the group edges and join users last.
    """
    edges = materialize(account_memberships(group_members).toDF("src", "dst"))
    groups = edges.select(F.col("dst").alias("src")).distinct()
    return edges, skew_join(edges, groups, "src", "semi")
