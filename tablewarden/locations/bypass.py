"""Detect external location grants that expose a table's files to users without the matching table privilege."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import filter_grants_by_privilege, issued_grants
from tablewarden.access.nesting import resolve_users
from tablewarden.locations.storage import registered_folders, with_location
from tablewarden.operators.joins import fan_out_join, skew_join
from tablewarden.operators.sets import union_sizes
from tablewarden.scratch import materialize


def find_tables_exposed_by_file_access(
    securables: DataFrame, grant_log: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return each exposed table with the number of users who can read or write its files but not the table itself.

    The count is the users with file or table access minus the users with table access. Both terms are cardinalities
    of unions of groups, which avoids joining each table to every user.
    """
    tables = registered_folders(securables, "TABLE").selectExpr(
        "securable AS table_name", "folder AS directory"
    )
    tables = materialize(
        with_location(tables, securables).select("table_name", "location_name").dropna()
    )
    file_grants = fan_out_join(
        tables,
        _read_write_grants(grant_log, "location_name", "READ FILES", "WRITE FILES"),
        "location_name",
    )
    file_grants = materialize(file_grants.select("table_name", "writes", "principal"))
    table_grants = _read_write_grants(grant_log, "table_name", "SELECT", "MODIFY")
    table_grants = materialize(
        skew_join(
            table_grants,
            file_grants.drop("principal").distinct(),
            ["table_name", "writes"],
            "semi",
        )
    )

    all_grants = file_grants.unionByName(table_grants).distinct()
    signed_grants = all_grants.withColumn("sign", F.lit(1)).unionByName(
        table_grants.withColumn("sign", F.lit(-1))
    )
    sets_by_key = signed_grants.select(
        F.struct("table_name", "writes", "sign").alias("key"),
        F.col("principal").alias("set"),
    )
    users = resolve_users(all_grants, group_members).selectExpr(
        "principal AS set", "email AS element"
    )
    signed_size = F.col("key.sign") * F.col("size")
    counts = (
        union_sizes(sets_by_key, users)
        .groupBy("key.table_name")
        .agg(
            F.sum(F.when(F.col("key.writes"), 0).otherwise(signed_size)).alias(
                "bypass_readers"
            ),
            F.sum(F.when(F.col("key.writes"), signed_size).otherwise(0)).alias(
                "bypass_writers"
            ),
        )
    )
    return tables.join(
        counts.filter("bypass_readers > 0 OR bypass_writers > 0"), "table_name"
    )


def _read_write_grants(
    grant_log: DataFrame,
    securable_alias: str,
    read_privilege: str,
    write_privilege: str,
) -> DataFrame:
    grants = filter_grants_by_privilege(
        issued_grants(grant_log), [read_privilege, write_privilege]
    )
    is_write = (F.col("privilege") == write_privilege).alias("writes")
    return grants.select(
        F.col("securable").alias(securable_alias), is_write, "principal"
    ).distinct()
