"""Parse, query and store grants, normalized to one row per object, principal and privilege."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.names import ALL_PRIVILEGES
from tablewarden.operators.mutations import insert_missing
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse


class Grant(NamedTuple):
    securable_type: str
    securable: str
    principal: str
    privilege: str


GRANT_COLUMNS = list(Grant._fields)


def issued_grants(grant_log: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each GRANT statement into one row per distinct privilege, with the statement's `issued_at`.

    If `keep_empty` is true, a statement with no privileges produces one row with a null `privilege`.
    """
    explode = F.explode_outer if keep_empty else F.explode
    privileges = F.split(F.trim(F.upper("privilege_list")), " *, *")
    return grant_log.filter(
        (F.col("verb") == "GRANT") & F.col("principal").isNotNull()
    ).select(
        "securable_type",
        "securable",
        "principal",
        explode(F.array_remove(F.array_distinct(privileges), "")).alias("privilege"),
        "issued_at",
    )


def summarize_grants(grant_log: DataFrame) -> DataFrame:
    """Return each distinct grant with its earliest issue time and statement count."""
    return (
        issued_grants(grant_log)
        .groupBy(GRANT_COLUMNS)
        .agg(
            F.min("issued_at").alias("first_granted_at"),
            F.count("*").alias("statements"),
        )
    )


def get_object_grants(
    grants: DataFrame, securable_type: str, securable: str
) -> DataFrame:
    """Return the distinct principal-privilege pairs for an object, without expanding groups."""
    matches_object = (F.col("securable_type") == securable_type) & (
        F.col("securable") == securable
    )
    return grants.filter(matches_object).select("principal", "privilege").distinct()


def filter_grants_by_privilege(
    grants: DataFrame, privileges: Collection[str]
) -> DataFrame:
    """The grants that give one of `privileges`, with `ALL PRIVILEGES` spelled out as each of them."""
    expanded_privileges = F.when(
        F.col("privilege") == ALL_PRIVILEGES, F.lit(list(privileges))
    ).otherwise(F.array("privilege"))
    return grants.filter(
        F.col("privilege").isin(*privileges, ALL_PRIVILEGES)
    ).withColumn("privilege", F.explode(expanded_privileges))


def is_table_or_view() -> Column:
    return F.col("securable_type").isin("TABLE", "VIEW")


def grants_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("grants")


def record_grants(warehouse: Warehouse, grants: DataFrame | Iterable[Grant]) -> None:
    """Idempotently insert grants into the warehouse's grants table."""
    if isinstance(grants, DataFrame):
        grants_df = grants.select(GRANT_COLUMNS).distinct()
    else:
        grants_df = create_literal_df(
            warehouse.spark,
            set(grants),
            ", ".join(f"{name} string" for name in GRANT_COLUMNS),
        )
    insert_missing(grants_table(warehouse), grants_df, GRANT_COLUMNS)


def build_object_grants(
    objects: DataFrame, principal: str, privileges: Collection[str]
) -> DataFrame:
    """Build grants of `privileges` to `principal` for each (`securable_type`, `securable`) row in `objects`."""
    return objects.select(
        "securable_type",
        "securable",
        F.lit(principal).alias("principal"),
        F.explode(F.lit(list(privileges))).alias("privilege"),
    )
