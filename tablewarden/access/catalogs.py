"""Summarize registered catalogs and provision a personal catalog for each user with a home folder."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import (
    build_object_grants,
    is_table_or_view,
    record_grants,
)
from tablewarden.access.owners import with_current_owner
from tablewarden.functions.text import home_folder_user, user_identifier
from tablewarden.functions.times import utc_now
from tablewarden.names import ALL_STAFF, HOME_FOLDERS
from tablewarden.operators.joins import skew_join
from tablewarden.operators.mutations import find_unmatched_rows
from tablewarden.schemas import SECURABLES
from tablewarden.scratch import materialize
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse


def registry_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("securables")


def register_objects(
    warehouse: Warehouse,
    objects: DataFrame,
    principal: str,
    privileges: Collection[str],
) -> None:
    """Register objects whose names are not yet in the registry, and grant `privileges` on them to `principal`."""
    registry = registry_table(warehouse).create(SECURABLES)
    new_objects = find_unmatched_rows(objects, registry.read(), ["securable"])
    # Write grants first: a retry after an interruption skips objects that are already registered.
    record_grants(warehouse, build_object_grants(new_objects, principal, privileges))
    registry.append(new_objects.withColumn("created_at", utc_now()))


def summarize_catalogs(securables: DataFrame, grant_log: DataFrame) -> DataFrame:
    """Return each catalog's owner and object counts. `untagged` counts tables and views never scanned for PII."""
    securable_type = F.col("securable_type")
    metrics = {
        "tables": securable_type == "TABLE",
        "views": securable_type == "VIEW",
        "untagged": F.col("pii_columns").isNull(),
    }
    per_database = (
        securables.filter(is_table_or_view())
        .groupBy(F.col("parent_name").alias("securable"))
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )
    per_catalog = (
        securables.filter(securable_type == "DATABASE")
        .join(per_database, "securable", "left")
        .groupBy(F.col("parent_name").alias("catalog_name"))
        .agg(
            F.count("*").alias("databases"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    return (
        with_current_owner(securables.filter(securable_type == "CATALOG"), grant_log)
        .select(F.col("securable").alias("catalog_name"), "owner_name")
        .join(per_catalog, "catalog_name", "left")
        .fillna(0)
    )


def provision_user_catalogs(
    warehouse: Warehouse,
    storage_listing: DataFrame,
    prefix: str = "demos_",
    database: str = "acl",
) -> DataFrame:
    """Register and share missing personal catalogs, and return the user-to-catalog mapping.

    Different user names can map to the same catalog name; `users_sharing` identifies these collisions.
    """
    users = (
        storage_listing.filter(F.col("entry_path").startswith(HOME_FOLDERS))
        .select(home_folder_user(F.col("entry_name")).alias("user_name"))
        .distinct()
        .withColumn(
            "catalog_name", F.concat(F.lit(prefix), user_identifier(F.col("user_name")))
        )
    )
    requested_catalogs = users.groupBy("catalog_name").agg(
        F.count("*").alias("users_sharing")
    )
    catalogs = provision_catalogs(warehouse, requested_catalogs, database)
    return skew_join(users, catalogs, "catalog_name").select(
        "user_name", "catalog_name", "existed", "users_sharing"
    )


def provision_catalogs(
    warehouse: Warehouse, requested_catalogs: DataFrame, database: str
) -> DataFrame:
    """Ensure each distinct `catalog_name` is registered and contains `database`, and add an `existed` column.

    The all-staff group gets CREATE and USAGE on new objects and owns the new databases. Names already used by
    another securable type are skipped.
    """
    registered = registry_table(warehouse).create(SECURABLES).read()
    registered_types = registered.select(
        F.col("securable").alias("catalog_name"), F.col("securable_type").alias("_kind")
    )
    catalogs = materialize(
        requested_catalogs.join(registered_types, "catalog_name", "left")
    )

    name = F.col("catalog_name")
    entries = F.array(
        _registry_entry(name, "CATALOG", parent=F.lit(None), owner=F.current_user()),
        _registry_entry(
            F.concat(name, F.lit(f".{database}")),
            "DATABASE",
            parent=name,
            owner=F.lit(ALL_STAFF),
        ),
    )
    eligible_catalogs = catalogs.filter(
        F.coalesce("_kind", F.lit("CATALOG")) == "CATALOG"
    )
    register_objects(
        warehouse,
        eligible_catalogs.select(F.inline(entries)),
        ALL_STAFF,
        ["CREATE", "USAGE"],
    )
    return catalogs.select(
        *requested_catalogs.columns,
        F.col("_kind").eqNullSafe("CATALOG").alias("existed"),
    )


def _registry_entry(
    name: Column, securable_type: str, parent: Column, owner: Column
) -> Column:
    return F.struct(
        name.alias("securable"),
        F.lit(securable_type).alias("securable_type"),
        parent.cast("string").alias("parent_name"),
        owner.alias("first_owner"),
    )
