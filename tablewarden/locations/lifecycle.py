"""Create, rename and drop individual external locations in a warehouse's registry.

Grants and owners are updated first and the registry last, which makes each operation idempotent: a retry completes
an interrupted change and is a no-op after a completed one. Only metadata changes, never data files or tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.catalogs import registry_table
from tablewarden.access.grants import (
    GRANT_COLUMNS,
    Grant,
    grants_table,
    issued_grants,
    record_grants,
)
from tablewarden.access.owners import (
    OWNER_COLUMNS,
    owners_table,
    set_owner,
    with_current_owner,
)
from tablewarden.functions.times import utc_now
from tablewarden.locations.path_access import FILE_PRIVILEGES
from tablewarden.locations.storage import (
    EXTERNAL_LOCATION,
    STORAGE_CREDENTIAL,
    with_location,
)
from tablewarden.names import ALL_STAFF
from tablewarden.operators.mutations import delete_where, update_where
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

_NEW_LOCATION_SCHEMA = (
    "securable string, securable_type string, storage_url string, "
    "parent_name string, comment string, first_owner string"
)


def bootstrap_registry(
    warehouse: Warehouse, securables: DataFrame, grant_log: DataFrame
) -> None:
    """Seed the warehouse's registry, grants and owners tables from the inputs, unless they already exist."""
    registry_table(warehouse).create_as(securables)
    grants_table(warehouse).create_as(
        issued_grants(grant_log, keep_empty=True).select(GRANT_COLUMNS).distinct()
    )
    owners_table(warehouse).create_as(
        with_current_owner(securables, grant_log).select(OWNER_COLUMNS)
    )


def create_location(
    warehouse: Warehouse,
    name: str,
    url: str,
    credential: str,
    comment: str | None = None,
    owner: str = ALL_STAFF,
) -> None:
    """Register a location unless its name is taken. `owner` owns it and its credential, and gets file privileges."""
    if _get_securable_types(warehouse, name):
        return
    record_grants(
        warehouse,
        [
            Grant(EXTERNAL_LOCATION, name, owner, privilege)
            for privilege in FILE_PRIVILEGES.values()
        ],
    )
    set_owner(warehouse, EXTERNAL_LOCATION, name, owner)
    set_owner(warehouse, STORAGE_CREDENTIAL, credential, owner)
    registry = registry_table(warehouse)
    location_df = create_literal_df(
        warehouse.spark,
        [(name, EXTERNAL_LOCATION, url, credential, comment, owner)],
        _NEW_LOCATION_SCHEMA,
    )
    location_df = registry.read([]).unionByName(
        location_df.withColumn("created_at", utc_now()), allowMissingColumns=True
    )
    registry.append(location_df, widen=True)


def rename_location(warehouse: Warehouse, name: str, new_name: str) -> None:
    """Rename a location unless `new_name` is taken, preserving its owner, grants and other properties."""
    if name != new_name and _get_securable_types(warehouse, name, new_name) == {
        name: EXTERNAL_LOCATION
    }:
        for table in _tables_referencing_securables(warehouse):
            update_where(
                table, F.col("securable") == name, {"securable": F.lit(new_name)}
            )


def drop_location(warehouse: Warehouse, name: str) -> None:
    """Delete a location and its owner and grant records. Its files then resolve to the nearest enclosing location."""
    if _get_securable_types(warehouse, name) == {name: EXTERNAL_LOCATION}:
        for table in _tables_referencing_securables(warehouse):
            delete_where(table, F.col("securable") == name)


def current_locations(warehouse: Warehouse, directories: DataFrame) -> DataFrame:
    """Return each registered location with `grantees` and `files` counts, given the output of `directory_totals`."""
    securables = registry_table(warehouse).read()
    comment = (
        F.col("comment")
        if "comment" in securables.columns
        else F.lit(None).cast("string")
    )
    locations = securables.filter(F.col("securable_type") == EXTERNAL_LOCATION).select(
        F.col("securable").alias("location_name"),
        "storage_url",
        F.col("parent_name").alias("credential_name"),
        comment.alias("comment"),
    )
    grants_by_location = (
        grants_table(warehouse)
        .read()
        .groupBy(F.col("securable").alias("location_name"))
    )
    directories_by_location = with_location(directories, securables).groupBy(
        "location_name"
    )
    return (
        locations.join(
            grants_by_location.agg(F.count_distinct("principal").alias("grantees")),
            "location_name",
            "left",
        )
        .join(
            directories_by_location.agg(F.sum("files").alias("files")),
            "location_name",
            "left",
        )
        .fillna(0)
    )


def _get_securable_types(warehouse: Warehouse, *names: str) -> dict[str, str]:
    """Map each name to its securable type, omitting unregistered names."""
    matches = registry_table(warehouse).read().filter(F.col("securable").isin(*names))
    return dict(matches.select("securable", "securable_type").collect())


def _tables_referencing_securables(warehouse: Warehouse) -> list[StoredTable]:
    tables = grants_table(warehouse), owners_table(warehouse), registry_table(warehouse)
    return [table for table in tables if table.exists()]
