"""Describe registered external locations and their storage credentials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.grants import filter_grants_by_privilege, issued_grants
from tablewarden.access.owners import with_current_owner
from tablewarden.locations.path_access import FILE_PRIVILEGES
from tablewarden.locations.storage import (
    EXTERNAL_LOCATION,
    STORAGE_CREDENTIAL,
    deduplicate_registered_folders,
    innermost_location,
    registered_folders,
)
from tablewarden.operators.folders import join_covering_folders
from tablewarden.operators.joins import skew_join


def describe_locations(securables: DataFrame, grant_log: DataFrame) -> DataFrame:
    """Return each external location with its credential, owner and counts of principals with read or write access.

    `enclosed_by` is the nearest enclosing location. `shadowed_by` is another location on the same folder that takes
    precedence, making this location's grants ineffective. Grants on shadowed locations and on locations without a
    URL are excluded from the principal counts.
    """
    folders = registered_folders(securables, EXTERNAL_LOCATION)
    effective_locations = deduplicate_registered_folders(securables, EXTERNAL_LOCATION)
    is_same_folder = F.col("folder") == F.col("own_folder")
    folder_overlaps = (
        join_covering_folders(
            effective_locations.select(F.col("folder").alias("own_folder")),
            "own_folder",
            effective_locations,
        )
        .groupBy("own_folder")
        .agg(
            innermost_location(among=~is_same_folder).alias("enclosed_by"),
            innermost_location(among=is_same_folder).alias("winner"),
        )
    )
    location_overlaps = skew_join(
        folders, folder_overlaps.withColumnRenamed("own_folder", "folder"), "folder"
    )
    return (
        _with_owner(securables, grant_log, EXTERNAL_LOCATION)
        .join(
            location_overlaps.select("securable", "enclosed_by", "winner"),
            "securable",
            "left",
        )
        .join(
            _file_grants(grant_log, effective_locations)
            .groupBy("securable")
            .agg(*_principal_counts()),
            "securable",
            "left",
        )
        .select(
            F.col("securable").alias("location_name"),
            F.col("storage_url").alias("url"),
            F.col("parent_name").alias("credential_name"),
            "owner_name",
            "enclosed_by",
            F.nullif("winner", "securable").alias("shadowed_by"),
            "reading_principals",
            "writing_principals",
        )
        .fillna(0)
    )


def describe_credentials(securables: DataFrame, grant_log: DataFrame) -> DataFrame:
    """Return each storage credential with its owner and counts of its locations and of principals with file access."""
    locations = securables.filter(F.col("securable_type") == EXTERNAL_LOCATION).select(
        "securable", "parent_name"
    )
    usage_counts = (
        skew_join(
            _file_grants(
                grant_log, deduplicate_registered_folders(securables, EXTERNAL_LOCATION)
            ),
            locations,
            "securable",
        )
        .unionByName(locations, allowMissingColumns=True)
        .groupBy(F.col("parent_name").alias("credential_name"))
        .agg(
            F.count_if(F.col("principal").isNull()).alias("locations"),
            *_principal_counts(),
        )
    )
    credentials = _with_owner(securables, grant_log, STORAGE_CREDENTIAL)
    return (
        credentials.select(F.col("securable").alias("credential_name"), "owner_name")
        .join(usage_counts, "credential_name", "left")
        .fillna(0)
    )


def _with_owner(
    securables: DataFrame, grant_log: DataFrame, securable_type: str
) -> DataFrame:
    return with_current_owner(
        securables.filter(F.col("securable_type") == securable_type), grant_log
    )


def _file_grants(grant_log: DataFrame, effective_locations: DataFrame) -> DataFrame:
    """Return the file grants on effective (non-shadowed) locations."""
    grants = filter_grants_by_privilege(
        issued_grants(grant_log), FILE_PRIVILEGES.values()
    )
    return skew_join(
        grants.select("securable", "principal", "privilege"),
        effective_locations,
        "securable",
        "semi",
    )


def _principal_counts() -> list[Column]:
    return [
        F.count_distinct(
            F.when(F.col("privilege") == FILE_PRIVILEGES[operation], F.col("principal"))
        ).alias(name)
        for operation, name in (
            ("READ", "reading_principals"),
            ("READ_WRITE", "writing_principals"),
        )
    ]
