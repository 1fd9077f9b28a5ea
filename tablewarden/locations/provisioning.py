"""Provision external locations for storage that no existing location covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.catalogs import register_objects, registry_table
from tablewarden.functions.text import sanitize_identifier
from tablewarden.locations.path_access import FILE_PRIVILEGES
from tablewarden.locations.storage import EXTERNAL_LOCATION, classify_directories
from tablewarden.schemas import SECURABLES
from tablewarden.scratch import materialize
from tablewarden.sources.warehouse import Warehouse


def provision_locations(
    warehouse: Warehouse, storage_listing: DataFrame, owner: str
) -> DataFrame:
    """Register a location for each bucket with uncovered files, and return the new locations.

    `owner` gets ownership and read/write file privileges. Idempotent: a rerun finds no uncovered files.
    """
    securables = registry_table(warehouse).create(SECURABLES).read()
    new_locations = materialize(find_missing_locations(storage_listing, securables))
    new_securables = new_locations.select(
        F.col("location_name").alias("securable"),
        F.lit(EXTERNAL_LOCATION).alias("securable_type"),
        F.col("credential_name").alias("parent_name"),
        F.lit(owner).alias("first_owner"),
        F.col("url").alias("storage_url"),
    )
    register_objects(warehouse, new_securables, owner, FILE_PRIVILEGES.values())
    return new_locations


def find_missing_locations(
    storage_listing: DataFrame, securables: DataFrame
) -> DataFrame:
    """Propose one location per bucket with uncovered files, with the file count and bytes it would cover.

    Each reuses the alphabetically first credential among its bucket's existing locations, or null if there is none.
    Names are suffixed with a hash of the URL, because different buckets can sanitize to the same identifier.
    """
    uncovered = (
        classify_directories(storage_listing, securables)
        .filter(F.col("location_name").isNull())
        .groupBy(_bucket_url(F.col("directory")).alias("url"))
        .agg(F.sum("files").alias("files"), F.sum("total_bytes").alias("total_bytes"))
        .dropna(subset="url")
    )
    credentials = (
        securables.filter(F.col("securable_type") == EXTERNAL_LOCATION)
        .groupBy(_bucket_url(F.col("storage_url")).alias("url"))
        .agg(F.min("parent_name").alias("credential_name"))
    )
    name = F.concat(
        F.lit("ext_"),
        sanitize_identifier(F.col("url")),
        F.substring(F.sha1("url"), 1, 8),
    )
    return uncovered.join(credentials, "url", "left").select(
        name.alias("location_name"), "url", "credential_name", "files", "total_bytes"
    )


def _bucket_url(path: Column) -> Column:
    """Extract `scheme://bucket/` from a path, or null if the path isn't a URL."""
    bucket = F.regexp_extract(path, r"\A[^/]+://[^/]+", 0)
    return F.when(bucket != "", F.concat(bucket, F.lit("/")))
