"""Match a storage listing against the folders of registered locations and tables.

Both sides are reduced before the join: files are aggregated by directory, and securables are deduplicated by folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import as_folder, parent_folder
from tablewarden.operators.folders import join_covering_folders
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize

EXTERNAL_LOCATION = "EXTERNAL LOCATION"
STORAGE_CREDENTIAL = "STORAGE CREDENTIAL"
SMALL_FILE_BYTES = 32 * 2**20


def registered_folders(securables: DataFrame, *types: str) -> DataFrame:
    """Return the `folder` of each securable of the given types, skipping those without one."""
    matches = securables.filter(F.col("securable_type").isin(*types))
    return matches.select(
        "securable", "securable_type", as_folder(F.col("storage_url")).alias("folder")
    ).dropna()


def deduplicate_registered_folders(securables: DataFrame, *types: str) -> DataFrame:
    """Deduplicate `registered_folders` by type and folder, keeping the first securable by name."""
    folders = registered_folders(securables, *types)
    return folders.groupBy("securable_type", "folder").agg(
        F.min("securable").alias("securable")
    )


def innermost_location(among: Column | bool = True) -> Column:
    """Aggregate covering folders to the location with the longest prefix match, breaking ties by name."""
    is_candidate = (F.col("securable_type") == EXTERNAL_LOCATION) & among
    return F.min(F.when(is_candidate, F.struct(-F.length("folder"), "securable")))[
        "securable"
    ]


def with_location(df: DataFrame, securables: DataFrame) -> DataFrame:
    """Add `location_name`, the innermost location covering each row's `directory`, or null if there is none."""
    folders = deduplicate_registered_folders(securables, EXTERNAL_LOCATION)
    matches = join_covering_folders(
        df.select("directory").distinct(), "directory", folders
    )
    locations = matches.groupBy("directory").agg(
        innermost_location().alias("location_name")
    )
    return skew_join(df, locations, "directory", "left")


def directory_totals(storage_listing: DataFrame) -> DataFrame:
    """Aggregate the listing into a `files` count and `total_bytes` per `directory`."""
    return materialize(_files(storage_listing).groupBy("directory").agg(*_totals()))


def classify_directories(
    storage_listing: DataFrame, securables: DataFrame
) -> DataFrame:
    """Return each `directory` with its `files` count, `total_bytes`, `location_name` and `in_table` flag."""
    directories = directory_totals(storage_listing)
    folders = deduplicate_registered_folders(securables, EXTERNAL_LOCATION, "TABLE")
    matches = join_covering_folders(
        directories.select("directory"), "directory", folders
    )
    classifications = matches.groupBy("directory").agg(
        innermost_location().alias("location_name"),
        F.bool_or(F.col("securable_type") == "TABLE").alias("in_table"),
    )
    return directories.join(classifications, "directory", "left").fillna(False)


def usage_per_location(storage_listing: DataFrame, securables: DataFrame) -> DataFrame:
    """Sum files and bytes per external location (null if uncovered), with subtotals for files outside any table."""

    def sum_outside_tables(metric: str) -> Column:
        return F.sum(F.when(F.col("in_table"), 0).otherwise(F.col(metric)))

    return (
        classify_directories(storage_listing, securables)
        .groupBy("location_name")
        .agg(
            F.sum("files").alias("files"),
            F.sum("total_bytes").alias("total_bytes"),
            sum_outside_tables("files").alias("loose_files"),
            sum_outside_tables("total_bytes").alias("loose_bytes"),
        )
    )


def tables_with_small_files(
    storage_listing: DataFrame,
    securables: DataFrame,
    threshold_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Return compaction candidates: tables with at least two files smaller than `threshold_bytes`."""
    small_file_count = F.count_if(F.col("size_bytes") < threshold_bytes).alias(
        "small_files"
    )
    directories = (
        _files(storage_listing).groupBy("directory").agg(small_file_count, *_totals())
    )
    tables = registered_folders(securables, "TABLE")
    metrics = ["files", "small_files", "total_bytes"]
    candidate_folders = (
        join_covering_folders(
            directories, "directory", tables.select("folder").distinct()
        )
        .groupBy("folder")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .filter(F.col("small_files") >= 2)
    )
    return skew_join(tables, candidate_folders, "folder").select(
        F.col("securable").alias("table_name"), *metrics
    )


def _files(storage_listing: DataFrame) -> DataFrame:
    path = F.col("entry_path")
    return storage_listing.filter(~path.endswith("/")).withColumn(
        "directory", parent_folder(path)
    )


def _totals() -> list[Column]:
    return [
        F.count("*").alias("files"),
        F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
    ]
