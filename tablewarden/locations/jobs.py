"""Storage location jobs that read a directory of input tables. Jobs that persist data take a warehouse `root`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.access.catalogs import registry_table
from tablewarden.locations import (
    bypass,
    lifecycle,
    path_access,
    provisioning,
    registry,
    storage,
)
from tablewarden.names import DATA_ENGINEERS
from tablewarden.sources.inputs import Inputs
from tablewarden.sources.warehouse import Warehouse


def external_locations_provision(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    owner: str = DATA_ENGINEERS,
) -> DataFrame:
    """Register an external location for each bucket with uncovered files, and grant `owner` access to it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    registry_table(warehouse).create_as(inputs.read("securables"))
    return provisioning.provision_locations(
        warehouse, inputs.read("storage_listing"), owner
    )


def external_location_lifecycle(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    create: str = "loc_customers",
    url: str = "store://lake-core.example/data/acl/",
    credential: str = "cred_core",
    comment: str = "Customer files",
    rename: str = "loc_core",
    new_name: str = "loc_shared",
    drop: str = "loc_customers",
) -> DataFrame:
    """Create, rename and drop an external location, reporting file and grantee counts per location after each step."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    lifecycle.bootstrap_registry(
        warehouse, inputs.read("securables"), inputs.read("grant_log")
    )
    directories = storage.directory_totals(inputs.read("storage_listing"))
    changes = {
        "create": lambda: lifecycle.create_location(
            warehouse, create, url, credential, comment
        ),
        "rename": lambda: lifecycle.rename_location(warehouse, rename, new_name),
        "drop": lambda: lifecycle.drop_location(warehouse, drop),
    }
    reports = []
    for stage, apply_change in changes.items():
        apply_change()
        reports.append(
            lifecycle.current_locations(warehouse, directories).select(
                F.lit(stage).alias("stage"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def external_locations_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each external location with its URL, credential, owner, overlapping locations and file grants."""
    inputs = Inputs(spark, data_dir)
    return registry.describe_locations(
        inputs.read("securables"), inputs.read("grant_log")
    )


def storage_credentials_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each storage credential with its owner and the number of locations and principals that depend on it."""
    inputs = Inputs(spark, data_dir)
    return registry.describe_credentials(
        inputs.read("securables"), inputs.read("grant_log")
    )


def location_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage per external location, including files outside any location or table."""
    inputs = Inputs(spark, data_dir)
    return storage.usage_per_location(
        inputs.read("storage_listing"), inputs.read("securables")
    )


def table_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that need compaction, based on the storage listing."""
    inputs = Inputs(spark, data_dir)
    return storage.tables_with_small_files(
        inputs.read("storage_listing"), inputs.read("securables")
    )


def path_access_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each storage path request against the file grants on its external location."""
    inputs = Inputs(spark, data_dir)
    return path_access.check_path_requests(
        inputs.read("audit_events"),
        inputs.read("securables"),
        inputs.read("grant_log"),
        inputs.read("group_members"),
    )


def location_grant_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose files users can read or write through a location without the matching table privilege."""
    input_names = ["securables", "grant_log", "group_members"]
    return bypass.find_tables_exposed_by_file_access(
        *map(Inputs(spark, data_dir).read, input_names)
    )
