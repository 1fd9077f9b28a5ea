"""Access-control jobs over a folder of input tables. Jobs that persist data take a warehouse `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.access import (
    catalogs,
    compliance,
    exposure,
    grants,
    groups,
    nesting,
    owners,
    permissions,
    views,
)
from tablewarden.access.bypass import find_masking_bypasses
from tablewarden.access.governed import read_view
from tablewarden.access.rollout import roll_out_access_control
from tablewarden.names import CUSTOMER_TABLE, DEFAULT_READER
from tablewarden.schemas import ANALYST_PERMISSIONS
from tablewarden.sources.inputs import Inputs
from tablewarden.sources.json_folder import read_json, write_json
from tablewarden.sources.warehouse import Warehouse


def customers_group_view(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    reader: str = DEFAULT_READER,
) -> DataFrame:
    """Return customers in the countries covered by the reader's analyst groups."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    view = views.define_group_view(
        warehouse, inputs.source("customers"), inputs.source("group_members")
    )
    return read_view(warehouse, view, reader)


def customers_masked_view(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    reader: str = DEFAULT_READER,
) -> DataFrame:
    """Return customers in the reader's permitted countries, hashing names and email where masking is required."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    view = views.define_masked_view(
        warehouse, inputs.source("customers"), inputs.source("analyst_permissions")
    )
    return read_view(warehouse, view, reader)


def sql_membership_policy(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    reader: str = DEFAULT_READER,
    view: str = views.POLICY_VIEW,
    policy: str = views.MEMBERSHIP_POLICY,
) -> DataFrame:
    """Publish a SQL policy with group membership checks as a customer view, and query it as the reader."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    views.define_policy_view(
        warehouse,
        view,
        policy,
        inputs.source("customers"),
        inputs.source("group_members"),
    )
    return read_view(warehouse, view, reader)


def customers_masked_view_strict(
    spark: SparkSession, data_dir: str, reader: str = DEFAULT_READER
) -> DataFrame:
    """Return each permitted customer once, masked unless the reader explicitly has unmasked access."""
    inputs = Inputs(spark, data_dir)
    return views.strictly_masked_customers(
        inputs.read("customers"), inputs.read("analyst_permissions"), reader
    )


def group_membership_flags(
    spark: SparkSession, data_dir: str, reader: str = DEFAULT_READER
) -> DataFrame:
    """Flag each customer row with whether the reader belongs to its country's analyst group."""
    inputs = Inputs(spark, data_dir)
    df = inputs.read("customers").select(
        "id", groups.analyst_group(F.col("country")).alias("group_name")
    )
    return groups.with_membership_flags(df, inputs.read("group_members"), reader)


def permission_change_view(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    reader: str = DEFAULT_READER,
    country: str = "USA",
) -> DataFrame:
    """Define the masked view, reassign the reader to `country` with masking enabled, then query the view."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    table = permissions.permissions_table(warehouse).create_as(
        inputs.read("analyst_permissions")
    )
    view = views.define_masked_view(warehouse, inputs.source("customers"), table)
    permissions.update_permission(table, reader, country, gdpr_filter=1)
    return read_view(warehouse, view, reader)


def access_control_end_to_end(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    reader: str = DEFAULT_READER,
) -> DataFrame:
    """Set up customers, permissions and grants, then read the masked view before and after a permission change."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.feed("customers").whole_files()
    feed = inputs.read("permission_feed")
    return roll_out_access_control(Warehouse(spark, root), lines, feed, reader)


def permissions_generate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write synthetic permissions for company users with a home folder to JSON files, and read them back."""
    folder = Warehouse(spark, root).folder("generated_permissions")
    write_json(
        permissions.generate_permissions(
            Inputs(spark, data_dir).read("storage_listing")
        ),
        folder,
    )
    return read_json(spark, folder, ANALYST_PERMISSIONS)


def permissions_bootstrap(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    user: str = DEFAULT_READER,
) -> DataFrame:
    """Initialize the permissions table, insert the feed's new analysts from JSON files, then upsert the user."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    permissions.permissions_table(warehouse).create_as(
        inputs.read("analyst_permissions")
    )
    folder = warehouse.folder("permission_feed")
    write_json(
        inputs.read("permission_feed").select(permissions.PERMISSION_COLUMNS), folder
    )
    return permissions.set_up_permissions(
        warehouse, read_json(spark, folder, ANALYST_PERMISSIONS), user
    ).read()


def permissions_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the full feed into the permissions table, and return each row with its merge outcome."""
    inputs = Inputs(spark, data_dir)
    table = permissions.permissions_table(Warehouse(spark, root)).create_as(
        inputs.read("analyst_permissions")
    )
    return permissions.merge_permission_feed(table, inputs.read("permission_feed"))


def permissions_offboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Delete the stored permissions of offboarded analysts, and return the remaining rows."""
    inputs = Inputs(spark, data_dir)
    table = permissions.permissions_table(Warehouse(spark, root)).create_as(
        inputs.read("analyst_permissions")
    )
    permissions.remove_offboarded_analysts(table, inputs.read("group_members"))
    return table.read()


def permission_lookup(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_READER
) -> DataFrame:
    """Return a user's permission rows with staff and administrator flags."""
    inputs = Inputs(spark, data_dir)
    return permissions.own_permissions(
        inputs.read("analyst_permissions"), inputs.read("group_members"), user
    )


def permission_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each analyst's permission history as SCD Type 2 validity periods."""
    table = Warehouse(spark, root).table("permission_history")
    table.overwrite(
        permissions.build_permission_history(
            Inputs(spark, data_dir).read("permission_feed")
        )
    )
    return table.read()


def customer_reads_as_of_permission(
    spark: SparkSession, data_dir: str, table: str = CUSTOMER_TABLE
) -> DataFrame:
    """Return successful requests for the customer table with the user's permission as of the request time."""
    inputs = Inputs(spark, data_dir)
    return compliance.reads_with_permission(
        inputs.read("audit_events"), inputs.read("permission_feed"), table
    )


def user_catalog_provision(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Derive each user's personal catalog name, and register and share the catalogs that don't exist yet."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    catalogs.registry_table(warehouse).create_as(inputs.read("securables"))
    return catalogs.provision_user_catalogs(warehouse, inputs.read("storage_listing"))


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each catalog's owner and contents, including tables not yet checked for PII."""
    inputs = Inputs(spark, data_dir)
    return catalogs.summarize_catalogs(
        inputs.read("securables"), inputs.read("grant_log")
    )


def grants_expand(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the grant statements as one row per object, principal and privilege."""
    table = Warehouse(spark, root).table("issued_grants")
    table.overwrite(grants.summarize_grants(Inputs(spark, data_dir).read("grant_log")))
    return table.read()


def show_grants(
    spark: SparkSession,
    data_dir: str,
    securable: str = CUSTOMER_TABLE,
    securable_type: str = "TABLE",
) -> DataFrame:
    """List the privileges granted to each principal on one object."""
    return grants.get_object_grants(
        grants.issued_grants(Inputs(spark, data_dir).read("grant_log")),
        securable_type,
        securable,
    )


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal's privileges, whether granted directly or inherited from a group."""
    inputs = Inputs(spark, data_dir)
    return groups.resolve_privileges(
        grants.issued_grants(inputs.read("grant_log")), inputs.read("group_members")
    )


def owners_current(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the current owner of each registered object."""
    inputs = Inputs(spark, data_dir)
    table = owners.owners_table(Warehouse(spark, root))
    current_owners = owners.with_current_owner(
        inputs.read("securables"), inputs.read("grant_log")
    )
    table.overwrite(current_owners.select(owners.OWNER_COLUMNS))
    return table.read()


def orphaned_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that need a new owner because no staff member owns them, directly or through a group."""
    inputs = Inputs(spark, data_dir)
    return owners.find_orphaned_objects(
        inputs.read("securables"),
        inputs.read("grant_log"),
        inputs.read("group_members"),
    )


def nested_group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive group memberships of every user and group."""
    return nesting.resolve_nested_memberships(
        Inputs(spark, data_dir).read("group_members")
    )


def table_readers_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who can read or modify each table and view, including through nested groups."""
    inputs = Inputs(spark, data_dir)
    issued_grants = grants.issued_grants(inputs.read("grant_log"))
    return nesting.count_table_users(
        inputs.read("securables"), issued_grants, inputs.read("group_members")
    )


def table_access_routes(
    spark: SparkSession, data_dir: str, table: str = CUSTOMER_TABLE
) -> DataFrame:
    """List every user with a privilege on one table, along with the source grant and its nesting depth."""
    inputs = Inputs(spark, data_dir)
    table_grants = grants.get_object_grants(
        grants.issued_grants(inputs.read("grant_log")), "TABLE", table
    )
    return nesting.resolve_access_paths(table_grants, inputs.read("group_members"))


def analyst_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the masked and unmasked customers visible to each analyst."""
    inputs = Inputs(spark, data_dir)
    return exposure.count_customers_per_analyst(
        inputs.read("customers"), inputs.read("analyst_permissions")
    )


def masking_bypass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report analysts subject to masking who can read unmasked customer data in any table, and whether they did."""
    tables = [
        "analyst_permissions",
        "lineage_log",
        "grant_log",
        "group_members",
        "audit_events",
    ]
    return find_masking_bypasses(*map(Inputs(spark, data_dir).read, tables))


def access_policy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where group memberships and permissions give a user different access to a country."""
    inputs = Inputs(spark, data_dir)
    return exposure.find_policy_conflicts(
        inputs.read("customers"),
        inputs.read("analyst_permissions"),
        inputs.read("group_members"),
    )


def access_without_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful table requests with no matching grant in effect at the request time."""
    inputs = Inputs(spark, data_dir)
    return compliance.find_unauthorized_access(
        inputs.read("audit_events"),
        inputs.read("grant_log"),
        inputs.read("group_members"),
    )


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants on tables and views that have not been used since they were issued."""
    inputs = Inputs(spark, data_dir)
    return compliance.find_unused_grants(
        inputs.read("grant_log"),
        inputs.read("group_members"),
        inputs.read("audit_events"),
    )


def grants_missing_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who hold a grant on a table or view but lack USAGE on its database or catalog."""
    inputs = Inputs(spark, data_dir)
    return compliance.find_grants_missing_usage(
        inputs.read("grant_log"),
        inputs.read("group_members"),
        inputs.read("securables"),
    )
