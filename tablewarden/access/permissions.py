"""Manage the permissions table, which defines each analyst's country filter and whether PII is masked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.groups import is_member, get_staff_members
from tablewarden.access.owners import set_owner
from tablewarden.customers.synthetic import COUNTRIES
from tablewarden.functions.draws import DEFAULT_SEED, SeededRandom
from tablewarden.functions.text import home_folder_user
from tablewarden.functions.times import epoch_micros, ms_as_micros
from tablewarden.names import ADMINISTRATORS, ALL_STAFF, CUSTOMER_DATABASE, HOME_FOLDERS
from tablewarden.operators.joins import skew_join
from tablewarden.operators.mutations import (
    insert_missing,
    get_latest_records,
    merge_rows,
    update_where,
    upsert,
)
from tablewarden.operators.timeline import as_of_join, validity_periods
from tablewarden.schemas import ANALYST_PERMISSIONS
from tablewarden.scratch import materialize
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

ANALYST_KEY = ["analyst_email"]
SETTING_COLUMNS = ["country_filter", "gdpr_filter"]
PERMISSION_COLUMNS = ANALYST_KEY + SETTING_COLUMNS


def permissions_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("analyst_permissions")


def generate_permissions(
    storage_listing: DataFrame, company: str = "@corp", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic permission for every home folder whose name contains `company`."""
    rng = SeededRandom(F.col("entry_path"), seed)
    home_folders = storage_listing.filter(
        F.col("entry_path").startswith(HOME_FOLDERS)
        & F.col("entry_name").contains(company)
    )
    return home_folders.select(
        home_folder_user(F.col("entry_name")).alias("analyst_email"),
        rng.choice("country", COUNTRIES).alias("country_filter"),
        rng.below("masked", 2).alias("gdpr_filter"),
    )


def own_permissions(
    permissions: DataFrame, group_members: DataFrame, user: str
) -> DataFrame:
    """Return a user's permission rows with staff and administrator flags."""
    return permissions.filter(F.col("analyst_email") == user).select(
        *PERMISSION_COLUMNS,
        is_member(group_members, user, ALL_STAFF).alias("is_account_user"),
        is_member(group_members, user, ADMINISTRATORS).alias("is_admin"),
    )


def set_up_permissions(
    warehouse: Warehouse,
    feed: DataFrame,
    user: str,
    country: str = "FR",
    gdpr_filter: int = 0,
) -> StoredTable:
    """Create the table if it doesn't exist, insert new analysts from the feed, and upsert a permission for `user`."""
    table = permissions_table(warehouse).create(ANALYST_PERMISSIONS)
    insert_missing(table, feed.select(PERMISSION_COLUMNS), ANALYST_KEY)
    upsert_permission(table, user, country, gdpr_filter)
    set_owner(warehouse, "TABLE", f"{CUSTOMER_DATABASE}.{table.name}", ALL_STAFF)
    return table


def upsert_permission(
    table: StoredTable, analyst: str, country: str, gdpr_filter: int
) -> None:
    """Update all of an analyst's rows, or insert one if none exist."""
    upsert(
        table,
        create_literal_df(
            table.spark, [(analyst, country, gdpr_filter)], ANALYST_PERMISSIONS
        ),
        ANALYST_KEY,
    )


def update_permission(
    table: StoredTable, analyst: str, country: str, gdpr_filter: int
) -> None:
    """Update all of an analyst's rows. Nothing is inserted if none exist."""
    values = {"country_filter": F.lit(country), "gdpr_filter": F.lit(gdpr_filter)}
    update_where(table, F.col("analyst_email") == analyst, values)


def merge_permission_feed(table: StoredTable, feed: DataFrame) -> DataFrame:
    """Merge each analyst's latest change into the table, and return its rows with their `outcome`.

    Changes with a null email can't be matched or superseded, so all of them are inserted.
    """
    has_email = F.col("analyst_email").isNotNull()
    source = (
        latest_changes(feed)
        .unionByName(feed.filter(~has_email))
        .select(PERMISSION_COLUMNS)
    )
    result = materialize(merge_rows(table.read(), source, ANALYST_KEY))
    table.overwrite(result.select(PERMISSION_COLUMNS))
    return result


def remove_offboarded_analysts(table: StoredTable, group_members: DataFrame) -> None:
    """Delete the rows of analysts who are no longer direct members of the all-staff group."""
    current_staff = get_staff_members(group_members).selectExpr(
        "member_name AS analyst_email", "true AS is_staff"
    )
    joined = skew_join(table.read(), current_staff, ANALYST_KEY, "left")
    table.overwrite(
        joined.filter("is_staff OR analyst_email IS NULL").select(PERMISSION_COLUMNS)
    )


def latest_changes(feed: DataFrame) -> DataFrame:
    """Return each analyst's latest change by event time, so late-arriving records can't overwrite newer ones."""
    return get_latest_records(
        feed.filter(F.col("analyst_email").isNotNull()),
        ANALYST_KEY,
        ["changed_at", "change_id"],
    )


def build_permission_history(feed: DataFrame) -> DataFrame:
    """Build each analyst's SCD Type 2 permission history, with contiguous periods from `valid_from` to `valid_to`."""
    return validity_periods(
        _deduplicate_changes(feed).drop("change_id"),
        ANALYST_KEY,
        "changed_at",
        SETTING_COLUMNS,
    )


def with_effective_permission(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the user's permission in effect at each event, using an as-of join on `email` and `event_ms`."""
    versions = _deduplicate_changes(feed).withColumnRenamed("analyst_email", "email")
    event_time = ms_as_micros(F.col("event_ms"))
    change_time = epoch_micros(F.col("changed_at"))
    joined = as_of_join(events, event_time, versions, change_time, ["email"])
    return joined.select(*events.columns, "change_id", *SETTING_COLUMNS)


def _deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate changes by analyst and timestamp, keeping the last to arrive (highest `change_id`)."""
    return get_latest_records(
        feed.filter(F.col("analyst_email").isNotNull()),
        [*ANALYST_KEY, "changed_at"],
        ["change_id"],
    )
