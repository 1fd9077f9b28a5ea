"""Customer views that apply row-level security and column masking per reader.

They are available as DataFrame transformations and as named views queried with `governed.read_view`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.governed import (
    MEMBERSHIPS,
    RowFilteredSource,
    Source,
    publish_view,
)
from tablewarden.customers.masking import NON_PII_COLUMNS, PII_COLUMNS, masked_columns
from tablewarden.names import ADMINISTRATORS, ANALYST_GROUP_PREFIX, CUSTOMER_DATABASE
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import make_broadcastable
from tablewarden.sources.warehouse import Warehouse

GROUP_VIEW = f"{CUSTOMER_DATABASE}.customers_by_group"
MASKED_VIEW = f"{CUSTOMER_DATABASE}.customers_masked"
POLICY_VIEW = f"{CUSTOMER_DATABASE}.customers_by_policy"

_MASKED_PII_SQL = ", ".join(
    f"if(is_masked, sha1({name}), {name}) AS {name}" for name in PII_COLUMNS
)

# Rows are unmasked for the country's account group and administrators, masked for its workspace group, else hidden.
MEMBERSHIP_POLICY = f"""
SELECT id, country, is_masked, {_MASKED_PII_SQL}
FROM (
    SELECT *, NOT (
        is_account_group_member('{ANALYST_GROUP_PREFIX}' || country) OR is_account_group_member('{ADMINISTRATORS}')
    ) AS is_masked
    FROM customers
)
WHERE NOT is_masked OR is_member('{ANALYST_GROUP_PREFIX}' || country)
"""

_GROUP_VIEW_SQL = f"""
SELECT customers.*
FROM customers
LEFT SEMI JOIN (
    SELECT DISTINCT group_name FROM own_groups
    WHERE group_scope = 'account' AND startswith(group_name, '{ANALYST_GROUP_PREFIX}')
) AS allowed ON customers.country = substring(allowed.group_name, {len(ANALYST_GROUP_PREFIX) + 1})
"""

_MASKED_VIEW_SQL = f"""
SELECT {", ".join(NON_PII_COLUMNS)}, {_MASKED_PII_SQL}
FROM customers
JOIN (
    SELECT country_filter, gdpr_filter <=> 1 AS is_masked, count(*) AS copies FROM own_permissions GROUP BY ALL
) AS allowed ON customers.country = allowed.country_filter
LATERAL VIEW explode(sequence(1, copies)) AS copy
"""


def masked_customers(
    customers: DataFrame, permissions: DataFrame, reader: str
) -> DataFrame:
    """Return one row per customer and reader permission matched on country, masked where `gdpr_filter` is 1."""
    allowed = make_broadcastable(
        _get_reader_permissions(permissions, reader)
        .groupBy("country", masks().alias("masks"))
        .count()
    )
    exploded = skew_join(customers, allowed, "country").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    return exploded.select(masked_columns(F.col("masks")))


def strictly_masked_customers(
    customers: DataFrame, permissions: DataFrame, reader: str
) -> DataFrame:
    """Return each permitted customer once, masked unless all the reader's rows for its country have `gdpr_filter` 0."""
    is_unmasked = F.bool_and(F.col("gdpr_filter").eqNullSafe(0)).alias("cleared")
    allowed = make_broadcastable(
        _get_reader_permissions(permissions, reader).groupBy("country").agg(is_unmasked)
    )
    return skew_join(customers, allowed, "country").select(
        masked_columns(~F.col("cleared"))
    )


def masks() -> Column:
    """Return whether a permission row requires PII masking. A null `gdpr_filter` means no masking."""
    return F.col("gdpr_filter").eqNullSafe(1)


def define_group_view(
    warehouse: Warehouse, customers: Source, group_members: Source
) -> str:
    """Publish a customer view filtered to the countries of the reader's analyst groups, and return its name."""
    sources = {
        "customers": customers,
        "own_groups": RowFilteredSource(group_members, "member_name"),
    }
    return publish_view(warehouse, GROUP_VIEW, _GROUP_VIEW_SQL, sources)


def define_masked_view(
    warehouse: Warehouse, customers: Source, permissions: Source
) -> str:
    """Publish the SQL view equivalent to `masked_customers`, and return its name."""
    sources = {
        "customers": customers,
        "own_permissions": RowFilteredSource(permissions, "analyst_email"),
    }
    return publish_view(warehouse, MASKED_VIEW, _MASKED_VIEW_SQL, sources)


def define_policy_view(
    warehouse: Warehouse,
    name: str,
    policy: str,
    customers: Source,
    group_members: Source,
) -> str:
    """Publish a custom SQL view over `customers` that may check the reader's groups, and return its name."""
    return publish_view(
        warehouse, name, policy, {"customers": customers, MEMBERSHIPS: group_members}
    )


def _get_reader_permissions(permissions: DataFrame, reader: str) -> DataFrame:
    return permissions.filter(F.col("analyst_email") == reader).withColumnRenamed(
        "country_filter", "country"
    )
