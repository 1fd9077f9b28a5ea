"""Report the data exposed by the governed views across all readers.

Both views control access by country only, so customers are pre-aggregated by country to avoid joining analysts
to individual customer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.access.views import masks
from tablewarden.functions.text import is_user
from tablewarden.names import ANALYST_GROUP_PREFIX
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import make_broadcastable


def count_customers_per_analyst(
    customers: DataFrame, permissions: DataFrame
) -> DataFrame:
    """Count the rows each analyst sees in the masked view, and how many customers appear unmasked or masked."""
    country_permissions = (
        permissions.filter(F.col("analyst_email").isNotNull())
        .groupBy("analyst_email", F.col("country_filter").alias("country"))
        .agg(F.count("*").alias("copies"), F.bool_and(masks()).alias("masked"))
    )
    row_count = F.coalesce("customer_rows", F.lit(0))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        skew_join(
            country_permissions, _count_rows_per_country(customers), "country", "left"
        )
        .groupBy("analyst_email")
        .agg(
            F.sum(row_count * F.col("copies")).alias("view_rows"),
            F.sum(row_count).alias("visible_customers"),
            count_rows_where(~F.col("masked")).alias("clear_customers"),
            count_rows_where(F.col("masked")).alias("masked_customers"),
        )
    )


def find_policy_conflicts(
    customers: DataFrame, permissions: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return the user-country pairs for which the group view and the masked view give different access levels."""
    group_access = group_members.filter(
        (F.col("group_scope") == "account")
        & F.col("group_name").startswith(ANALYST_GROUP_PREFIX)
    ).select(
        F.col("member_name").alias("email"),
        F.substr("group_name", F.lit(len(ANALYST_GROUP_PREFIX) + 1)).alias("country"),
        F.lit(True).alias("in_group"),
    )
    permission_access = permissions.select(
        F.col("analyst_email").alias("email"),
        F.col("country_filter").alias("country"),
        masks().alias("masks"),
    )
    all_masked = F.bool_and("masks")
    access_levels = (
        group_access.unionByName(permission_access, allowMissingColumns=True)
        .filter(is_user(F.col("email")))
        .groupBy("email", "country")
        .agg(
            F.when(F.bool_or("in_group"), "clear").otherwise("none").alias("by_group"),
            F.when(all_masked, "masked")
            .when(~all_masked, "clear")
            .otherwise("none")
            .alias("by_permission"),
        )
    )
    conflicts = access_levels.filter(F.col("by_group") != F.col("by_permission"))
    return skew_join(conflicts, _count_rows_per_country(customers), "country").select(
        *conflicts.columns, "customer_rows"
    )


def _count_rows_per_country(customers: DataFrame) -> DataFrame:
    return make_broadcastable(
        customers.groupBy("country").agg(F.count("*").alias("customer_rows"))
    )
