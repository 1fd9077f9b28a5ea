"""Data quality checks for the customer table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import month_first_date
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import make_broadcastable


def quality_report(customers: DataFrame, permissions: DataFrame) -> DataFrame:
    """Return one row per check with the number of customer rows that fail it."""
    accessible_countries = (
        permissions.filter(F.col("analyst_email").isNotNull())
        .select(
            F.col("country_filter").alias("country"), F.lit(True).alias("reachable")
        )
        .distinct()
    )
    age_group = F.col("age_group")
    expectations = {
        "missing_id": F.col("id").isNotNull(),
        "bad_creation_date": month_first_date(F.col("creation_date")).isNotNull(),
        "bad_gender": (F.col("gender") == 0) | (F.col("gender") == 1),
        "bad_age_group": age_group.between(0, 10) & (age_group == F.rint(age_group)),
        "unreachable_country": F.col("reachable"),
    }

    def count_failures(condition: Column) -> Column:
        return F.sum(F.when(condition, 0).otherwise(F.col("rows")))

    distinct_rows = customers.groupBy(customers.columns).agg(F.count("*").alias("rows"))
    per_id = (
        skew_join(
            distinct_rows, make_broadcastable(accessible_countries), "country", "left"
        )
        .groupBy("id")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("variants"),
            *(
                count_failures(condition).alias(check)
                for check, condition in expectations.items()
            ),
        )
    )
    totals = per_id.agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.col("rows") - F.col("variants")).alias("repeated_row"),
        count_failures(F.col("id").isNull() | (F.col("variants") == 1)).alias(
            "conflicting_id"
        ),
        *(F.sum(check).alias(check) for check in expectations),
    )
    report = totals.fillna(0).unpivot("total_rows", None, "check_name", "failed_rows")
    return report.select("check_name", "failed_rows", "total_rows")


def find_identifiable_groups(customers: DataFrame, min_size: int = 5) -> DataFrame:
    """Find combinations of unmasked attributes shared by fewer than `min_size` distinct customers (k-anonymity)."""
    month = F.substring(month_first_date(F.col("creation_date")).cast("string"), 1, 7)
    return (
        customers.distinct()
        .groupBy("country", "gender", "age_group", month.alias("creation_month"))
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") < min_size)
    )
