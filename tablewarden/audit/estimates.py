"""Dashboard metrics computed with map-side partial aggregation, so raw events are never shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import flatten, table_requests
from tablewarden.functions.times import HOUR_MS, epoch_micros, floor_div

# 2^14 HyperLogLog registers give a standard error below 1% and use at most 16 KB.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_daily_reach(audit_events: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct user and table counts per workspace and UTC day."""
    return (
        flatten(audit_events)
        .groupBy("workspace_id", "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(_sketch("email")).alias("users"),
            F.hll_sketch_estimate(_sketch("table_name")).alias("tables_named"),
        )
    )


def daily_user_sketches(audit_events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of users per service and UTC day."""
    return (
        flatten(audit_events)
        .groupBy("service_name", "event_date")
        .agg(_sketch("email").alias("sketch"))
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct users per service over rolling windows ending on each day that has a sketch."""
    day_offset = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("sketch")), True)
        ).alias(f"users_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(
            "service_name", F.date_add("event_date", day_offset).alias("event_date")
        )
        .agg(F.min(day_offset).alias("age"), *estimates)
        .filter(day_offset == 0)
        .drop("age")
    )


def find_heavy_hitter_tables(
    audit_events: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Find tables that receive at least 1 / `share_denominator` of all table requests.

    Per-table counts aggregate map-side just as a sketch would, so they are exact at no extra cost.
    """
    counts = (
        table_requests(audit_events)
        .dropna(subset="table_name")
        .groupBy("table_name")
        .count()
    )
    total = counts.select(F.sum("count")).scalar()
    counts_with_total = counts.select(
        "table_name", F.col("count").alias("requests"), total.alias("total_requests")
    )
    return counts_with_total.filter(
        F.col("requests") * share_denominator >= F.col("total_requests")
    )


def summarize_delivery_lag(
    audit_events: DataFrame, late_after_ms: int = HOUR_MS
) -> DataFrame:
    """Summarize event-to-arrival lag per service, with exact counts and maximum, and approximate quantiles."""
    lag_ms = floor_div(epoch_micros(F.col("received_at")), 1000) - F.col("event_ms")
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        audit_events.select("service_name", lag_ms.alias("lag"))
        .groupBy("service_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("lag") > late_after_ms).alias("late_rows"),
            F.max("lag").alias("max_lag_ms"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
        )
    )


def _sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashing them first because sketches would skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
