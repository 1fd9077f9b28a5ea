"""Forecast audit event volume per service, as a baseline for detecting gaps in log delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import deduplicate_events, flatten
from tablewarden.functions.times import floor_div


def forecast_weekly_volume(audit_events: DataFrame, first_day: dt.date) -> DataFrame:
    """Return forecast and actual event counts for the seven UTC days from `first_day`, per service seen before it.

    Volume has weekly seasonality, so each forecast is the mean for that weekday over the service's active weeks and
    all weeks since its last event. With more than three observations, the minimum and maximum are trimmed so that a
    single outage or spike can't skew the result. A service too new to have seen a weekday falls back to its daily mean.
    """
    events = deduplicate_events(
        flatten(audit_events), F.lower("service_name").alias("service"), "event_date"
    ).dropna()
    day_offset = F.col("day")
    weekday = F.col("weekday")
    total = F.col("total")
    daily_counts = events.groupBy(
        "service", F.datediff("event_date", F.lit(first_day)).alias("day")
    ).count()
    week_offset = floor_div(day_offset, 7)
    historical_count = F.when(day_offset < 0, F.col("count"))
    service_stats = (
        daily_counts.filter(day_offset < 0)
        .groupBy("service")
        .agg(
            F.pmod(F.min(day_offset), F.lit(7)).alias("first_weekday"),
            (F.count_distinct(week_offset) - F.max(week_offset) - 1).alias("weeks"),
            (F.sum("count") / -F.min(day_offset)).alias("daily_mean"),
        )
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    )
    weekday_stats = daily_counts.groupBy(
        "service", F.pmod(day_offset, F.lit(7)).alias("weekday")
    ).agg(
        F.sum(historical_count).alias("total"),
        F.min(historical_count).alias("lowest"),
        F.max(historical_count).alias("highest"),
        F.count(historical_count).alias("busy_days"),
        F.sum(F.when(day_offset.between(0, 6), F.col("count"))).alias("actual_events"),
    )
    num_days = F.col("weeks") - (weekday < F.col("first_weekday")).cast("int")
    extremes_sum = F.col("highest") + F.when(
        F.col("busy_days") == num_days, F.col("lowest")
    ).otherwise(0)
    mean = F.when(num_days > 3, (total - extremes_sum) / (num_days - 2)).when(
        num_days > 0, total / num_days
    )
    return (
        service_stats.join(weekday_stats, ["service", "weekday"], "left")
        .fillna(0)
        .select(
            "service",
            F.date_add(F.lit(first_day), weekday).alias("event_date"),
            "actual_events",
            F.coalesce(mean, "daily_mean").alias("forecast_events"),
        )
    )
