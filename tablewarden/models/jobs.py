"""Model jobs that read a directory of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablewarden.models import denial_risk, forecast, outliers, roles
from tablewarden.sources.inputs import Inputs

DEFAULT_SCORING_START = dt.date(2025, 3, 31)
DEFAULT_FORECAST_START = dt.date(2025, 4, 7)


def similar_access_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who access nearly the same tables, as candidates for a shared group."""
    return roles.find_similar_users(Inputs(spark, data_dir).read("audit_events"))


def user_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four roles based on their service usage."""
    return roles.cluster_user_roles(Inputs(spark, data_dir).read("audit_events"))


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each user's daily activity."""
    return outliers.score_user_days(Inputs(spark, data_dir).read("audit_events"))


def denial_risk_model(
    spark: SparkSession, data_dir: str, score_from: dt.date = DEFAULT_SCORING_START
) -> DataFrame:
    """Predict the denial probability of each table request from `score_from` onwards, training on earlier requests."""
    return denial_risk.predict_denial_risk(
        Inputs(spark, data_dir).read("audit_events"), score_from
    )


def audit_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Forecast one week of daily audit volume per service from earlier weeks, alongside the actual counts."""
    return forecast.forecast_weekly_volume(
        Inputs(spark, data_dir).read("audit_events"), first_day
    )
