"""Score each user's daily activity for anomalies against the distribution over all users and days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import deduplicate_events, flatten, was_denied
from tablewarden.operators.spreading import scaled_shuffle_partitions
from tablewarden.scratch import materialize, materialize_unless_scan

COUNT_COLUMNS = ["events", "denied", "tables_named", "addresses"]


def score_user_days(audit_events: DataFrame, ridge: float = 0.01) -> DataFrame:
    """Return four counts per user and UTC day, with the squared Mahalanobis distance of the log counts as `score`.

    `ridge` is added to every variance so that a near-constant count can't dominate the score.
    """
    with scaled_shuffle_partitions(audit_events):
        daily_counts = materialize(_counts_per_day(audit_events))
    features = [F.log1p(name) for name in COUNT_COLUMNS]
    means, covariances = daily_counts.select(
        F.array(*map(F.avg, features)),
        F.array(*(F.array(*(F.covar_pop(a, b) for b in features)) for a in features)),
    ).first()
    if None in means:
        return daily_counts.withColumn("score", F.lit(0.0))

    # Given the Cholesky factorization L L^T of the covariance, the score is the squared norm of L^-1 (x - mean).
    whitening = np.linalg.inv(
        np.linalg.cholesky(np.array(covariances) + ridge * np.eye(len(COUNT_COLUMNS)))
    )
    centered = [value - mean for value, mean in zip(features, means, strict=True)]
    whitened = [
        sum(weight * value for weight, value in zip(row, centered, strict=True))
        for row in whitening.tolist()
    ]
    return daily_counts.withColumn(
        "score", sum(F.pow(component, 2) for component in whitened)
    )


def _counts_per_day(audit_events: DataFrame) -> DataFrame:
    """Deduplicate events, tables and IP addresses in separate stages, then count them per user and day.

    Two distinct counts in one aggregation would expand each event to three rows, in the task that also holds the
    deduplicated events.
    """
    group_keys = ["email", "event_date"]
    detail_columns = ["status_code", "table_name", "source_ip"]
    events = materialize_unless_scan(
        flatten(audit_events)
        .dropna(subset="email")
        .select("event_id", *group_keys, *detail_columns)
    )
    flags = deduplicate_events(events, *group_keys, *detail_columns).select(
        *group_keys, F.lit(True).alias("events"), was_denied().alias("denied")
    )
    for metric, column in {
        "tables_named": "table_name",
        "addresses": "source_ip",
    }.items():
        distinct_values = (
            events.select(*group_keys, column).dropna(subset=column).distinct()
        )
        flags = flags.unionByName(
            distinct_values.select(*group_keys, F.lit(True).alias(metric)),
            allowMissingColumns=True,
        )
    return flags.groupBy(*group_keys).agg(
        *(F.count_if(name).alias(name) for name in COUNT_COLUMNS)
    )
