"""Predict the probability that a table request is denied from the outcomes of similar past requests.

A logistic regression is trained on historical denial and success counts per user and table, per user and database,
per user, and per table. Training requests are split into folds by day and their features are computed out of fold,
which prevents target leakage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import (
    deduplicate_events,
    is_successful,
    table_requests,
    was_denied,
)
from tablewarden.functions.times import DAY_MS, day_start_ms, floor_div
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize, materialize_and_measure

HISTORY_KEYS = [
    ("email", "table_name", "operation"),
    ("email", "database"),
    ("email",),
    ("table_name", "operation"),
]
FOLDS = 5
_DECIMALS = 6


def predict_denial_risk(audit_events: DataFrame, score_from: dt.date) -> DataFrame:
    """Train on requests before `score_from` (UTC), and return the predicted `risk` and actual outcome of the rest."""
    examples, (denied, allowed) = materialize_and_measure(
        _build_examples(audit_events, day_start_ms(score_from)),
        F.array(F.sum("denied"), F.sum("allowed")),
    )
    if denied and allowed:
        examples = materialize(
            _with_features(examples, prior=denied / (denied + allowed))
        )
        risk = _fit_risk_model(examples.filter(F.col("event_id").isNull()))
    else:
        risk = F.lit(((denied or 0) + 1) / ((denied or 0) + (allowed or 0) + 2))
    return examples.filter(F.col("event_id").isNotNull()).select(
        "event_id", "was_denied", risk.alias("risk")
    )


def _build_examples(audit_events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Build one scoring row per `event_id`, and aggregate identical training requests under a null `event_id`."""
    requests = (
        table_requests(audit_events)
        .filter(is_successful() | was_denied())
        .dropna(subset=["email", "table_name"])
        .withColumn("database", F.substring_index("table_name", ".", 2))
    )
    is_training = F.col("event_ms") < cutoff_ms
    fold = F.when(
        is_training, F.pmod(floor_div(F.col("event_ms"), DAY_MS), F.lit(FOLDS))
    ).otherwise(FOLDS)
    keys = F.array(
        *(
            F.xxhash64(F.lit(index), *columns)
            for index, columns in enumerate(HISTORY_KEYS)
        )
    )
    events = deduplicate_events(
        requests,
        fold.cast("int").alias("fold"),
        keys.alias("keys"),
        was_denied().alias("was_denied"),
    )
    in_training_fold = F.col("fold") < FOLDS
    return events.groupBy(
        F.when(~in_training_fold, F.col("event_id")).alias("event_id"),
        "fold",
        "keys",
        "was_denied",
    ).agg(
        F.count_if(in_training_fold & F.col("was_denied")).alias("denied"),
        F.count_if(in_training_fold & ~F.col("was_denied")).alias("allowed"),
    )


def _with_features(examples: DataFrame, prior: float) -> DataFrame:
    """Add two features per history key: the denial log-odds smoothed towards `prior`, and the log request count."""
    exploded = examples.select("*", F.posexplode("keys").alias("history", "key"))

    def sum_out_of_fold(outcome: str) -> Column:
        sums = (
            F.sum(F.when(F.col("fold") != fold, F.col(outcome)).otherwise(0))
            for fold in range(FOLDS + 1)
        )
        return F.array(*sums).alias(f"past_{outcome}")

    history_counts = exploded.groupBy("key").agg(
        sum_out_of_fold("denied"), sum_out_of_fold("allowed")
    )
    denied = F.get("past_denied", F.col("fold"))
    allowed = F.get("past_allowed", F.col("fold"))
    feature_exprs = {
        "log_odds": F.log((denied + prior) / (allowed + 1 - prior)),
        "length": F.log1p(denied + allowed),
    }
    features = (
        F.max(F.when(F.col("history") == index, F.col(name)))
        for index in range(len(HISTORY_KEYS))
        for name in feature_exprs
    )
    return (
        skew_join(exploded, history_counts, "key")
        .withColumns(feature_exprs)
        .groupBy(examples.columns)
        .agg(F.array(*features).alias("features"))
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    labelled_df = training_df.select(
        array_to_vector("features").alias("features"),
        F.col("was_denied").cast("double").alias("label"),
        (F.col("denied") + F.col("allowed")).alias("weight"),
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        labelled_df
    )
    # Round off floating-point noise from the nondeterministic summation order across tasks, so reruns match exactly.
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    margin = sum(
        F.col("features")[index] * weight for index, weight in enumerate(weights)
    )
    return 1 / (1 + F.exp(-margin - round(model.intercept, _DECIMALS)))
