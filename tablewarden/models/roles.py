"""Find users with similar usage patterns, as candidates for a shared group."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.audit.events import (
    deduplicate_events,
    flatten,
    is_successful,
    table_requests,
)
from tablewarden.operators.joins import skew_join
from tablewarden.operators.numbering import with_row_numbers
from tablewarden.operators.sets import find_similar_sets
from tablewarden.scratch import materialize, materialize_and_measure

_VECTOR_SCHEMA = StructType().add("shares", VectorUDT())


def find_similar_users(
    audit_events: DataFrame, threshold: Fraction = Fraction(3, 5), min_tables: int = 5
) -> DataFrame:
    """Return all user pairs whose successfully requested tables have a Jaccard similarity of at least `threshold`."""
    user_tables = (
        table_requests(audit_events)
        .filter(is_successful())
        .select("email", "table_name")
        .dropna()
        .distinct()
    )
    pairs = find_similar_sets(user_tables.toDF("set", "element"), threshold, min_tables)
    return pairs.toDF("email_a", "email_b", "shared_tables", "similarity")


def cluster_user_roles(
    audit_events: DataFrame,
    num_roles: int = 4,
    min_events: int = 20,
    num_seeds: int = 3,
) -> DataFrame:
    """Cluster active users by each service's share of their events.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is kept.
    """
    active_users = _build_usage_vectors(audit_events).filter(
        F.col("events") >= min_events
    )
    profiles, num_users = materialize_and_measure(active_users, F.count("*"))
    if not num_users:
        return profiles.select("email", "events", F.lit(0).alias("role_id"))
    models = (
        KMeans(
            k=num_roles, seed=seed, featuresCol="shares", predictionCol="role_id"
        ).fit(profiles)
        for seed in range(num_seeds)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select("email", "events", "role_id")


def _build_usage_vectors(audit_events: DataFrame) -> DataFrame:
    """Build each user's `shares` as a sparse vector with one dimension per service."""
    events = deduplicate_events(
        flatten(audit_events), "email", F.lower("service_name").alias("service")
    ).dropna()
    counts = materialize(events.groupBy("email", "service").count())
    indexed_services = with_row_numbers(
        counts.select("service").distinct(), "number", ["service"]
    )
    services, num_services = materialize_and_measure(indexed_services, F.count("*"))
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("number") - 1).alias("index"), "count"))
    ).alias("entries")
    users = (
        skew_join(counts, services, "service")
        .groupBy("email")
        .agg(F.sum("count").alias("events"), entries)
    )
    # Spark SQL has no sparse vector constructor, but it can parse one from its JSON representation.
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_services).alias("size"),
        F.col("entries.index").alias("indices"),
        F.transform("entries.count", lambda count: count / F.col("events")).alias(
            "values"
        ),
    )
    shares = F.from_json(
        F.to_json(F.struct(sparse_struct.alias("shares"))), _VECTOR_SCHEMA
    )["shares"]
    return users.select("email", "events", shares.alias("shares"))
