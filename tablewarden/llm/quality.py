"""Document quality filtering with an isolation forest trained on text statistics.

Two base rules reject documents that are too short or too repetitive. The forest assigns an anomaly score to the
remaining documents, and the rejection threshold is calibrated on labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.draws import DEFAULT_SEED
from tablewarden.llm.arrays import lengths_to_offsets
from tablewarden.llm.columns import uniform
from tablewarden.llm.isolation_forest import IsolationForest, fit_isolation_forest
from tablewarden.llm.text_statistics import STATISTICS
from tablewarden.llm.workers import make_arrow_udf
from tablewarden.operators.joins import skew_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
UNCALIBRATED_THRESHOLD = 0.7

_SCORE_STEPS = 1000
# Each feature is count / (total + smoothing). Smoothing prevents extreme ratios in very short texts.
_RATIO_FEATURES = [
    ("n_symbols", "word_chars", 20),
    ("n_punctuation", "word_chars", 100),
    ("n_capitals", "word_chars", 100),
    ("n_digits", "word_chars", 500),
    ("n_dup_lines", "n_lines", 20),
    ("n_repeat_words", "n_words", 40),
    ("n_top_word", "n_words", 40),
    ("n_stutters", "n_words", 10),
]


@dataclass
class QualityModel:
    forest: IsolationForest
    threshold: float


def fit_quality_model(
    stats_df: DataFrame,
    labels_df: DataFrame,
    id_column: str = "doc_id",
    num_trees: int = 100,
    rows_per_tree: int = 32,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit an isolation forest and calibrate its rejection threshold.

    `stats_df` is the materialized output of `with_text_statistics`. `labels_df` has the id and a `quality` of 0 or 1.

    The forest is trained on a uniform sample of at most `num_trees * rows_per_tree` rows that pass the base rules.
    Small trees reduce masking, where a cluster of similar low-quality documents looks normal. The threshold minimises
    classification errors over all labelled rows, falling back to `UNCALIBRATED_THRESHOLD` unless both classes are
    present. Null and conflicting labels are ignored, and duplicate labels count once.
    """
    labels = labels_df.groupBy(id_column).agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    labels = labels.filter("worst = best").select(
        F.col(id_column).alias("id"), (F.col("best") > 0).alias("is_good")
    )
    candidates_df = stats_df.filter(~_fails_base_rules()).select(
        F.col(id_column).alias("id"), *STATISTICS
    )
    forest = fit_isolation_forest(
        _sample_features(candidates_df, num_trees * rows_per_tree, seed),
        num_trees,
        rows_per_tree,
        seed,
    )
    return QualityModel(
        forest, _calibrate_threshold(skew_join(candidates_df, labels, "id"), forest)
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `base_failed`, `anomaly_score` and `kept` columns to the output of `with_text_statistics`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null or empty text), or if more than
    `MAX_REPEAT_PERCENT` percent of its words are in repeated windows. Other texts are kept if they score below the
    model's threshold. Identical texts get identical results.
    """
    score = _anomaly_score(stats_df, model.forest)
    scored_df = stats_df.withColumns(
        {"base_failed": _fails_base_rules(), "anomaly_score": score}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") < model.threshold)
    )


def _fails_base_rules() -> Column:
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def _feature_columns() -> list[Column]:
    ratios = [
        F.col(count) / (F.col(total) + smoothing)
        for count, total, smoothing in _RATIO_FEATURES
    ]
    words_per_character = (F.col("n_words") + 20) / (F.col("word_chars") + 100)
    return [*ratios, words_per_character]


def _sample_features(df: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    features_df = df.select(
        uniform(seed, "id", *STATISTICS).alias("draw"),
        F.array(*_feature_columns()).alias("features"),
    )
    sample = (
        features_df.filter(F.col("draw") * df.count() < 2 * max_rows)
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    return np.array([row.features for row in sample]).reshape(
        -1, len(_RATIO_FEATURES) + 1
    )


def _anomaly_score(stats_df: DataFrame, forest: IsolationForest) -> Column:
    broadcast_forest = stats_df.sparkSession.sparkContext.broadcast(forest)

    def score(*features: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_forest.value.anomaly_scores(
                np.column_stack([col.to_numpy() for col in features])
            )
        )

    return make_arrow_udf(stats_df.sparkSession, score, "double")(*_feature_columns())


def _calibrate_threshold(labelled_df: DataFrame, forest: IsolationForest) -> float:
    """Return the threshold with the fewest errors on a histogram of all labelled scores, taking the median on ties."""
    scored_df = labelled_df.select(
        "is_good",
        F.floor(_anomaly_score(labelled_df, forest) * _SCORE_STEPS).alias("step"),
    )
    bad_counts, good_counts = histograms = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, score_bin, row_count in (
        scored_df.groupBy("is_good", "step").count().collect()
    ):
        histograms[int(is_good), score_bin] = row_count
    if not (bad_counts.any() and good_counts.any()):
        return UNCALIBRATED_THRESHOLD
    errors = (
        lengths_to_offsets(bad_counts)
        + good_counts.sum()
        - lengths_to_offsets(good_counts)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
