"""Tests for the quality rules. All low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablewarden.llm.isolation_forest import fit_isolation_forest, average_path_length
from tablewarden.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from tablewarden.llm.text_statistics import STATISTICS, with_text_statistics
from tablewarden.scratch import materialize
from tests.helpers import make_df
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.plain import EDGE_CASE_TEXTS, base_statistics, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_CORRUPTIONS = [
    lambda word: f"{word}###",
    lambda word: f"{word} |",
    str.upper,
    lambda word: f"{word} {word}",
]


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "é#", "\n", "\n", " ", "\r", "\u00a0", "a b a b a\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "d e",
        "a b c d e",
        "a b c d e",
        generate_text(1, 100_000),
        "w " * 6,
    ]
    rows = collect_sorted_by_id(
        with_text_statistics(
            with_conflicting_columns(make_texts_df(spark, texts), "n_words")
        )
    )
    actual = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in rows
    ]
    assert actual == list(map(base_statistics, texts))
    assert_conflicting_columns_preserved(rows)


def test_all_statistics_for_single_text(spark):
    row = with_text_statistics(
        make_texts_df(spark, ["Go Go é! #1\n\nGo Go é! #1\nend"])
    ).first()
    assert [row[name] for name in STATISTICS] == [9, 19, 2, 4, 2, 4, 3, 1, 0, 4, 2]


def test_isolation_forest_scores_outliers_highest():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 0, 0], [0, -9, 0]]]
    )
    scores = fit_isolation_forest(
        points, trees=100, points_per_tree=256, seed=1
    ).anomaly_scores(points)
    assert set(np.argsort(scores)[-2:]) == {500, 501}
    assert np.median(scores) < 0.5 < scores[500]


def test_deviation_unseen_in_training_is_scored_by_magnitude():
    inliers = np.random.default_rng(0).normal(size=(200, 2)) * [1, 0]
    baseline, tiny, large = fit_isolation_forest(
        inliers, 50, 32, seed=1
    ).anomaly_scores(np.array([[0, 0], [0, 0.01], [0, 50]]))
    assert baseline < tiny < 0.5 < 0.8 < large


def test_path_lengths_when_only_one_split_is_possible():
    points = np.array([[0.0, 5.0]] * 7 + [[1.0, 5.0]])
    lengths = np.array([1 + average_path_length(7), 1])
    expected = 2 ** (-lengths / average_path_length(8))
    assert fit_isolation_forest(points, 3, 8, 0).anomaly_scores(
        points[-2:]
    ) == pytest.approx(expected)
    assert fit_isolation_forest(points[:7], 3, 8, 0).anomaly_scores(
        points
    ) == pytest.approx(0.5)


def test_calibrated_threshold_generalizes_to_unlabelled_rows(spark, nothing_is_small):
    texts = [generate_text(n, 20 + n % 90) for n in range(600)]
    for n in range(0, 600, 15):
        texts[n] = " ".join(map(WORD_CORRUPTIONS[n % 4], texts[n].split()))
    labels = [(n, int(n % 15 > 0)) for n in range(300)] * 2 + [
        (301, None),
        (None, 0),
        (302, 0),
        (302, 1),
        (9999, 0),
    ]
    stats_df = materialize(with_text_statistics(make_texts_df(spark, texts)))
    model = fit_quality_model(stats_df, make_df(spark, LABELS_SCHEMA, labels))
    assert [
        row.kept for row in collect_sorted_by_id(score_quality(stats_df, model))
    ] == [n % 15 > 0 for n in range(600)]
    assert model.threshold != UNCALIBRATED_THRESHOLD


def test_base_rule_boundaries_without_labels(spark):
    def make_text_with_repeat(filler_words: int) -> str:
        return f"{generate_text(1, 5)} {generate_text(2, filler_words)} {generate_text(1, 5)}"

    texts = [
        None,
        "",
        generate_text(3, 9),
        make_text_with_repeat(39),
        generate_text(3, 10),
        make_text_with_repeat(40),
        make_text_with_repeat(40),
    ]
    stats_df = materialize(
        with_text_statistics(
            with_conflicting_columns(make_texts_df(spark, texts), "kept", "id")
        )
    )
    model = fit_quality_model(stats_df, make_df(spark, LABELS_SCHEMA, []))
    rows = collect_sorted_by_id(score_quality(stats_df, model))
    assert [(row.base_failed, row.kept) for row in rows] == [(True, False)] * 4 + [
        (False, True)
    ] * 3
    assert model.threshold == UNCALIBRATED_THRESHOLD
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    stats_df = with_text_statistics(make_texts_df(spark, []))
    assert (
        score_quality(
            stats_df,
            fit_quality_model(stats_df, make_df(spark, LABELS_SCHEMA, [(1, 1)])),
        ).collect()
        == []
    )
