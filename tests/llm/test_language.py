"""Tests for language identification, using three synthetic languages."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tablewarden.llm import chain
from tablewarden.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tablewarden.llm.words import tokenize_letters
from tests.helpers import make_df, get_query_plan
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.plain import generate_text

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ru", "sen", "ta"),
    "bb": ("sch", "ung", "ö", "mi", "ter", "ta"),
    "cc": ("да", "не", "ко", "ли", "ст", "ов"),
}
LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 400, "bb": 30, "cc": 5}
    rows = [
        (lang, generate_language_text(lang, seed, 40))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    edge_case_rows = [
        (None, "no label"),
        ("dd", None),
        ("dd", "123"),
        *[("aa", "copy")] * 300,
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows), max_documents=60
    )


@pytest.mark.parametrize("lane_length", [1, 2, 3, 128])
def test_forward_backward_matches_brute_force(lane_length, monkeypatch):
    monkeypatch.setattr(chain, "_LANE_LENGTH", lane_length)
    rng = np.random.default_rng(lane_length)
    scores = rng.normal(size=(3, 7))
    transitions = 2 * rng.normal(size=(3, 3))
    start_mask = np.array([True, False, False, False, False, True, False])
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:], strict=True)
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(7)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(7)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    messages = chain.forward_backward(scores, transitions, start_mask)
    total = marginals[:, 0].sum()
    assert messages.marginals() == pytest.approx(marginals / total, abs=1e-4)
    assert chain.expected_transitions(
        messages, transitions, start_mask
    ) == pytest.approx(transition_counts / total, abs=1e-4)


def test_evidence_propagates_across_many_lanes():
    scores = np.zeros((2, 1000))
    start_mask = np.arange(1000) == 0
    scores[1, 0] = 5
    marginals = chain.forward_backward(scores, 30 * np.eye(2), start_mask).marginals()
    assert marginals[1] == pytest.approx(1 / (1 + np.exp(-5)), abs=1e-4)


def test_tokens_are_case_insensitive_letter_sequences():
    text = "Éa, ÉA—x1y \u0301 e\u0301 日本"
    words = tokenize_letters(pa.array([text.encode(), b"", b"a\xffb"]))
    assert [
        text[start:end]
        for start, end in zip(words.starts[:7], words.ends[:7], strict=True)
    ] == [*("Éa", "ÉA", "x", "y", "e\u0301", "日", "本")]
    assert list(words.first_word) == [0, 7, 7, 9]
    assert words.hashes[0] == words.hashes[1] != words.hashes[2]


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rows = [
        (lang, generate_language_text(lang, 1000 + seed, 6))
        for lang in SYLLABLES
        for seed in range(50)
    ]
    predictions_df = identify_languages(make_df(spark, LABELLED_SCHEMA, rows), model)
    assert model.languages == list(SYLLABLES)
    assert all(row.lang_pred == row.lang for row in predictions_df.collect())
    assert "Exchange" not in get_query_plan(predictions_df)


def test_detects_language_switches_and_labels_ambiguous_words_by_context(spark, model):
    sizes = {"bb": 5, "aa": 20}
    segments = [
        (
            lang,
            f"{generate_language_text(lang, 1, 9)} mita {generate_language_text(lang, 2, size)}",
        )
        for lang, size in sizes.items()
    ]
    segments.append(("cc", generate_language_text("cc", 3, 5)))
    (row,) = identify_languages(
        make_texts_df(spark, [". ".join(text for _, text in segments)]), model
    ).collect()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.spans
    ] == segments
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(30 / 50, abs=0.03))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3",
        "\u0301",
        "日",
        generate_language_text("bb", 1, 150_000),
        "kalo",
        "kalo",
    ]
    rows = collect_sorted_by_id(
        identify_languages(
            with_conflicting_columns(make_texts_df(spark, texts), "score"), model
        )
    )
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:5]] == [
        ("und", 0.0, [])
    ] * 5
    assert rows[5].lang_pred in SYLLABLES and 0 < rows[5].score <= 1
    assert [row.lang_pred for row in rows[6:]] == ["bb", "aa", "aa"]
    assert rows[6].spans[-1].end == len(texts[6])
    assert_conflicting_columns_preserved(rows)


def test_filters_out_texts_without_a_dominant_language(spark, model):
    texts = [
        None,
        "42",
        " ".join(generate_language_text(lang, 1, 20) for lang in SYLLABLES),
        generate_language_text("cc", 1, 3),
    ]
    assert [
        tuple(row)
        for row in filter_by_language_score(
            make_texts_df(spark, texts), model
        ).collect()
    ] == [(3, texts[3])]


def test_unseen_script_does_not_contribute_to_language_scores(spark, model):
    unknown_text = generate_text(1, 30, ("κα", "λο", "μι"))
    known_text = generate_language_text("aa", 1, 10)
    texts_df = make_texts_df(
        spark,
        [
            unknown_text,
            f"{known_text} {unknown_text}",
            f"{generate_language_text('aa', 2, 90)} {unknown_text}",
        ],
    )
    unknown_row, mixed_row, _ = collect_sorted_by_id(
        identify_languages(texts_df, model)
    )
    assert unknown_row.lang_pred in SYLLABLES and 0 < unknown_row.score <= 0.01
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "aa",
        pytest.approx(10 / 40, abs=0.02),
    )
    assert [
        (span.lang, mixed_row.text[span.start : span.end]) for span in mixed_row.spans
    ] == [("aa", known_text), ("und", unknown_text)]
    assert [
        row.doc_id for row in filter_by_language_score(texts_df, model).collect()
    ] == [2]


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            make_df(spark, LABELLED_SCHEMA, [(lang, "kalo") for lang in SYLLABLES]),
            max_languages=2,
        )


def test_empty_tables(spark, model):
    assert identify_languages(make_texts_df(spark, []), model).collect() == []
    empty_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(make_texts_df(spark, ["kalo"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
