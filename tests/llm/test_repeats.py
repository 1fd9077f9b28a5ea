from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tablewarden.llm import suffix_array
from tablewarden.llm.anchors import anchor_runs
from tablewarden.llm.arrays import concat_text_bytes
from tablewarden.llm.repeats import remove_repeated_spans
from tests.helpers import make_df
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    generate_text,
    find_shared_spans,
    without_repeats,
)


def assert_matches_brute_force(rows, length: int) -> None:
    actual = [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]
    assert actual == without_repeats([row.text for row in rows], length)


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_is_sorted(seed, monkeypatch):
    monkeypatch.setattr(suffix_array, "_BLOCK", 16)
    rng = random.Random(seed)
    parts = [
        bytes(rng.choices(b"\x00\nab\xff", k=rng.randint(0, 12))) * rng.randint(1, 9)
        for _ in range(4)
    ]
    texts = [b"".join(rng.choices(parts, k=rng.randint(0, 4))) for _ in range(6)]
    suffixes = [text[offset:] for text in texts for offset in range(len(text) + 1)]
    order = suffix_array.build_suffix_array(
        *concat_text_bytes(pa.array(texts, pa.binary()))
    )
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[offset] for offset in order] == sorted(suffixes)


@pytest.mark.parametrize(("length", "width"), [(1, 1), (9, 6), (30, 20), (30, 1)])
def test_runs_cover_every_window_once_and_equal_windows_share_an_anchor(length, width):
    passage = generate_text(0, 12)
    texts = [
        text.encode()
        for text in (
            generate_text(1, 9) + passage,
            "ab" * 100,
            passage + generate_text(2, 9) + passage,
            "z" * 30,
        )
    ]
    positions, anchor_by_window = [], {}
    for text_index, start, num_windows, anchor, _ in zip(
        *anchor_runs(pa.array(texts), length, width), strict=True
    ):
        for offset in range(start, start + num_windows):
            positions.append((text_index, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + length], anchor
                )
                == anchor
            )
    assert positions == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_removal_handles_length_threshold_intra_document_repeats_and_edge_cases(spark):
    at_threshold, below_threshold = (
        generate_text(seed, 99).replace("é", "e")[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    text_to_split = generate_text(3, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{at_threshold}>{below_threshold}<",
        f"é{at_threshold}è{below_threshold}!",
        "a" * 400,
        "b" * 401,
        "before " + "tick tock " * 200 + "after",
        f"{generate_text(4, 70)} - {generate_text(4, 70)}",
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
        generate_text(5, 30_000) + generate_text(6, 70) + generate_text(7, 500),
        generate_text(6, 70),
        generate_text(5, 30_000)
        .encode()[2**16 - 300 : 2**16 + 500]
        .decode(errors="ignore"),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(8, 90)),
        (None, generate_text(9, 90)),
        (50, generate_text(10, 90)),
        (50, generate_text(10, 90)),
    ]
    documents = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "removed", "Kept"
    )
    result = collect_sorted_by_id(remove_repeated_spans(documents))
    assert len(result) == len(rows)
    assert_matches_brute_force(result, 400)
    assert_conflicting_columns_preserved(result)


def test_splitting_skewed_buckets_does_not_change_result(spark, nothing_is_small):
    long_repeat = generate_text(1, 12)
    short_repeat = generate_text(2, 9)[:30]
    texts = [
        generate_text(100 + n, 5)
        + (long_repeat, short_repeat, "")[n % 3]
        + generate_text(300 + n, 5)
        for n in range(90)
    ]
    texts += ["na " * 100, "na " * 99 + "hey", *[generate_text(3, 20)] * 9]
    assert_matches_brute_force(
        collect_sorted_by_id(
            remove_repeated_spans(
                make_texts_df(spark, texts), length=40, bucket_pieces=4
            )
        ),
        40,
    )


def test_shared_span_of_short_words_is_reported_but_not_removed(spark):
    at_threshold, below_threshold, unshared = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("abc", (51, 50, 60))
    )
    texts = [
        f"one two {at_threshold} three {below_threshold}",
        at_threshold.replace(" ", "\r\n"),
        below_threshold,
        f"{unshared} {unshared}",
    ]
    result = collect_sorted_by_id(
        remove_repeated_spans(make_texts_df(spark, texts), shared_words=51)
    )
    assert [row.shared for row in result] == [[(2, 53)], [(0, 51)], [], []]
    assert [(row.removed, row.kept.decode()) for row in result] == [
        ([], text) for text in texts
    ]


@pytest.mark.parametrize(
    ("words", "bucket_pieces"), [(1, 4096), (9, 4096), (9, 2), (51, 3)]
)
def test_shared_spans_with_edge_cases_duplicates_and_skewed_buckets(
    spark, nothing_is_small, words, bucket_pieces
):
    rng = random.Random(words)
    parts = [generate_text(seed, rng.randint(1, 70)) for seed in range(8)]
    texts = [
        rng.choice([" ", "\n", "\t "]).join(
            [generate_text(n, 3), *rng.choices(parts, k=3)]
        )
        for n in range(100, 140)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 200,
        "na " * 300,
        "na\n" * 99 + "hey",
        "solo " * 400,
        f"{generate_text(20, 60)} " * 9,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(21, 90)),
        (None, generate_text(22, 90)),
        (99, generate_text(23, 90)),
        (99, generate_text(23, 90)),
    ]
    documents = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "Shared", "origin"
    )
    result = collect_sorted_by_id(
        remove_repeated_spans(
            documents, bucket_pieces=bucket_pieces, shared_words=words
        )
    )
    assert len(result) == len(rows)
    assert [row.shared for row in result] == find_shared_spans(
        [row.text for row in result], words
    )
    assert_matches_brute_force(result, 400)
    assert_conflicting_columns_preserved(result)


def test_texts_below_word_threshold_have_no_shared_spans(spark):
    result = collect_sorted_by_id(
        remove_repeated_spans(
            make_texts_df(spark, [None, "x" * 60, "x" * 60, " " * 60]), shared_words=51
        )
    )
    assert [row.shared for row in result] == [[]] * 4


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_texts_df(spark, [])).collect() == []
