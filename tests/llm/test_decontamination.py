"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tablewarden.llm.decontamination import (
    ItemIndex,
    drop_contaminated,
    flag_contaminated,
)
from tablewarden.llm.tables import CORPUS_TABLES
from tablewarden.llm.tiling import greedy_string_tiling
from tests.helpers import make_df, get_query_plan
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text


def brute_force_greedy_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    """Compute a reference greedy tiling by repeatedly taking the longest match over all pairs of positions."""
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []

    def match_at(i: int, j: int) -> tuple[int, int, int]:
        return (
            i,
            j,
            next(n for n in range(len(pattern)) if pattern[i + n] != text[j + n]),
        )

    while True:
        matches = (
            match_at(i, j) for i in range(len(pattern)) for j in range(len(text))
        )
        i, j, length = max(matches, key=lambda match: match[2])
        if length < min_length:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = ["in a tile"] * length, [
            "covered"
        ] * length


@pytest.mark.parametrize("seed", range(40))
def test_greedy_tiling_matches_brute_force(seed):
    rng = random.Random(seed)
    parts = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(4)]
    pattern, text = (sum(rng.choices(parts, k=4), []) for _ in range(2))
    assert greedy_string_tiling(
        pattern, text, 1 + seed % 5
    ) == brute_force_greedy_tiling(pattern, text, 1 + seed % 5)


def test_seed_index_matches_all_pairs_tiling():
    rng = random.Random(0)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(0, size)) for _ in range(25)]
        for size in (16, 40)
    )
    index = ItemIndex(
        [(n, " ".join(item).encode()) for n, item in enumerate(items)],
        3,
        threshold=0.7,
        min_words=6,
    )
    matches = index.best_matches(
        pa.array([" ".join(text).encode() for text in texts])
    ).to_pylist()
    for text, match in zip(texts, matches, strict=True):
        overlaps = [
            (
                sum(tile[2] for tile in brute_force_greedy_tiling(item, text, 3)),
                len(item),
            )
            for item in items
        ]
        candidates = [
            (-n / size, item)
            for item, (n, size) in enumerate(overlaps)
            if n >= max(0.7 * size, min(6, size), 1)
        ]
        assert (match and (-match["coverage"], match["item_id"])) == min(
            candidates, default=None
        )
    assert None in matches and any(matches)


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_flags_copied_reordered_and_edited_items(spark, block_bytes):
    item_words = generate_text(1, 40).split()
    other_item = generate_text(2, 40)
    expected_by_text = {
        f"{generate_text(3, 100_000)} {' '.join(item_words).upper()}!": (1, 1.0),
        f" — {generate_text(4, 9)}, ".join(
            " ".join(item_words[i : i + 5]) for i in range(35, -1, -5)
        ): (1, 1.0),
        " ".join(
            "edit" if i % 10 == 4 else word for i, word in enumerate(item_words)
        ): (1, 0.9),
        " ".join(item_words[:20]): (1, 0.5),
        " ".join(item_words[:19] * 3): (None, 0.0),
        " ".join(sorted(item_words)): (None, 0.0),
        f"{' '.join(item_words[:30])} {other_item}": (2, 1.0),
        "彼は言った、吾輩は猫である名前はまだ無い。": (4, 1.0),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, 0.0)),
    }
    items = [
        (1, " ".join(item_words)),
        (3, other_item),
        (2, other_item),
        (2, other_item),
        (4, "吾輩は猫である。名前はまだ無い"),
        (5, None),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, expected_by_text), "item_id", "Coverage"
    )
    flagged_df = flag_contaminated(
        docs_df,
        make_df(spark, CORPUS_TABLES["benchmark"], items),
        block_bytes=block_bytes,
    )
    rows = collect_sorted_by_id(flagged_df)
    assert [(row.item_id, row.coverage) for row in rows] == list(
        expected_by_text.values()
    )
    assert all(
        row.contaminated == bool(row.tiles) == (row.coverage > 0) for row in rows
    )
    assert [
        rows[0].text[start:end].lower().split() for start, end in rows[0].tiles
    ] == [item_words]
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in get_query_plan(flagged_df)


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, None),
        (2, generate_text(2, 20)),
        (2, generate_text(2, 20)),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    benchmark_df = make_df(
        spark, CORPUS_TABLES["benchmark"], [(None, generate_text(1, 20))]
    )
    assert list(
        map(tuple, collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df)))
    ) == [*rows[3:], (None, None)]


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, "too short")]])
def test_empty_tables(spark, items):
    benchmark_df = make_df(spark, CORPUS_TABLES["benchmark"], items)
    assert (
        drop_contaminated(
            make_texts_df(spark, ["too short", generate_text(1, 9)]), benchmark_df
        ).count()
        == 2
    )
    assert flag_contaminated(make_texts_df(spark, []), benchmark_df).collect() == []
