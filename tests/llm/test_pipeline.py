"""End-to-end tests of the pipeline on synthetic documents."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tablewarden.llm.tables import CORPUS_TABLES
from tablewarden.scratch import materialize
from tests.helpers import add_input_file, make_df
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.llm.plain import generate_text

BENCHMARK_ITEM = generate_text(500, 30)
ALL_NULL_ROW = (None, None, None, None, None)
EMPTY_TEXT_ROW = (1, "", "aa", None, 0)
NULL_ID_ROW = (None, generate_text(1, 40), "aa", None, None)
DUPLICATE_ROW = (2, generate_text(2, 40), "aa", None, 7)
DUPLICATE_ID_ROW = (2, generate_text(3, 40), None, None, 7)
LONG_CONTAMINATED_ROW = (
    3,
    f"{generate_text(4, 100_000)} {BENCHMARK_ITEM}",
    "aa",
    None,
    7,
)
EDGE_CASE_ROWS = [
    ALL_NULL_ROW,
    EMPTY_TEXT_ROW,
    NULL_ID_ROW,
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    DUPLICATE_ID_ROW,
    LONG_CONTAMINATED_ROW,
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [ALL_NULL_ROW, EMPTY_TEXT_ROW],
    "near_dedup": [ALL_NULL_ROW, DUPLICATE_ROW],
    "decontamination": [LONG_CONTAMINATED_ROW],
    "mixing": [],
    "sharding": [],
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [generate_text(n, 900 if n == 0 else 30) for n in range(60)]
    texts += [
        None,
        "1 2 3",
        texts[0],
        f"{texts[0]} more",
        f"{generate_text(501, 20)} {BENCHMARK_ITEM}",
    ]
    rows = [
        (n, text, "aa", "small" if 0 < n < 6 else None, len(text or ""))
        for n, text in enumerate(texts)
    ]
    add_input_file(
        tmp_path,
        "benchmark",
        make_df(spark, CORPUS_TABLES["benchmark"], [(1, BENCHMARK_ITEM)]),
    )

    docs_df, stage_outputs = make_df(spark, CORPUS_TABLES["documents"], rows), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = Counter(row[:5] for row in docs_df.collect())

    assert stage_outputs["language_id"] == Counter(rows[:60] + rows[62:])
    assert stage_outputs["near_dedup"] == Counter(rows[:60] + rows[64:])
    assert stage_outputs["decontamination"] == Counter(rows[:60])
    assert [stage_outputs["mixing"][row] for row in rows[1:6]] == [3] * 5
    assert {stage_outputs["mixing"][row] for row in rows[6:60]} == {0, 1}
    assert stage_outputs["sharding"] == stage_outputs["mixing"]
    assert docs_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "size",
        "shard",
        "slot",
    ]


@pytest.mark.parametrize("name", DROPPED_ROWS_BY_STAGE)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name
):
    add_input_file(
        tmp_path,
        "benchmark",
        make_df(spark, CORPUS_TABLES["benchmark"], [(1, BENCHMARK_ITEM), (None, None)]),
    )
    docs_df = make_df(spark, CORPUS_TABLES["documents"], EDGE_CASE_ROWS)
    docs_df = with_conflicting_columns(
        docs_df, "score", "fingerprint", "contaminated", "rank", "weight", "epoch"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    rows = result_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_ROWS) - Counter(
        DROPPED_ROWS_BY_STAGE[name]
    )
    assert result_df.columns == docs_df.columns + (
        ["size", "shard", "slot"] if name == "sharding" else []
    )
    assert_conflicting_columns_preserved(rows)


def test_corpus_without_language_labels_retains_valid_rows(spark, tmp_path):
    docs_df = make_df(
        spark,
        CORPUS_TABLES["documents"],
        [ALL_NULL_ROW, DUPLICATE_ID_ROW, (4, "1 2 3", None, None, 5)],
    )
    assert [
        tuple(row)
        for row in corpus_pipeline.identify_language(
            spark, docs_df, str(tmp_path)
        ).collect()
    ] == [DUPLICATE_ID_ROW]


def test_empty_tables(spark, tmp_path):
    for table in ("documents", "benchmark"):
        add_input_file(tmp_path, table, make_df(spark, CORPUS_TABLES[table], []))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
