from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewarden.llm.columns import word_count
from tablewarden.llm.mixing import assign_cyclic_weights, mix_sources, with_copy_counts
from tablewarden.scratch import materialize
from tablewarden.session import session_settings
from tests.helpers import assert_same_rows, make_df, get_query_plan, plans_of_writes
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.plain import EDGE_CASE_TEXTS, words_of

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def plan_copies(spark, rows, weights, **options):
    sizes_df = make_df(spark, SIZES_SCHEMA, rows)
    return with_copy_counts(
        sizes_df,
        make_df(spark, WEIGHTS_SCHEMA, weights),
        F.col("size"),
        F.col("doc_id"),
        **options,
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a budget of 1,000, "a" would get 500 and is capped at 30. Then "b" would get 582 and is capped at 330.
    rows = [(1, "a", 10), (2, "b", 110), (3, "c", 400), (4, None, 480)]
    mix_df = plan_copies(
        spark,
        rows,
        [("a", 5.0), ("b", 3.0), ("c", 1.0), (None, 0.5), (None, 0.5), ("absent", 9.0)],
    )
    assert_same_rows(
        mix_df.select("source", "source_size", "target", "copies"),
        [
            ("a", 10, 30.0, 3),
            ("b", 110, 330.0, 3),
            ("c", 400, 320.0, 1),
            (None, 480, 320.0, 1),
        ],
    )


def test_targets_are_met_within_half_a_document_regardless_of_row_order(
    spark, nothing_is_small
):
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["hot"] * 6 + ["b", "b", None]), rng.randint(0, 40))
        for n in range(3000)
    ]
    weights = [("hot", 1.0), ("b", 2.0), (None, 1.0)]
    with plans_of_writes() as plans:
        mix_df = plan_copies(spark, rows, weights, max_epochs=2.5)
    result = mix_df.collect()
    sampled_sizes = Counter()
    for row in result:
        sampled_sizes[row.source, row.target] += row.size * row.copies
        assert row.copies - row.target // row.source_size in (0, 1)
    assert all(
        abs(num_words - target) <= 20
        for (_, target), num_words in sampled_sizes.items()
    )
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(size for *_, size in rows)
    )
    assert_same_rows(
        plan_copies(spark, rows[::-1], weights, max_epochs=2.5), map(tuple, result)
    )
    assert "Python" not in "".join([*plans, get_query_plan(mix_df)])


def test_sources_without_weight_or_size_and_budget_exceeding_all_caps(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", None),
        (2, "empty", 0),
        (3, "unknown", 90),
        (4, "zero", 5),
    ]
    mix_df = plan_copies(
        spark, rows, [("a", 1.0), ("empty", 1.0), ("zero", 0.0), ("unknown", None)]
    )
    assert_same_rows(
        mix_df.select("source", "target", "copies"),
        [("a", 60.0, 3)] * 3
        + [("empty", 0.0, 0), ("unknown", 0.0, 0), ("zero", 0.0, 0)],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, "source string", [("b",), (None,), ("é",), ("B",), ("b",), ("",)]
    )
    assert_same_rows(
        assign_cyclic_weights(sources_df, [5, 2, 1]),
        [("", 5.0), ("B", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)],
    )


def test_ranking_many_sources_avoids_single_partition_shuffle(spark):
    sources_df = spark.range(4000, numPartitions=5).selectExpr(
        "format_string('host%04d', id % 2000) AS source"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), plans_of_writes() as plans:
        weights_df = assign_cyclic_weights(sources_df, [5, 2, 1])
        assert "SinglePartition" not in "".join([*plans, get_query_plan(weights_df)])
    assert_same_rows(
        weights_df, [(f"host{n:04d}", (5.0, 2.0, 1.0)[n % 3]) for n in range(2000)]
    )


def test_mix_sources_replicates_rows_unchanged(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, SIZES_SCHEMA, [(1, "a", 10), (2, "b", 20)]), "copies", "identity"
    )
    mix_df = mix_sources(
        docs_df,
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]),
        F.col("size"),
        F.col("doc_id"),
    )
    assert mix_df.columns == docs_df.columns
    assert [row.doc_id for row in mix_df.collect()] == [1, 1, 1]
    assert_conflicting_columns_preserved(mix_df.collect())


def test_sizes_are_computed_only_when_planning_the_mix(spark):
    docs_df = materialize(
        make_df(spark, "source string, text string", [("a", "one two")])
    )
    mix_df = mix_sources(
        docs_df,
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]),
        word_count("text"),
        F.col("text"),
    )
    assert "regexp" not in get_query_plan(mix_df)


def test_word_count_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    rows = collect_sorted_by_id(
        make_texts_df(spark, texts).select("doc_id", word_count("text").alias("words"))
    )
    assert [row.words for row in rows] == [len(words_of(text)) for text in texts]


def test_empty_table(spark):
    assert plan_copies(spark, [], [("a", 1.0)]).collect() == []
