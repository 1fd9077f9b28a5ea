from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewarden.operators import joins
from tablewarden.operators.folders import join_covering_folders
from tablewarden.operators.joins import (
    join_without_broadcast,
    fan_out_join,
    prepare_fan_out_join,
    skew_join,
)
from tablewarden.operators.numbering import with_ranks, with_row_numbers
from tablewarden.scratch import materialize, make_broadcastable
from tablewarden.session import session_settings
from tests.helpers import assert_same_rows, make_df, get_query_plan, plans_of_writes

AQE_DISABLED_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}

# Default adaptive query execution (AQE) behavior, with size thresholds scaled down for the test data.
AQE_ENABLED_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_largest_task_share(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def sides(spark):
    hot_left = [(1, "a", 0)] * 40
    hot_right = [(1, "a", value) for value in range(30)]
    left = make_df(
        spark,
        "k int, s string, x int",
        hot_left + [(None, "a", 1)] * 30 + [(k, "b", k) for k in range(20)],
    )
    other_right = [(None, "a", 0), (3, "b", 1), (3, None, 2), (2**40, "b", 3)]
    return left, make_df(spark, "k bigint, s string, y int", hot_right + other_right)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("settings", "helper_key"),
    [(AQE_ENABLED_SETTINGS, "_key_hash"), (AQE_DISABLED_SETTINGS, "_left_slice")],
)
def test_skew_join_matches_plain_join(
    spark, nothing_is_small, sides, how, settings, helper_key
):
    left, right = sides
    with session_settings(spark, settings):
        joined_df = skew_join(left, right, ["k", "s"], how)
        expected_df = left.join(right, ["k", "s"], how)
        assert helper_key in get_query_plan(joined_df)
        assert joined_df.dtypes == expected_df.dtypes
        assert_same_rows(joined_df, expected_df)


def test_salted_fan_out_join_matches_plain_join(nothing_is_small, sides):
    left, right = sides
    assert_same_rows(
        fan_out_join(left, right, ["k", "s"]), left.join(right, ["k", "s"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_without_broadcast_uses_sort_merge_for_small_inputs(sides, how):
    left, right = map(materialize, sides)
    joined_df = join_without_broadcast(left, right, ["k", "s"], how)
    assert_same_rows(joined_df, left.join(right, ["k", "s"], how))
    assert "SortMergeJoin" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    "settings",
    [AQE_ENABLED_SETTINGS, AQE_DISABLED_SETTINGS],
    ids=["adaptive", "salted"],
)
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, nothing_is_small, settings
):
    ids_df = spark.range(9_000, numPartitions=16)
    left = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha2(string(id), 512) AS text"
    )
    right = ids_df.groupBy(F.abs("id").alias("k")).count()
    with session_settings(spark, settings):
        joined_df = skew_join(left, right, "k", "left").withColumn(
            "task", F.spark_partition_id()
        )
        task_counts = (
            joined_df.groupBy("k", "task")
            .agg(F.sum("count").alias("rows"), F.max("text"))
            .collect()
        )
    assert sum(row.rows for row in task_counts) == 9_000
    assert max(row.rows for row in task_counts) < 0.1 * 9_000


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["salted", "broadcast"])
def test_fan_out_join_distributes_key_skewed_on_both_sides(spark, threshold):
    skewed_df = spark.range(900, numPartitions=1).selectExpr(
        "if(id < 300, 0, id) AS k", "id"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": threshold,
    }
    with session_settings(spark, settings):
        assert (
            get_largest_task_share(
                fan_out_join(skewed_df, skewed_df.toDF("k", "other"), "k")
            )
            < 0.2
        )


def test_prepared_join_distributes_hot_key_without_losing_rows(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    left = spark.range(900).selectExpr(
        "CASE WHEN id < 300 THEN 0 WHEN id > 310 THEN id END AS k", "id"
    )
    right = left.toDF("k", "other")
    with session_settings(spark, AQE_ENABLED_SETTINGS):
        joined_df = prepare_fan_out_join(right, "k")(left)
        assert get_largest_task_share(joined_df) < 0.2
        assert_same_rows(joined_df, left.join(right, "k"))


def test_prepared_join_distributes_hot_key_when_broadcasting(spark):
    edges_df = materialize(spark.range(600).selectExpr("0 AS k", "id"))
    with session_settings(spark, AQE_ENABLED_SETTINGS):
        joined_df = prepare_fan_out_join(edges_df.toDF("k", "other"), "k")(
            edges_df.coalesce(1)
        )
        assert "BroadcastHashJoin" in get_query_plan(joined_df)
        assert get_largest_task_share(joined_df) < 0.2


def test_broadcast_decision_uses_measured_size(spark):
    large_df = spark.range(200_000).select(
        F.col("id").alias("k"), F.sha1(F.col("id").cast("string")).alias("text")
    )
    small_df = large_df.groupBy(F.least("k", F.lit(3)).alias("k")).count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in get_query_plan(
            skew_join(large_df, make_broadcastable(small_df), "k")
        )
        assert "BroadcastHashJoin" in get_query_plan(
            skew_join(make_broadcastable(small_df), large_df, "k")
        )
        assert "BroadcastHashJoin" in get_query_plan(
            fan_out_join(large_df, small_df, "k")
        )
        assert "BroadcastHashJoin" in get_query_plan(
            fan_out_join(small_df, large_df, "k")
        )
        assert "Broadcast" not in get_query_plan(
            skew_join(large_df, make_broadcastable(large_df.distinct()), "k")
        )
        assert "Broadcast" not in get_query_plan(
            fan_out_join(large_df, large_df.distinct(), "k")
        )


def test_folder_join_matches_whole_path_segments_only(spark):
    paths_df = make_df(
        spark,
        "path string",
        [("s://a/b/c.txt",), ("s://a/bc/",), ("s://a/b",), ("plain",), (None,)],
    )
    folders_df = make_df(
        spark, "folder string", [("s://a/",), ("s://a/b/",), ("s://A/",)]
    )
    assert_same_rows(
        join_covering_folders(paths_df, "path", folders_df),
        [
            ("s://a/", "s://a/b/c.txt"),
            ("s://a/b/", "s://a/b/c.txt"),
            ("s://a/", "s://a/bc/"),
            ("s://a/", "s://a/b"),
        ],
    )


def test_row_numbers_have_no_gaps_and_ignore_partitioning(spark):
    numbered_dfs = [
        with_row_numbers(spark.range(500, numPartitions=n), "number", ["id"])
        for n in (1, 7)
    ]
    assert sorted(row.number for row in numbered_dfs[0].collect()) == list(
        range(1, 501)
    )
    assert_same_rows(*numbered_dfs)


@pytest.mark.parametrize(
    "settings", [AQE_ENABLED_SETTINGS, AQE_DISABLED_SETTINGS], ids=["adaptive", "fixed"]
)
def test_ranks_follow_global_order_across_partitions(spark, settings):
    values_df = spark.range(500, numPartitions=7).selectExpr(
        "nullif(id * 37 % 500, 0) AS range"
    )
    with session_settings(spark, settings), plans_of_writes() as plans:
        ranked_df = with_ranks(values_df, "rank", F.col("range").desc_nulls_last())
        assert_same_rows(
            ranked_df, [(500 - rank or None, rank) for rank in range(1, 501)]
        )
        assert "SinglePartition" not in "".join([*plans, get_query_plan(ranked_df)])
        assert with_ranks(values_df.limit(0), "rank", "range").isEmpty()
