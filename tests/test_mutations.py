from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewarden.operators import mutations
from tablewarden.sources.stored_table import Batch
from tests.helpers import assert_same_rows, make_df, get_query_plan

SCHEMA = "key string, country string, flag bigint"
TARGET = [("a", "FR", 0), ("a", "DE", None), (None, "X", 1)]
SOURCE = [("a", None, 1), ("b", "SP", 0), ("b", "SP", 0), (None, "Z", 0)]


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("t").create_as(make_df(spark, SCHEMA, TARGET))


def test_update_uses_original_values_and_skips_null_conditions(table):
    mutations.update_where(
        table, F.col("flag") == 0, {"key": F.col("country"), "country": F.col("key")}
    )
    assert_same_rows(table.read(), [("FR", "a", 0), ("a", "DE", None), (None, "X", 1)])
    with pytest.raises(ValueError, match="missing"):
        mutations.update_where(table, F.lit(True), {"missing": F.lit(1)})


def test_delete_keeps_rows_where_condition_is_null(table):
    mutations.delete_where(table, F.col("flag") >= 0)
    assert_same_rows(table.read(), [("a", "DE", None)])


def test_mutations_move_and_delete_rows_across_partitions(spark, warehouse):
    table = warehouse.table("t", partition_by="flag").create_as(
        make_df(spark, SCHEMA, TARGET)
    )
    mutations.update_where(table, F.col("country") == "FR", {"flag": F.lit(1)})
    mutations.delete_where(table, F.col("country") == "DE")
    assert_same_rows(table.read(), [("a", "FR", 1), (None, "X", 1)])
    assert table.partitions_of(table.read()) == {"1"}


def test_insert_missing_inserts_source_duplicates_and_null_keys(spark, table):
    mutations.insert_missing(table, make_df(spark, SCHEMA, SOURCE), ["key"])
    assert_same_rows(table.read(), TARGET + SOURCE[1:])
    mutations.insert_missing(table, make_df(spark, SCHEMA, SOURCE), ["key"])
    assert_same_rows(table.read(), TARGET + SOURCE[1:] + SOURCE[3:])


def test_upsert_updates_all_matched_rows(spark, table):
    mutations.upsert(table, make_df(spark, SCHEMA, SOURCE), ["key"])
    assert_same_rows(table.read(), [("a", None, 1), (None, "X", 1), *SOURCE])


def test_ambiguous_upsert_fails_and_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="Several source rows"):
        mutations.upsert(
            table, make_df(spark, SCHEMA, [("a", "US", 1), ("a", "UK", 1)]), ["key"]
        )
    assert_same_rows(table.read(), TARGET)


def test_delete_rewrites_only_affected_appends(spark, warehouse):
    table = warehouse.table("t", partition_by="flag")
    table.append(make_df(spark, SCHEMA, [("new", "FR", 0), ("new", "DE", None)]))
    unaffected_files = set(table.read().inputFiles())
    table.append(
        make_df(
            spark, SCHEMA, [("old", "FR", 0), ("kept", "FR", 0), ("old", "DE", None)]
        )
    )
    mutations.delete_where(table, F.col("key") == "old")
    assert_same_rows(
        table.read(), [("new", "FR", 0), ("new", "DE", None), ("kept", "FR", 0)]
    )
    assert unaffected_files < set(table.read().inputFiles())

    version = table.version()
    mutations.delete_where(table, F.col("key") == "old")
    assert table.version() == version


def test_find_unmatched_rows_broadcasts_small_source(spark):
    source_df = make_df(spark, "id bigint", [(5,), (-1,), (-1,), (None,)])
    unmatched_df = mutations.find_unmatched_rows(
        source_df, spark.range(2_000_000), ["id"]
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(unmatched_df)
    assert_same_rows(unmatched_df, [(-1,), (-1,), (None,)])


def test_incremental_aggregates_group_null_keys_and_skip_replayed_batches(
    spark, warehouse
):
    def sum_flags(df):
        return df.groupBy("key", "country").agg(F.sum("flag").alias("flag"))

    table = warehouse.table("t", partition_by="country").create(SCHEMA)
    mutations.update_incremental_aggregates(
        table,
        make_df(spark, SCHEMA, [("a", "FR", 1), (None, None, 1)] * 2),
        sum_flags,
        Batch("s", 0),
    )
    unaffected_files = table.read({"FR"}).inputFiles()
    for _ in range(2):
        mutations.update_incremental_aggregates(
            table,
            make_df(spark, SCHEMA, [(None, None, 5), ("b", "SP", 0)]),
            sum_flags,
            Batch("s", 1),
        )
    assert_same_rows(
        mutations.read_incremental_aggregates(table, sum_flags),
        [("a", "FR", 2), (None, None, 7), ("b", "SP", 0)],
    )
    assert table.read({"FR"}).inputFiles() == unaffected_files


def test_get_latest_records_returns_one_whole_row_per_key(spark):
    df = make_df(spark, SCHEMA, [("a", "FR", 1), ("a", None, 2), (None, "X", 0)])
    assert_same_rows(
        mutations.get_latest_records(df, ["key"], ["flag"]),
        [("a", None, 2), (None, "X", 0)],
    )
