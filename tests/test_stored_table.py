from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewarden import Warehouse
from tablewarden.operators import compaction
from tablewarden.operators.compaction import compact, file_counts
from tablewarden.sources.stored_table import Batch
from tests.helpers import assert_same_rows, make_df, plans_of_writes, stopped

SCHEMA = "part bigint, value string"


def test_create_makes_empty_table_and_is_noop_if_table_exists(spark, warehouse):
    table = warehouse.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create(SCHEMA).read().dtypes == [
        ("part", "bigint"),
        ("value", "string"),
    ]
    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    table.create("other int").create_as(make_df(spark, SCHEMA, [(2, "b")]))
    assert_same_rows(table.read(), [(1, "a")])


def test_append_resolves_columns_by_name(spark, warehouse):
    table = warehouse.table("t").create(SCHEMA)
    table.append(make_df(spark, "value string, part int", [("a", 1)]))
    table.append(make_df(spark, "value string", [("b",)]))
    with pytest.raises(ValueError, match="extra"):
        table.append(make_df(spark, "extra string", [("c",)]))
    assert_same_rows(table.read(), [(1, "a"), (None, "b")])


def test_interrupted_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("t").create_as(make_df(spark, SCHEMA, [(1, "a")]))
    with stopped("t"):
        table.overwrite(table.read().withColumn("value", F.lit("b")))
    assert_same_rows(Warehouse(spark, warehouse.root).table("t").read(), [(1, "a")])
    assert len(table.superseded_folders()) == 1


def test_batch_append_is_idempotent_per_source(spark, warehouse):
    table = warehouse.table("t")
    for source, batch_id in [
        ("s", 0),
        ("s", 0),
        ("s", 1),
        ("s", 0),
        ("other", 0),
        ("s", 2),
        ("s", 3),
    ]:
        table.append(
            make_df(spark, SCHEMA, [(batch_id, source)]), Batch(source, batch_id)
        )
    assert_same_rows(
        table.read(), [(0, "s"), (1, "s"), (2, "s"), (3, "s"), (0, "other")]
    )
    assert table.version() == 5


def test_overwrite_replaces_only_specified_partitions(spark, warehouse):
    table = warehouse.table("t", partition_by="part")
    table.overwrite(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "c"), (2**40, "d")])
    )
    original_df = table.read()
    unaffected_files = table.read({str(2**40)}).inputFiles()
    table.overwrite(
        make_df(spark, SCHEMA, [(None, "C"), (3, "e")]), partitions={"1", None}
    )
    assert_same_rows(table.read(), [(2, "b"), (None, "C"), (2**40, "d"), (3, "e")])
    assert (
        table.read().dtypes
        == original_df.dtypes
        == [("part", "bigint"), ("value", "string")]
    )
    assert set(unaffected_files) < set(table.read().inputFiles())
    assert original_df.count() == 4
    assert len(table.superseded_folders()) == 2


def test_table_reopened_by_name_preserves_partitioning(spark, warehouse):
    warehouse.table("t", partition_by="part").append(make_df(spark, SCHEMA, [(1, "a")]))
    table = Warehouse(spark, warehouse.root).table("t")
    assert_same_rows(
        table.append(make_df(spark, SCHEMA, [(2, "b")])).read_back(), [(2, "b")]
    )
    assert_same_rows(table.read({"2"}), [(2, "b")])
    table.truncate()
    assert (table.read().count(), table.read().columns) == (0, ["part", "value"])


def test_conflicting_concurrent_write_is_rejected(spark, warehouse, monkeypatch):
    table = warehouse.table("t").create(SCHEMA)
    concurrent_writer = Warehouse(spark, warehouse.root).table("t")
    write_folder = table._write_folder

    def write_after_concurrent_commit(*args):
        concurrent_writer.append(make_df(spark, SCHEMA, [(1, "rival")]))
        return write_folder(*args)

    monkeypatch.setattr(table, "_write_folder", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, SCHEMA, [(2, "late")]))
    assert_same_rows(table.read(), [(1, "rival")])


@pytest.mark.parametrize("partition_by", ["part", None])
def test_compaction_preserves_rows_and_balances_file_sizes(
    spark, warehouse, partition_by
):
    table = warehouse.table("t", partition_by)
    rows = [(1, "copy")] * 50 + [(None, "x")]
    for _ in range(4):
        table.append(make_df(spark, SCHEMA, rows))
    table.append(make_df(spark, SCHEMA, [(2, "alone")]))
    with stopped("t"):
        compact(table, target_rows=100)
    assert table.read().count() == 205

    compact(table, target_rows=100)
    assert_same_rows(table.read(), rows * 4 + [(2, "alone")])
    assert_same_rows(
        file_counts(table),
        [(1, 200, 2), (None, 4, 1), (2, 1, 1)] if partition_by else [(205, 3)],
    )
    assert (
        table.read()
        .groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )

    version = table.version()
    compact(table, target_rows=100)
    assert table.version() == version


def test_auto_compaction_on_append_merges_small_files_and_skips_full_files(
    spark, warehouse, monkeypatch
):
    def append_batch(batch_id: int, num_rows: int = 1):
        table = Warehouse(spark, warehouse.root).table("t", partition_by="part")
        table.append(
            make_df(spark, SCHEMA, [(None, str(batch_id))] * num_rows),
            Batch("s", batch_id),
        )
        return table

    monkeypatch.setattr(compaction, "TARGET_ROWS", 100)
    (full_file,) = append_batch(0, num_rows=50).read().inputFiles()
    assert [
        len(append_batch(batch_id).read().inputFiles()) for batch_id in range(1, 5)
    ] == [2, 3, 4, 5]
    warehouse.table("t").mark_for_compaction()
    assert [
        len(append_batch(batch_id).read().inputFiles()) for batch_id in (5, 5, 6, 7, 8)
    ] == [2, 2, 3, 4, 2]
    assert full_file in warehouse.table("t").read().inputFiles()
    assert_same_rows(
        warehouse.table("t").read(),
        [(None, "0")] * 50 + [(None, str(n)) for n in range(1, 9)],
    )


def append_numbers(
    table, row_counts: list[int], partition_values: list[str | None]
) -> None:
    """Run one append per row count, adding that many new consecutive IDs for each partition value."""
    partition_col = F.explode(F.lit(partition_values).cast("array<string>")).alias(
        "part"
    )
    for count, end in zip(row_counts, accumulate(row_counts), strict=True):
        table.append(
            table.spark.range(end - count, end, numPartitions=1).select(
                partition_col, "id"
            ),
            rebalance=False,
        )


def count_rows_per_file(table) -> list[int]:
    return sorted(
        row_count
        for _, row_count in table.read()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )


def test_large_partitions_compact_without_shuffle_using_one_task_per_file(
    warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "TARGET_ROWS", 60_000)
    table = warehouse.table("t", partition_by="part")
    partition_values = ["a b/[c]%", None]
    append_numbers(table, [25_000, 25_000, 20_000, 20_000], partition_values)
    table.mark_for_compaction()
    original_df = table.read()
    with plans_of_writes() as plans:
        table.append(original_df.limit(0))
    _, compaction_plan = plans
    assert "Exchange" not in compaction_plan
    assert count_rows_per_file(table) == [45_000] * 4
    assert (
        len({Path(path).name.split("-")[1] for path in table.read().inputFiles()}) == 4
    )
    assert (
        table.read().schema == original_df.schema
        and original_df.exceptAll(table.read()).isEmpty()
    )


def test_compaction_splits_oversized_file(warehouse):
    table = warehouse.table("t")
    append_numbers(table, [99_998, 1, 1], ["a"])
    compact(table, target_rows=60_000)
    assert count_rows_per_file(table) == pytest.approx([50_000] * 2, abs=1)


def test_compaction_replaces_shuffled_and_unshuffled_partitions_atomically(
    warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "_MOST_SCANS", 2)
    table = warehouse.table("t", partition_by="part", period="int(id % 20001 = 0)")
    append_numbers(table, [20_001] * 4, ["a", "b"])
    original_df = table.read()
    version = table.version()
    with stopped("t"):
        compact(table, target_rows=50_000)
    assert set(table.read().inputFiles()) == set(original_df.inputFiles())

    compact(table, target_rows=50_000)
    assert (table.version(), count_rows_per_file(table)) == (
        version + 1,
        [4] * 2 + [40_000] * 4,
    )
    assert original_df.exceptAll(table.read()).isEmpty()


def test_warehouse_root_defaults_to_unique_checkpoint_subdirectory(spark, warehouse):
    assert Path(warehouse.root).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert Warehouse(spark).root != warehouse.root
