from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewarden.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, make_df, get_query_plan, plans_of_writes
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.plain import EDGE_CASE_TEXTS


def assert_balanced_and_gapless(
    rows, num_shards: int, ranges_per_shard: int = 128
) -> None:
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    assert set(by_shard) <= set(range(num_shards))
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    for shard in range(num_shards):
        assert sorted(row.slot for row in by_shard[shard]) == list(
            range(len(by_shard[shard]))
        )
        assert (
            abs(sum(row.size for row in by_shard[shard]) - mean_shard_size)
            <= 2 * mean_shard_size / ranges_per_shard + max_row_size
        )


def test_shards_are_range_partitioned_by_key_and_balanced_by_bytes(
    spark, nothing_is_small
):
    rng = random.Random(1)
    rows = [
        (n, "hot" if n % 3 else f"{n:05}", "x" * rng.randint(0, 5 + n // 20))
        for n in range(3000)
    ]
    documents = make_df(
        spark, "doc_id bigint, site string, text string", [*rows, (-1, None, "é")]
    )
    with plans_of_writes() as plans:
        sharded = assign_shards(documents, 5, key=F.col("site"), ranges_per_shard=16)
    sorted_rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert_balanced_and_gapless(sorted_rows, 5, 16)
    assert [row.site for row in sorted_rows] == [
        None,
        *sorted(site for _, site, _ in rows),
    ]
    assert "Python" not in "".join([*plans, get_query_plan(sharded)])


def test_small_groups_are_not_split_across_shards(spark):
    documents = make_texts_df(
        spark, [f"text {n % 300}" for n in range(900)] + ["x" * 30]
    )
    rows = assign_shards(documents, 16, key=F.xxhash64("text")).collect()
    assert len({(row.text, row.shard) for row in rows}) == 301
    assert_balanced_and_gapless(rows, 16)


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    documents = make_texts_df(spark, [f"text {n}" * (n % 7) for n in range(500)])
    assert_same_rows(
        assign_shards(documents, 3), assign_shards(documents.repartition(5), 3)
    )


def test_duplicate_rows_are_split_across_shards(spark):
    documents = make_df(
        spark, "doc_id bigint, text string", [(None, "same")] * 600 + [(1, "other")] * 5
    )
    rows = assign_shards(documents, 4, ranges_per_shard=8).collect()
    assert len(rows) == 605
    assert_balanced_and_gapless(rows, 4, 8)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    rows = assign_shards(
        with_conflicting_columns(make_texts_df(spark, texts), "size", "Shard"), 16
    ).collect()
    assert {row.doc_id: row.size for row in rows} == {
        n: len((text or "").encode()) + 1 for n, text in enumerate(texts)
    }
    assert_balanced_and_gapless(rows, 16)
    assert_conflicting_columns_preserved(rows)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_texts_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_texts_df(spark, []), 0)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_texts_df(spark, map(str, range(100))), 2),
        str(tmp_path / "out"),
        rows_per_file=20,
    )
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").rglob("*.parquet"))
        slots = [
            slot
            for path in files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert len(files) == 3 and slots == list(range(len(slots)))
