"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.scratch import materialize
from tablewarden.session import get_shuffle_partitions
from tablewarden.sources.literals import create_literal_df

_BUCKETS_PER_TASK = 8


def with_row_numbers(
    rows: DataFrame, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add row numbers starting at 1, determined solely by `keys`, which must uniquely identify each row.

    Rows are hashed into a few buckets per shuffle partition, numbered within each bucket, and offset by the row
    count of all preceding buckets. Only the bucket sizes are collected to the driver.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bucketed = rows.withColumn("_bucket", F.pmod(F.hash(*keys), F.lit(num_buckets)))
    bucket_sizes = dict(sorted(bucketed.groupBy("_bucket").count().collect()))
    bucket_offsets = zip(
        bucket_sizes, accumulate(bucket_sizes.values(), initial=0), strict=False
    )
    offsets_df = create_literal_df(
        rows.sparkSession, bucket_offsets, "_bucket int, _offset bigint"
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*keys)
    )
    return bucketed.join(F.broadcast(offsets_df), "_bucket").select(
        *rows.columns, row_number.alias(output_col)
    )


def with_ranks(rows: DataFrame, output_col: str, *order_by: Column | str) -> DataFrame:
    """Add row numbers starting at 1 in the given sort order. Ties are broken arbitrarily.

    Each task sorts and numbers one range partition. The result is materialized to stay stable after executor loss.
    Only the range sizes, one per shuffle partition, are collected to the driver.
    """
    position_cols = F.spark_partition_id().alias(
        "range"
    ), F.monotonically_increasing_id().alias("serial")
    indexed = materialize(
        rows.orderBy(*order_by).select(F.struct("*").alias("row"), *position_cols)
    )
    range_stats = sorted(
        indexed.groupBy("range")
        .agg(F.min("serial").alias("first"), F.count("*").alias("rows"))
        .collect()
    )
    first_ranks = accumulate((stats.rows for stats in range_stats), initial=1)
    offsets = [
        (stats.range, rank - stats.first)
        for stats, rank in zip(range_stats, first_ranks, strict=False)
    ]
    with_offsets = indexed.join(
        F.broadcast(
            create_literal_df(rows.sparkSession, offsets, "range int, shift bigint")
        ),
        "range",
    )
    return with_offsets.select(
        "row.*", (F.col("serial") + F.col("shift")).alias(output_col)
    )
