"""Skew-resistant equi-joins that distribute hot keys across multiple tasks.

A key can overload a task in two ways. With input skew it has too many rows, which adaptive query execution (AQE)
detects and fixes if the plan allows it: use `skew_join`. With output skew it has few rows but many matches per
row, which doesn't show up in shuffle statistics and requires salting: use `fan_out_join`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.spreading import repartition_evenly
from tablewarden.plans.size import fits_broadcast
from tablewarden.scratch import (
    materialize,
    materialize_and_measure,
    materialize_unless_scan,
)
from tablewarden.session import get_shuffle_partitions, is_skew_join_enabled

ROWS_PER_SLICE = 500


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `left.join(right, on, how)`, handling hot keys in `left`. Supports `inner`, `left`, `semi` and `anti`.

    The right side is broadcast if it fits the threshold. Otherwise, Spark splits a skewed partition only if both
    sides come directly from a shuffle and no downstream operator relies on the join's partitioning. That excludes
    the most common cases: a right side aggregated by the join key, and a subsequent operation on the same key.
    Adding the key's hash to the join keys avoids both. If AQE is disabled, hot keys are salted instead.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    keys = _as_list(on)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), keys, how)
    if not is_skew_join_enabled(left.sparkSession):
        return _salted_join(
            materialize_unless_scan(left), materialize_unless_scan(right), keys, how
        )
    key_hash = _key_hash(left, keys)
    return (
        left.select("*", key_hash)
        .join(right.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join whose output may be much larger than its inputs.

    If one side fits the broadcast threshold, the other is repartitioned across all cores, however small it is.
    Otherwise, both sides are counted by key and the hot keys are salted.
    """
    keys = _as_list(on)
    if not fits_broadcast(right):
        right = materialize_unless_scan(right)
    if fits_broadcast(right):
        return repartition_evenly(left).join(F.broadcast(right), keys)
    left = materialize_unless_scan(left)
    if fits_broadcast(left):
        return F.broadcast(left).join(repartition_evenly(right), keys)
    return _salted_join(left, right, keys, "inner")


def join_without_broadcast(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an `inner` or `left` join against a right side with large values, without ever broadcasting it.

    Similar texts can compress to a thousandth of their in-memory size, so file size is unreliable. Hot keys are
    always salted, because AQE can't detect the skew caused by many small left rows each matching a large value.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type: {how}")
    return _salted_join(
        materialize_unless_scan(left),
        materialize_unless_scan(right),
        _as_list(on),
        how,
        may_broadcast=False,
    )


def prepare_fan_out_join(
    right: DataFrame, key: str, unique_left_keys: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that fan-out joins with `right` without counting each new left side.

    Hot keys in `right` are salted once into slices of bounded size. Each left row is replicated to every slice of
    its key, so no match is lost and a task's output is bounded by its input size, which Spark can measure. If
    `right` is broadcast and has a hot key, the left side is instead repartitioned across all tasks, however small
    it is. This is skipped with `unique_left_keys`, since the output then can't have more rows than `right`.
    """
    required_slices = F.ceil(F.count("*") / ROWS_PER_SLICE).alias("_slices")
    if fits_broadcast(right):
        if (
            unique_left_keys
            or right.coalesce(1)
            .groupBy(key)
            .agg(required_slices)
            .filter("_slices > 1")
            .isEmpty()
        ):
            return lambda left: left.join(F.broadcast(right), key)
        num_partitions = get_shuffle_partitions(right.sparkSession)
        return lambda left: left.repartition(num_partitions, *left.columns).join(
            F.broadcast(right), key
        )
    hot_keys = materialize(
        right.groupBy(key).agg(required_slices).filter("_slices > 1")
    )
    num_slices = F.coalesce("_slices", F.lit(1))

    def with_slice(side: DataFrame, slice_id: Column) -> DataFrame:
        return (
            skew_join(side, hot_keys, key, "left")
            .withColumn("_slice", slice_id)
            .drop("_slices")
        )

    salted_right = with_slice(right, F.pmod(F.xxhash64(*right.columns), num_slices))
    all_slice_ids = F.explode(F.sequence(F.lit(0), num_slices - 1))
    return lambda left: skew_join(
        with_slice(left, all_slice_ids), salted_right, [key, "_slice"]
    ).drop("_slice")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run a shuffle join that salts each hot key across a grid of tasks. Reads both sides twice.

    A hot key's left rows are split into slices and its right rows are replicated to each slice. Inner joins
    also do the reverse, so a key that is hot on both sides has neither side concentrated in a single task.
    """

    def join_sides(side: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
        return side.join(other if may_broadcast else other.hint("merge"), on, how)

    key_hash = _key_hash(left, keys)
    keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
    right = right.filter(keys_not_null)
    if how in ("inner", "semi"):
        left = left.filter(keys_not_null)
    salt_grid, hot_key_count = materialize_and_measure(
        _build_salt_grid(left, right, key_hash, how == "inner"), F.count("*")
    )
    if not hot_key_count:
        return join_sides(left, right, keys)
    salt_cols = ["_left_slice", "_right_slice"]
    salted_left = _add_salt(
        left, salt_grid, key_hash, own="_left_slice", other="_right_slice"
    )
    salted_right = _add_salt(
        right, salt_grid, key_hash, own="_right_slice", other="_left_slice"
    )
    # An explicit partition count stops AQE from coalescing the slices when their input is small.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_left, salted_right = (
        side.repartition(num_partitions, *keys, *salt_cols)
        for side in (salted_left, salted_right)
    )
    return join_sides(salted_left, salted_right, keys + salt_cols).drop(*salt_cols)


def _build_salt_grid(
    left: DataFrame, right: DataFrame, key_hash: Column, split_right: bool
) -> DataFrame:
    """Return per-side slice counts for each key whose input and output rows exceed the average load per task.

    There are always fewer such keys than shuffle partitions, so the result is small enough to broadcast.
    """
    tagged_keys = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    key_counts = tagged_keys.groupBy("_key_hash").agg(
        F.count_if("is_left").cast("double").alias("lefts"),
        F.count_if(~F.col("is_left")).cast("double").alias("rights"),
    )
    left_count = F.col("lefts")
    right_count = F.col("rights")
    key_load = left_count * right_count + left_count + right_count
    avg_task_load = key_counts.select(
        F.sum(key_load) / get_shuffle_partitions(left.sparkSession)
    ).scalar()
    hot_keys = key_counts.withColumn("tasks", F.ceil(key_load / avg_task_load)).filter(
        F.col("tasks") > 1
    )
    num_tasks = F.col("tasks")
    balanced_slices = F.floor(
        F.sqrt(num_tasks * right_count / F.greatest(left_count, F.lit(1)))
    )
    right_slices = (
        F.greatest(F.least(balanced_slices, num_tasks), F.lit(1))
        if split_right
        else F.lit(1)
    )
    return hot_keys.select(
        "_key_hash",
        F.ceil(num_tasks / right_slices).cast("int").alias("_left_slices"),
        right_slices.cast("int").alias("_right_slices"),
    )


def _add_salt(
    side: DataFrame, salt_grid: DataFrame, key_hash: Column, own: str, other: str
) -> DataFrame:
    """Assign each row to one slice of its own side and replicate it for every slice of the other side.

    The salt is derived from the row's values and input partition, never its position. A task retried after
    executor loss therefore assigns the same slices, while duplicate rows are still distributed.
    """
    hashable_cols = [
        side[name]
        for name, dtype in side.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    own_slices, other_slices = (
        F.coalesce(f"{name}s", F.lit(1)) for name in (own, other)
    )
    return (
        side.select(
            "*", key_hash, F.xxhash64(F.spark_partition_id(), *hashable_cols).alias(own)
        )
        .join(F.broadcast(salt_grid), "_key_hash", "left")
        .withColumn(own, F.pmod(own, own_slices).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), other_slices - 1)))
        .select(*side.columns, own, other)
    )


def _key_hash(left: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys so that equal keys match on both sides, even if their data types differ."""
    left_schema = left.schema.toNullable()
    return F.xxhash64(
        *(F.col(key).try_cast(left_schema[key].dataType) for key in keys)
    ).alias("_key_hash")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
