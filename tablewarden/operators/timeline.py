"""Temporal operators that avoid sorting a key's entire history in a single task.

Time is divided into slices. One window runs within each slice of a key. A second window carries results across
slices and processes at most two rows per slice, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.times import epoch_micros, floor_div
from tablewarden.scratch import materialize

SLICE_MICROS = 10 * 60 * 1_000_000


def as_of_join(
    facts: DataFrame,
    fact_micros: Column,
    versions: DataFrame,
    version_micros: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Join each fact to the latest version of its key at or before its timestamp, with nulls if there is none.

    A key must not have two versions with the same timestamp.
    """
    version_struct = F.struct(
        *(name for name in versions.columns if name not in keys)
    ).alias("_version")
    changes = versions.dropna(subset=list(keys)).select(
        *keys, version_micros.alias("_at"), version_struct
    )
    timeline = materialize(
        facts.withColumn("_at", fact_micros).unionByName(
            changes, allowMissingColumns=True
        )
    )
    timeline = timeline.withColumn("_slice", floor_div(F.col("_at"), SLICE_MICROS))
    is_fact = F.col("_version").isNull()

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_versions = (
        timeline.groupBy(*keys, "_slice")
        .agg(F.max_by("_version", F.when(~is_fact, F.col("_at"))).alias("_closing"))
        .select(
            *keys,
            "_slice",
            F.last("_closing", ignorenulls=True)
            .over(prior_slices_window)
            .alias("_carried"),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_at", is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.join(prior_versions, [*keys, "_slice"], "left")
        .withColumn(
            "_in_force",
            F.coalesce(
                F.last("_version", ignorenulls=True).over(slice_window), "_carried"
            ),
        )
        .filter(is_fact)
        .select(*facts.columns, "_in_force.*")
    )


def validity_periods(
    versions: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive equal values into periods from `valid_from` up to `valid_to` (null for the latest period).

    `time_col` is a `timestamp_ntz` column. A key must not have two versions with the same timestamp.
    """
    state = F.col("_state")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("valid_from")
    slice_periods = (
        versions.select(
            *keys,
            F.col(time_col).alias("valid_from"),
            F.struct(*value_cols).alias("_state"),
        )
        .withColumn(
            "_slice", floor_div(epoch_micros(F.col("valid_from")), SLICE_MICROS)
        )
        .withColumn("_before", F.lag(state).over(slice_window))
        .filter(~state.eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("valid_from").over(slice_window))
    )
    is_first_in_slice = F.col("_before").isNull()
    is_boundary = is_first_in_slice | F.col("valid_to").isNull()

    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    merged_periods = (
        slice_periods.filter(is_boundary)
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(key_window))
        )
        .withColumn(
            "_continues",
            is_first_in_slice & state.eqNullSafe(F.lag(state).over(key_window)),
        )
        .withColumn("_period", F.count_if(~F.col("_continues")).over(key_window))
        .groupBy(*keys, "_period", "_state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    output_cols = [*keys, "valid_from", "valid_to", "_state.*"]
    return (
        slice_periods.filter(~is_boundary)
        .select(output_cols)
        .union(merged_periods.select(output_cols))
    )
