"""Mix data sources according to target weights, with a cap on the number of epochs per source.

Targets are computed by water-filling. The budget is allocated in proportion to weight, sources that would exceed the
epoch limit are clamped to it, and the excess is redistributed by weight until no source is above its cap.

Each target is met with whole epochs plus one partial epoch. The partial epoch samples the source's documents in a
seeded order, up to the cutoff closest to the target. The cutoff is found in two passes, each over about sqrt(n) entries
for a source of n rows, so no task holds an entire source and the documents themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.draws import DEFAULT_SEED
from tablewarden.llm.columns import with_lookup_fields, uniform, unique_column_name
from tablewarden.operators.joins import skew_join
from tablewarden.operators.numbering import with_ranks
from tablewarden.scratch import materialize, materialize_unless_scan


def assign_cyclic_weights(
    rows: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last.

    Sources are ranked by range partition, so this scales to high-cardinality sources such as web hosts.
    """
    if not weights:
        raise ValueError("A cycle needs at least one weight")
    sources_df = rows.select(F.col(source_col).alias("source")).distinct()
    ranked_df = with_ranks(sources_df, "rank", F.col("source").asc_nulls_last())
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def with_copy_counts(
    rows: DataFrame,
    weights_df: DataFrame,
    size: Column,
    doc_key: Column,
    source_col: str = "source",
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's number of `copies` in the mix, along with its source's `source_size` and `target`.

    `weights_df` has the columns `source` and `weight`. The budget is `share` times the sum of `size`, which may count
    words, tokens or bytes. Each source is within half a document of its target. Sampling depends only on `seed` and
    each row's `doc_key`; rows with the same key count as one document and get the same number of copies.

    A null source is treated as a regular source, and a null size as 0. Sources with a missing, null or non-positive
    weight get no copies, and duplicate weight entries are summed. If the budget exceeds the combined caps, every
    source is clamped to its cap.
    """
    rows = materialize_unless_scan(rows)
    random_value = uniform(seed, doc_key)

    def build_output_cols(plan: Column) -> dict[str, Column]:
        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": _copy_count(plan, random_value),
        }

    return with_lookup_fields(
        rows,
        _key(source_col),
        _build_sampling_plans(
            rows, weights_df, size, random_value, source_col, share, max_epochs
        ),
        build_output_cols,
    )


def mix_sources(
    rows: DataFrame,
    weights_df: DataFrame,
    size: Column,
    doc_key: Column,
    source_col: str = "source",
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mixed dataset, repeating each row unchanged as many times as `with_copy_counts` specifies."""
    rows, random_value, copies_col = (
        materialize_unless_scan(rows),
        uniform(seed, doc_key),
        unique_column_name(rows, "epoch"),
    )
    plans_df = _build_sampling_plans(
        rows, weights_df, size, random_value, source_col, share, max_epochs
    )
    counts_df = with_lookup_fields(
        rows,
        _key(source_col),
        plans_df,
        lambda plan: {copies_col: _copy_count(plan, random_value)},
    )
    return counts_df.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(True), F.col(copies_col)))
    ).drop(copies_col)


def _key(source_col: str) -> Column:
    """Build a null-safe join key by wrapping the source in a struct, where nulls compare equal."""
    return F.struct(F.col(source_col).alias("source")).alias("key")


def _copy_count(plan: Column, random_value: Column) -> Column:
    return plan["whole_epochs"] + F.coalesce(
        random_value <= plan["cutoff"], F.lit(False)
    ).cast("int")


def _build_sampling_plans(
    rows: DataFrame,
    weights_df: DataFrame,
    size: Column,
    random_value: Column,
    source_col: str,
    share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's `target`, `whole_epochs` and partial-epoch `cutoff`."""
    if share < 0 or max_epochs < 0:
        raise ValueError("The share and the maximum of epochs can't be negative")
    size = F.coalesce(size.cast("long"), F.lit(0))
    documents_df = materialize(
        rows.select(_key(source_col), random_value.alias("draw"), size.alias("size"))
    )
    targets_df = materialize(
        _compute_source_targets(documents_df, weights_df, share, max_epochs)
    )
    return materialize(
        targets_df.join(
            _compute_partial_epoch_cutoffs(documents_df, targets_df), "key", "left"
        )
    )


def _compute_source_targets(
    documents_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size and split it into `whole_epochs` and a `remainder`."""
    grouped_weights = weights_df.filter(F.col("weight") > 0).groupBy(_key("source"))
    sizes_df = documents_df.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources_df = sizes_df.join(
        grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "key",
        "left",
    )
    sources_df = materialize(
        sources_df.fillna({"weight": 0.0}).withColumn(
            "cap", F.col("source_size") * float(max_epochs)
        )
    )
    target = F.least(
        "cap", F.col("weight") * _solve_budget_per_weight(sources_df, share)
    )
    whole_epochs = F.coalesce(
        F.floor(F.try_divide(target, "source_size")), F.lit(0)
    ).cast("int")
    return sources_df.select(
        "key",
        "source_size",
        target.alias("target"),
        whole_epochs.alias("whole_epochs"),
        (target - whole_epochs * F.col("source_size")).alias("remainder"),
        F.ceil(F.sqrt("rows")).alias("buckets"),
    )


def _solve_budget_per_weight(sources_df: DataFrame, share: float) -> float:
    """Return the budget per unit of weight for unclamped sources. Each iteration clamps more sources or terminates."""
    budget_per_weight = 0.0
    while True:
        is_clamped = F.col("weight") * budget_per_weight > F.col("cap")
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_clamped, F.col("cap")).otherwise(0)
        )
        next_estimate = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_clamped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= budget_per_weight:
            return budget_per_weight
        budget_per_weight = next_estimate


def _compute_partial_epoch_cutoffs(
    documents_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compute the inclusive upper bound on `draw` for each source's partial epoch."""
    remainder = F.col("remainder")
    size = F.col("size")

    def compute_remainders(df: DataFrame, group_col: str) -> DataFrame:
        """Return each group's total size and the remainder after subtracting the source's preceding groups."""
        preceding_size = (
            F.sum("size").over(Window.partitionBy("key").orderBy(group_col)) - size
        )
        totals_df = df.groupBy("key", group_col).agg(
            F.sum("size").alias("size"), F.max("remainder").alias("remainder")
        )
        return totals_df.withColumn("remainder", remainder - preceding_size)

    bucket = F.floor(F.col("draw") * F.col("buckets"))
    bucketed_df = skew_join(
        documents_df, targets_df.filter(remainder > 0), "key"
    ).withColumn("bucket", bucket)
    cutoff_buckets_df = compute_remainders(bucketed_df, "bucket").filter(
        (remainder > 0) & (remainder <= size)
    )
    cutoff_buckets_df = materialize(
        cutoff_buckets_df.select("key", "bucket", "remainder")
    )
    candidates_df = compute_remainders(
        skew_join(bucketed_df.drop("remainder"), cutoff_buckets_df, ["key", "bucket"]),
        "draw",
    )
    # `draw` values are multiples of 2**-53, so this cutoff excludes the bucket but includes all earlier values.
    fallback_cutoff = F.min("draw") - 2.0**-53
    max_sampled_value = F.max(F.when(remainder >= size / 2, F.col("draw")))
    return candidates_df.groupBy("key").agg(
        F.coalesce(max_sampled_value, fallback_cutoff).alias("cutoff")
    )
