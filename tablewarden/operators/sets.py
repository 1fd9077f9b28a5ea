"""Bulk set operations. Sets are represented as (set, element) rows and are never collected into arrays."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.operators.joins import fan_out_join, skew_join
from tablewarden.scratch import materialize

LARGE_SET_THRESHOLD = 1_000
_TIE_CLASSES = 256


def fingerprint(element: Column) -> Column:
    """Aggregate a set of distinct elements into an order-independent 128-bit hash."""
    hashes = (
        F.when(element.isNotNull(), F.xxhash64(F.lit(seed), element))
        for seed in ("high", "low")
    )
    return F.struct(
        *(
            F.bit_xor(hash_col).alias(f"half_{index}")
            for index, hash_col in enumerate(hashes)
        )
    )


def union_sizes(
    assignments: DataFrame,
    sets: DataFrame,
    large_set_threshold: int = LARGE_SET_THRESHOLD,
) -> DataFrame:
    """Return each `key` with the exact `size` of the union of its sets, omitting keys whose union is empty.

    `assignments` has distinct (`key`, `set`) rows; `sets` has distinct (`set`, `element`) rows.

    Expanding elements per key would produce keys times elements rows when many keys reference a set containing
    almost every element. Instead, a key's largest set is only counted, and its other sets add the elements missing
    from it. The other large sets are expanded once per distinct combination; only small sets are expanded per key.
    """
    sets = materialize(sets)
    assigned_sets = materialize(
        skew_join(
            assignments, sets.groupBy("set").agg(F.count("*").alias("size")), "set"
        )
    )
    is_large = F.col("size") > large_set_threshold
    key_summaries = materialize(
        assigned_sets.groupBy("key").agg(
            F.max(F.struct("size", "set"))["set"].alias("largest"),
            F.max("size").alias("largest_size"),
            fingerprint(F.when(is_large, F.col("set"))).alias("combination"),
        )
    )
    other_sets = skew_join(assigned_sets, key_summaries, "key").filter(
        F.col("set") != F.col("largest")
    )

    def subtract_largest_set(selected_sets: DataFrame) -> DataFrame:
        elements = fan_out_join(selected_sets, sets, "set").drop("set")
        return skew_join(
            elements,
            sets.withColumnRenamed("set", "largest"),
            ["largest", "element"],
            "anti",
        )

    shared_elements = subtract_largest_set(
        other_sets.filter(is_large).select("combination", "largest", "set").distinct()
    )
    shared_elements = materialize(
        shared_elements.select("combination", "element").distinct()
    )
    per_key_elements = subtract_largest_set(
        other_sets.filter(~is_large).select("key", "combination", "largest", "set")
    )
    per_key_elements = (
        skew_join(per_key_elements, shared_elements, ["combination", "element"], "anti")
        .select("key", "element")
        .distinct()
    )
    partial_sizes = (
        skew_join(
            key_summaries,
            shared_elements.groupBy("combination").count(),
            "combination",
            "left",
        )
        .select(
            "key", (F.col("largest_size") + F.coalesce("count", F.lit(0))).alias("size")
        )
        .union(per_key_elements.select("key", F.lit(1)))
    )
    return partial_sizes.groupBy("key").agg(F.sum("size").alias("size"))


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`, with no false negatives.

    `sets` has distinct (`set`, `element`) rows. Returns `set_a` < `set_b`, `shared` and `similarity`.
    Identical sets are deduplicated for comparison. Candidates come from prefix filtering (Bayardo, Ma and Srikant,
    2007; Xiao et al., 2008): similar sets must share one of their rarest elements, so frequent ones yield no pairs.
    """
    sets = materialize(sets)
    summaries = sets.groupBy("set").agg(
        F.count("*").alias("size"), fingerprint(F.col("element")).alias("content")
    )
    summaries = summaries.filter(F.col("size") >= min_size)
    representatives = summaries.groupBy("content").agg(F.min("set").alias("delegate"))
    equivalence_classes = materialize(
        skew_join(summaries, representatives, "content").select(
            "set", "size", "delegate"
        )
    )
    distinct_sets = equivalence_classes.filter(
        F.col("set") == F.col("delegate")
    ).select("set", "size")
    elements = materialize(skew_join(sets, distinct_sets, "set"))

    matches = _verify_candidates(
        _candidates(elements, threshold), elements, threshold
    ).union(distinct_sets.select("set", "set", "size", F.lit(1.0)))
    members = equivalence_classes.select("delegate", "set")
    matches = fan_out_join(
        skew_join(matches, members.toDF("a", "set_a"), "a"),
        members.toDF("b", "set_b"),
        "b",
    )
    return matches.filter(
        (F.col("a") != F.col("b")) | (F.col("set_a") < F.col("set_b"))
    ).select(
        F.least("set_a", "set_b").alias("set_a"),
        F.greatest("set_a", "set_b").alias("set_b"),
        "shared",
        "similarity",
    )


def _meets_threshold(
    intersection_size: Column, union_size: Column, threshold: Fraction
) -> Column:
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _candidates(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that share a rare element and have enough remaining elements to meet `threshold`.

    Elements are ordered in buckets by frequency and a small hash, so the window over a very large set processes a
    few buckets rather than every element. Treating a bucket's elements as tied can only add candidates.
    """
    frequency_bucket = F.count("*") * _TIE_CLASSES + F.pmod(
        F.hash("element"), F.lit(_TIE_CLASSES)
    )
    ranked = skew_join(
        elements,
        elements.groupBy("element").agg(frequency_bucket.alias("rarity")),
        "element",
    )
    suffix_window = Window.partitionBy("set").orderBy(F.desc("rarity"))
    suffix_sizes = ranked.groupBy("set", "rarity").agg(
        F.sum(F.count("*")).over(suffix_window).alias("tail")
    )
    prefixes = materialize(
        ranked.join(suffix_sizes, ["set", "rarity"])
        .filter(
            _meets_threshold(F.col("tail"), F.col("size"), threshold)
            & (F.col("rarity") >= 2 * _TIE_CLASSES)
        )
        .select("element", "set", "size", "tail")
    )
    # The smaller set in a pair must share a larger fraction of its elements, so its prefix is even shorter.
    short_prefixes = prefixes.filter(
        _meets_threshold(F.col("tail"), 2 * F.col("size") - F.col("tail"), threshold)
    )
    pairs = fan_out_join(
        short_prefixes.toDF("element", "a", "size_a", "tail_a"),
        prefixes.toDF("element", "b", "size_b", "tail_b"),
        "element",
    )
    max_overlap = F.least("tail_a", "tail_b")
    a_is_smaller = F.struct("size_a", "a") < F.struct(
        F.col("size_b").alias("size_a"), F.col("b").alias("a")
    )
    could_match = _meets_threshold(
        max_overlap, F.col("size_a") + F.col("size_b") - max_overlap, threshold
    )
    return (
        pairs.filter(a_is_smaller & could_match)
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    elements_a = fan_out_join(
        candidates, elements.select(F.col("set").alias("a"), "element"), "a"
    )
    shared_elements = skew_join(
        elements_a,
        elements.select(F.col("set").alias("b"), "element"),
        ["b", "element"],
        "semi",
    )
    overlaps = shared_elements.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("shared")
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return overlaps.filter(
        _meets_threshold(F.col("shared"), union_size, threshold)
    ).select("a", "b", "shared", (F.col("shared") / union_size).alias("similarity"))
