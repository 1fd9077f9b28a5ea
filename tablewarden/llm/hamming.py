"""Connect all 64-bit values that are within a given Hamming distance of each other.

Two passes over the values compute bit correlations and histograms for each bit partition. Every value is then emitted
as an index entry to one cell per partition, and as a probe to the cells that its thresholds require. Each task
verifies the probes in its cells against their entries. Skewed cells are split into a grid, which spreads the work
without skipping any comparison, and each task outputs only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import bounded_slices, concat_ranges, mix64
from tablewarden.llm.pigeonhole import (
    BITS,
    PIECE_BITS,
    SearchPlan,
    to_bit_matrix,
    partition_bits_by_correlation,
    choose_partition_count,
    extract_bits,
)
from tablewarden.llm.workers import Batches, map_batches, map_groups, map_partitions
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize, materialize_unless_scan

_PAIR_BATCH_SIZE = 2**20


def find_spanning_edges(
    values: DataFrame,
    distance: int,
    partitions: int | None = None,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same components as all pairs of distinct `value`s within `distance` bits.

    The number of bit `partitions` defaults to the cheapest for the input size. Each group is limited to roughly
    `cell_rows` entries and as many probes. Neither parameter affects the connected components.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}")
    values = materialize_unless_scan(values.select("value"))
    plan = values.sparkSession.sparkContext.broadcast(
        _build_search_plan(values, distance, partitions)
    )
    schema = "cell bigint, value bigint, is_probe boolean"
    visits = materialize(
        map_batches(
            values,
            lambda batch: _emit_entries_and_probes(
                _values_as_uint64(batch), plan.value
            ),
            schema,
        )
    )
    verify = partial(_build_verified_forest, distance=distance)
    return map_groups(
        _split_skewed_cells(visits, cell_rows),
        "group",
        verify,
        "one bigint, other bigint",
    )


def _build_search_plan(
    values: DataFrame, distance: int, partitions: int | None
) -> SearchPlan:
    def count_bit_cooccurrences(chunk: np.ndarray) -> np.ndarray:
        bits = to_bit_matrix(chunk).astype(np.float64)
        return bits.T @ bits

    count = values.count()
    cooccurrences = _aggregate_counts(values, count_bit_cooccurrences, (BITS, BITS))
    layout = partition_bits_by_correlation(
        cooccurrences, count, partitions or choose_partition_count(count, distance)
    )

    def build_histograms(chunk: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(extract_bits(chunk, bits), minlength=2**PIECE_BITS)
                for _, bits in layout.pieces()
            ]
        )

    return SearchPlan(
        layout,
        _aggregate_counts(
            values, build_histograms, (len(layout.pieces()), 2**PIECE_BITS)
        ),
        distance,
    )


def _aggregate_counts(
    values: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape count matrices that `count_fn` returns over all values. Each task emits one partial sum."""

    def count_partition(batches: Batches) -> Batches:
        total = sum(
            (count_fn(_values_as_uint64(batch)).astype(np.int64) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total > 0]}
        )

    cells = (
        map_partitions(values, count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return counts


def _emit_entries_and_probes(values: np.ndarray, plan: SearchPlan) -> Batches:
    def build_batch(
        partition: int, batch_values: np.ndarray, keys: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        cells = (mix64(keys) + np.uint64(partition)).view(np.int64)
        columns = {
            "cell": cells,
            "value": batch_values.view(np.int64),
            "is_probe": np.full(len(cells), is_probe),
        }
        return pa.record_batch(columns)

    for partition in range(len(plan.partitions.bits)):
        yield build_batch(
            partition, values, values & plan.partitions.mask(partition), is_probe=False
        )
    for partition, probe_values, keys in plan.probes(values):
        yield build_batch(partition, probe_values, keys, is_probe=True)


def _split_skewed_cells(visits: DataFrame, cell_rows: int) -> DataFrame:
    """Assign entries and probes a `group`. Skewed cells are salted into one group per entry slice and probe slice."""
    is_probe = F.col("is_probe")
    slice_counts = visits.groupBy("cell").agg(
        F.ceil(F.count_if(is_probe) / cell_rows).alias("probe_slices"),
        F.ceil(F.count_if(~is_probe) / cell_rows).alias("entry_slices"),
    )
    skewed_cells = materialize(
        slice_counts.filter("probe_slices > 1 OR entry_slices > 1")
    )
    probe_slices, entry_slices = (
        F.coalesce(name, F.lit(1)) for name in ("probe_slices", "entry_slices")
    )
    salt = F.pmod(
        F.xxhash64("value"), F.when(is_probe, probe_slices).otherwise(entry_slices)
    ).cast("int")
    replicas = F.array_repeat(
        F.lit(True), F.when(is_probe, entry_slices).otherwise(probe_slices).cast("int")
    )
    exploded = skew_join(visits, skewed_cells, "cell", "left").select(
        "*", F.posexplode(replicas).alias("other", "meets")
    )
    group = F.when(is_probe, F.xxhash64("cell", salt, "other")).otherwise(
        F.xxhash64("cell", "other", salt)
    )
    return exploded.select(group.alias("group"), "value", "is_probe")


def _build_verified_forest(visits: pa.RecordBatch, distance: int) -> Batches:
    groups = visits["group"].to_numpy()
    is_probe = visits["is_probe"].to_numpy(zero_copy_only=False)
    values, node_ids = np.unique(visits["value"].to_numpy(), return_inverse=True)
    probes = node_ids[is_probe]
    entries = node_ids[~is_probe]
    starts, ends = (
        np.searchsorted(groups[~is_probe], groups[is_probe], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    roots = np.arange(len(values))
    for chunk in bounded_slices(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], counts[chunk])
        right = entries[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= distance
        )
        roots = _union_pairs(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    yield pa.record_batch({"one": values[non_roots], "other": values[roots[non_roots]]})


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with a vectorized union-find and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _values_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["value"].to_numpy().view(np.uint64)
