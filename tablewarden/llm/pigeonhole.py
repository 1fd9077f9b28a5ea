"""Hamming search planning based on the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and assign each a threshold of at least -1, with thresholds summing to d - m + 1.
Any two values within Hamming distance d are then within the threshold in at least one partition. This holds for any
such allocation, so thresholds are chosen per value: -1 skips a partition with many candidates, and more selective
partitions get higher thresholds. Correlated bits are grouped together, which confines skew to a few partitions and
keeps the others selective.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

BITS = 64
# Candidate counts are exact for each segment of this many bits. Partition-level counts are estimated from them.
PIECE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100


@dataclass(frozen=True)
class BitPartitions:
    """The bit positions of each partition."""

    bits: tuple[tuple[int, ...], ...]

    def pieces(self) -> list[tuple[int, tuple[int, ...]]]:
        """Return (partition index, bit positions) for each segment of up to `PIECE_BITS` bits."""
        segment_starts = (
            (index, bits, range(0, len(bits), PIECE_BITS))
            for index, bits in enumerate(self.bits)
        )
        return [
            (index, bits[start : start + PIECE_BITS])
            for index, bits, starts in segment_starts
            for start in starts
        ]

    def mask(self, partition: int) -> np.uint64:
        return np.uint64(sum(1 << bit for bit in self.bits[partition]))


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Return a matrix with one row per value and one column per bit, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def extract_bits(values: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    """Pack the given bits of each value into an integer."""
    signed = values.view(np.int64)
    return sum((signed >> bit & 1) << position for position, bit in enumerate(bits))


def choose_partition_count(num_values: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed values.

    Fewer partitions require more probes but yield fewer candidates.
    """

    def estimate_cost(partitions: int) -> float:
        width, (base, extra) = BITS // partitions, divmod(
            distance - partitions + 1, partitions
        )
        probes = extra * _hamming_ball_size(width, base + 1) + (
            partitions - extra
        ) * _hamming_ball_size(width, base)
        return probes * (_PROBE_COST + num_values / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, num_values: int, partitions: int
) -> BitPartitions:
    """Greedily fill each partition with the bits most correlated with those already assigned to it.

    `cooccurrence[i, j]` is the number of values in which bits `i` and `j` are both set.
    """
    means = cooccurrence.diagonal() / max(num_values, 1)
    std_products = np.sqrt(np.outer(means * (1 - means), means * (1 - means)))
    covariance = cooccurrence / max(num_values, 1) - np.outer(means, means)
    # Treat constant bits as perfectly correlated, since neither kind adds information.
    correlation = np.divide(
        np.abs(covariance),
        std_products,
        out=np.ones((BITS, BITS)),
        where=std_products > 0,
    )
    unassigned, partition_bits = list(range(BITS)), []
    for remaining in range(partitions, 0, -1):
        width, bits = len(unassigned) // remaining, []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partition_bits.append(tuple(bits))
    return BitPartitions(tuple(partition_bits))


class SearchPlan:
    """Statistics used to choose the probes for each value. Plan size is independent of the number of values."""

    def __init__(
        self, partitions: BitPartitions, histograms: np.ndarray, distance: int
    ):
        self.partitions = partitions
        self._distance = distance
        self._values = max(int(histograms[0].sum()), 1)
        segments = zip(partitions.pieces(), histograms, strict=True)
        self._shares = [
            _sum_by_hamming_distance(counts[: 2 ** len(bits)] / self._values, distance)
            for (_, bits), counts in segments
        ]

    def probes(
        self, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (partition index, values, lookup keys) batches, repeating each value once per key it must probe."""
        for partition, thresholds in enumerate(
            find_optimal_thresholds(self.costs(values))
        ):
            for flips in range(self._distance + 1):
                masks = _bit_flip_masks(self.partitions.bits[partition], flips)
                queries = values[thresholds >= flips]
                for batch in np.array_split(
                    queries, 1 + len(queries) * len(masks) // 2**18
                ):
                    keys = (batch[:, None] ^ masks) & self.partitions.mask(partition)
                    yield partition, np.repeat(batch, len(masks)), keys.ravel()
                if not (thresholds > flips).any():
                    break

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Return estimated candidate count plus probe cost, indexed by [partition, threshold + 1, value]."""
        candidate_counts = np.zeros(
            (len(self.partitions.bits), self._distance + 1, len(values))
        )
        candidate_counts[:, 0] = self._values
        for (partition, bits), frequencies in zip(
            self.partitions.pieces(), self._shares, strict=True
        ):
            prev_counts = candidate_counts[partition].copy()
            segment_probs = frequencies[:, extract_bits(values, bits)]
            for flips in range(self._distance + 1):
                candidate_counts[partition, flips] = (
                    prev_counts[: flips + 1] * segment_probs[flips::-1]
                ).sum(axis=0)
        probes = [
            [math.comb(len(bits), flips) for flips in range(self._distance + 1)]
            for bits in self.partitions.bits
        ]
        marginal_costs = (
            candidate_counts + _PROBE_COST * np.array(probes, float)[:, :, None]
        )
        return np.pad(marginal_costs.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))


def find_optimal_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds that minimise `SearchPlan.costs`, indexed by [partition, value].

    Uses dynamic programming to allocate a budget of d + 1 across the partitions, where threshold t consumes t + 1.
    """
    num_partitions, num_thresholds, num_values = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        totals = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    allocation = np.zeros((num_partitions, num_values), np.intp)
    allocation[0] = num_thresholds - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][
            allocation[0], np.arange(num_values)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flips) for flips in range(radius + 1))


@cache
def _bit_flip_masks(bits: tuple[int, ...], flips: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in subset) for subset in combinations(bits, flips)],
        np.uint64,
    )


def _sum_by_hamming_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """For each distance and histogram bin, sum the bins at exactly that Hamming distance."""
    sums = np.zeros((distance + 1, len(histogram)), np.float32)
    bins = np.arange(len(histogram))
    sums[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        sums[1:] += sums[:-1, bins ^ (1 << bit)]
    return sums
