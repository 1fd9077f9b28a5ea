"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for the text segments in one task.

Suffixes are first bucketed by their leading q bytes, and each holds a pointer to its bucket. Suffixes in a bucket
share a prefix of some depth, so the bucket can be split by sorting on the bucket pointers of the suffixes at that
offset. Pointers are updated immediately, so sub-buckets and all subsequent buckets benefit from every earlier
refinement.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewarden.llm.arrays import changes

_QGRAM_LENGTH = 7
# Buckets are refined in batches of about this many slots, to keep the work vectorized and within the CPU cache.
_BLOCK = 2**14


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array for the output of `concat_text_bytes`. Each suffix stops at the end of its own text.

    Symbols are either bytes or wider non-negative integers, in which case q is 1.
    """
    bucket_func, q = (
        (_bucket_by_qgram, _QGRAM_LENGTH)
        if data.dtype == np.uint8
        else (_bucket_by_symbol, 1)
    )
    order, is_first = bucket_func(data, _suffix_lengths(offsets))
    pointers = np.empty(len(data), np.int64)
    depths = np.full(len(data), q)

    def split_buckets(
        slots: np.ndarray, suffixes: np.ndarray, is_bucket_start: np.ndarray
    ) -> np.ndarray:
        """Point `suffixes` at the first slots of their new buckets, and return the slots that are still tied."""
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
        return slots[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    tied_slots = split_buckets(np.arange(len(data)), order, is_first)
    for slots in np.split(
        tied_slots,
        np.searchsorted(tied_slots, pointers[order[tied_slots[_BLOCK::_BLOCK]]]),
    ):
        while len(slots):
            suffixes = order[slots]
            shifted_suffixes = suffixes + depths[suffixes]
            keys = pointers[suffixes] * len(data) + pointers[shifted_suffixes]
            depths[suffixes] += depths[shifted_suffixes]
            key_order = np.argsort(keys)
            order[slots] = suffixes = suffixes[key_order]
            slots = split_buckets(slots, suffixes, changes(keys[key_order]))
    return order


def group_equal_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and group ID of each `length`-symbol window within a text. Equal windows share an ID."""
    order = build_suffix_array(data, offsets)
    order = order[(_suffix_lengths(offsets) >= length)[order]]
    is_new_group = np.zeros(len(order), bool)
    batch_size = max(1, 2**20 // length)
    for start in range(0, len(order) - 1, batch_size):
        windows = sliding_window_view(data, length)[
            order[start : start + batch_size + 1]
        ]
        is_new_group[start + 1 : start + len(windows)] = (
            windows[1:] != windows[:-1]
        ).any(axis=1)
    return order, np.cumsum(is_new_group)


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(offsets[-1])


def _bucket_by_symbol(
    data: np.ndarray, symbols_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions sorted by symbol and a mask of bucket starts. Each text terminator gets its own bucket."""
    keys = np.where(symbols_left > 0, data, -1)
    order = np.argsort(keys)
    return order, changes(keys[order]) | (keys < 0)[order]


def _bucket_by_qgram(
    data: np.ndarray, bytes_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions sorted by q-gram and a mask of bucket starts. A suffix shorter than q gets its own bucket."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    grams = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    lengths = np.minimum(bytes_left, _QGRAM_LENGTH).astype(np.uint64)
    unused_bits = 8 * (8 - lengths)
    keys = grams >> unused_bits << unused_bits | lengths
    order = np.argsort(keys)
    return order, changes(keys[order]) | (lengths < _QGRAM_LENGTH)[order]
