"""Anchors (minimizers) that shuffle identical text windows to the same partition without one row per window.

A window's anchor is the minimum hash of its n-grams. It depends only on the window's bytes, and consecutive windows
tend to share it, so a whole run of windows can be shuffled as a single substring.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewarden.llm.arrays import (
    MULTIPLIER,
    changes,
    concat_text_bytes,
    owners,
    concat_ranges,
    mix64,
)


class AnchorRuns(NamedTuple):
    """Runs of `windows` consecutive windows from `start` in a `text`. `recurs` flags anchors seen more than once."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def anchor_runs(texts: pa.Array, length: int, width: int) -> AnchorRuns:
    """Group all `length`-byte windows into runs of at most `length` windows that share an anchor.

    Each text must contain at least one window. A window's anchor is chosen from `width` n-grams. A smaller `width`
    gives longer, rarer n-grams and shorter runs.
    """
    data, offsets = concat_text_bytes(texts)
    return _build_runs(_ngram_hashes(data, length - width + 1), offsets, length, width)


def word_anchor_runs(
    hashes: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> AnchorRuns:
    """Compute `anchor_runs` over word windows. `hashes` and `offsets` use the layout of `concat_text_bytes`."""
    return _build_runs(
        _extend_hashes(hashes, 1, length - width + 1), offsets, length, width
    )


def _build_runs(
    hashes: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> AnchorRuns:
    anchors = _sliding_extremum(np.minimum, hashes, width)
    is_run_start = changes(anchors)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[text_idx + 1] - length
    )

    chunk_counts = -(-np.maximum(ends - starts, 0) // length)
    run_idx = owners(chunk_counts)
    starts = starts[run_idx] + length * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    text_idx = text_idx[run_idx]
    window_counts = np.minimum(ends[run_idx] - starts, length)
    run_anchors = anchors[starts]

    is_anchor = hashes == _sliding_extremum(
        np.maximum, np.pad(anchors, width - 1), width
    )
    unique_anchors, occurrences = np.unique(hashes[is_anchor], return_counts=True)
    is_repeated = occurrences[np.searchsorted(unique_anchors, run_anchors)] > 1
    return AnchorRuns(
        text_idx,
        starts - offsets[text_idx],
        window_counts,
        run_anchors.view(np.int64),
        is_repeated,
    )


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` bytes."""
    prefix_size = min(ngram_size, 8)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data) - prefix_size + 1, "<u8", padded, strides=(1,))
    return _extend_hashes(
        mix64(words & np.uint64(256**prefix_size - 1)), prefix_size, ngram_size
    )


def _extend_hashes(
    hashes: np.ndarray, current_size: int, ngram_size: int
) -> np.ndarray:
    """Extend hashes of `current_size` consecutive symbols to `ngram_size` symbols by repeated doubling."""
    while current_size < ngram_size:
        shift = min(current_size, ngram_size - current_size)
        hashes, suffix_hashes = (
            hashes[:-shift] * np.uint64(pow(int(MULTIPLIER), shift, 2**64)),
            hashes[shift:],
        )
        hashes += suffix_hashes
        current_size += shift
    return hashes


def _sliding_extremum(
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = reducer(values[:-shift], values[shift:])
        current_width += shift
    return values
