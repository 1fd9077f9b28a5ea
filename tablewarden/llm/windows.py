"""Fixed-length sliding windows of bytes or words, used to detect repeated text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.llm.anchors import AnchorRuns, anchor_runs, word_anchor_runs
from tablewarden.llm.arrays import (
    to_binary_array,
    concat_text_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tablewarden.llm.columns import word_count
from tablewarden.llm.words import tokenize_on_whitespace, word_hashes

# Small enough for a chunk's working arrays to fit in the CPU cache.
HASH_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class ByteWindow:
    """A window of `length` consecutive bytes. Positions are byte offsets."""

    length: int

    def count_in(self, content_col: str) -> Column:
        return F.length(content_col) - self.length + 1

    def runs(self, texts: pa.Array, width: int) -> Iterator[AnchorRuns]:
        # A text longer than the chunk size gets its own chunk and is processed in overlapping slices.
        for offset in range(
            0,
            pc.max(pc.binary_length(texts)).as_py() - self.length + 1,
            HASH_CHUNK_BYTES,
        ):
            slices = pc.binary_slice(
                texts, offset, offset + HASH_CHUNK_BYTES + self.length - 1
            )
            runs = anchor_runs(slices, self.length, width)
            yield runs._replace(start=runs.start + offset)

    def cut(
        self,
        texts: pa.Array,
        text_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> list[bytes]:
        data = texts.to_pylist()
        return [
            data[text_id][start:end]
            for text_id, start, end in zip(text_ids, starts, ends, strict=True)
        ]

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return concat_text_bytes(texts)


@dataclass(frozen=True)
class WordWindow:
    """A window of `length` consecutive words, ignoring ASCII whitespace between them. Positions are word offsets."""

    length: int

    def count_in(self, content_col: str) -> Column:
        return word_count(content_col) - self.length + 1

    def runs(self, texts: pa.Array, width: int) -> Iterator[AnchorRuns]:
        words = tokenize_on_whitespace(texts)
        counts = np.diff(words.first_word)
        eligible_ids = np.flatnonzero(counts >= self.length)
        if len(eligible_ids):
            hashes = word_hashes(words)[
                concat_ranges(words.first_word[eligible_ids], counts[eligible_ids])
            ]
            runs = word_anchor_runs(
                *_add_terminators(hashes, counts[eligible_ids]), self.length, width
            )
            yield runs._replace(text=eligible_ids[runs.text])

    def cut(
        self,
        texts: pa.Array,
        text_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> list[bytes]:
        """Extract word spans with one space after each word, so that spans with the same words compare equal."""
        words = tokenize_on_whitespace(texts)
        keep_mask = words.in_word.copy()
        keep_mask[words.ends] = True
        data = np.where(words.in_word, words.data, np.uint8(0x20))[keep_mask].tobytes()
        offsets = lengths_to_offsets(words.ends - words.starts + 1)
        first_word = words.first_word[text_ids]
        return [
            data[start:end]
            for start, end in zip(
                offsets[first_word + starts], offsets[first_word + ends], strict=True
            )
        ]

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word IDs and text offsets. Words are dictionary-encoded rather than hashed to avoid collisions."""
        words = tokenize_on_whitespace(texts)
        word_bytes = to_binary_array(
            words.data[words.in_word], lengths_to_offsets(words.ends - words.starts)
        )
        return _add_terminators(
            word_bytes.dictionary_encode().indices.to_numpy(), np.diff(words.first_word)
        )


Window = ByteWindow | WordWindow


def _add_terminators(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a terminator after each text of `counts` values, returning data and offsets like `concat_text_bytes`."""
    return np.insert(values, np.cumsum(counts), 0), lengths_to_offsets(counts + 1)
