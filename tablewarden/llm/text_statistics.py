"""Text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewarden.llm.arrays import (
    MULTIPLIER,
    to_binary_array,
    changes,
    lengths_to_offsets,
    owners,
    to_struct_array,
)
from tablewarden.llm.columns import utf8, with_struct_fields
from tablewarden.llm.words import WhitespaceTokens, tokenize_on_whitespace
from tablewarden.llm.workers import make_text_udf

_WINDOW_WORDS = 5
# Byte values included in each character count. A code point is counted by its leading byte.
_BYTE_CLASSES = {
    "word_chars": bytes(range(256)).translate(
        None, b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = [
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_stutters",
]


def with_text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add exact counts computed over each row's full text. All counts are 0 for null or empty text.

    n_words          tokens delimited by ASCII whitespace
    word_chars       code points in words
    n_symbols        characters in `#*$%&|<>`; n_capitals, n_digits and n_punctuation count their ASCII classes
    n_lines          non-blank lines, split on line feeds
    n_dup_lines      non-blank lines that duplicate an earlier line
    n_repeat_words   words covered by a five-word window that repeats in the text, including its first occurrence
    n_top_word       occurrences of the most frequent word
    n_stutters       words equal to the preceding word
    """
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
    return with_struct_fields(
        df,
        make_text_udf(df.sparkSession, _compute_statistics, return_type)(
            utf8(text_col)
        ),
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = tokenize_on_whitespace(texts)
    n_words = np.diff(words.first_word)
    text_ids = owners(n_words)
    word_ids = _dictionary_encode(
        to_binary_array(
            words.data[words.in_word], lengths_to_offsets(words.ends - words.starts)
        )
    )
    # Re-encode so that equal words share an ID only within the same text.
    word_ids = _dictionary_encode(pa.array(text_ids * len(word_ids) + word_ids))
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, text_ids, np.bincount(word_ids)[word_ids])

    bin_indices = (
        np.repeat(np.arange(len(texts)) * 256, np.diff(words.text_offsets)) + words.data
    )
    histograms = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    line_text_ids, is_duplicate = _flag_duplicate_lines(words)
    return to_struct_array(
        n_words=n_words,
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        n_lines=np.bincount(line_text_ids, minlength=len(texts)),
        n_dup_lines=np.bincount(line_text_ids[is_duplicate], minlength=len(texts)),
        n_repeat_words=np.bincount(
            text_ids[_flag_words_in_repeated_windows(word_ids, text_ids)],
            minlength=len(texts),
        ),
        n_top_word=n_top_word,
        n_stutters=np.bincount(text_ids[~changes(word_ids)], minlength=len(texts)),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _flag_duplicate_lines(words: WhitespaceTokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's text index and whether it duplicates an earlier line of the same text."""
    offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    text_ids = np.searchsorted(words.text_offsets, offsets[:-1], side="right") - 1
    keys = text_ids * len(offsets) + _dictionary_encode(
        to_binary_array(words.data, offsets)
    )
    return text_ids[has_word], pd.Index(keys[has_word]).duplicated()


def _flag_words_in_repeated_windows(
    word_ids: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Flag words covered by a repeated window. Candidates are found by hash, then verified word by word."""
    n_windows = max(len(word_ids) - _WINDOW_WORDS + 1, 0)
    shifted = [word_ids[shift : shift + n_windows] for shift in range(_WINDOW_WORDS)]
    hashes = np.zeros(n_windows, np.uint64)
    for column in shifted:
        hashes = (hashes + column.view(np.uint64)) * MULTIPLIER
    in_one_text = text_ids[:n_windows] == text_ids[_WINDOW_WORDS - 1 :]
    candidates = np.flatnonzero(pd.Index(hashes).duplicated(keep=False) & in_one_text)
    group_ids = _dictionary_encode(pa.array(shifted[0][candidates]))
    for column in shifted[1:]:
        group_ids = _dictionary_encode(
            pa.array(group_ids * len(word_ids) + column[candidates])
        )
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[
        candidates[np.bincount(group_ids)[group_ids] > 1, None]
        + np.arange(_WINDOW_WORDS)
    ] = True
    return is_covered
