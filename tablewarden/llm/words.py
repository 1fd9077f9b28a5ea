"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewarden.llm.arrays import (
    MULTIPLIER,
    concat_text_bytes,
    lengths_to_offsets,
    mix64,
    find_true_runs,
)

_SEPARATOR, _MARK, _LETTER, _IDEOGRAPH = range(4)
# All letters are in the first four Unicode planes.
_CODE_POINTS = 0x40000
# Kana and Han are written without spaces, so each character counts as a word.
_IDEOGRAPH_BLOCKS = [
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
]
_CACHED_POWERS_LENGTH = 2**20


class WhitespaceTokens(NamedTuple):
    """Tokens delimited by ASCII whitespace. Text `i` contains tokens `first_word[i]:first_word[i + 1]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray


class LetterTokens(NamedTuple):
    """Lowercased runs of letters in any script, excluding punctuation. Positions are code point offsets."""

    characters: np.ndarray
    text_offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> WhitespaceTokens:
    data, offsets = concat_text_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_true_runs(in_word)
    return WhitespaceTokens(
        data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets)
    )


def word_hashes(words: WhitespaceTokens) -> np.ndarray:
    return mix64(_hash_spans(words.data, words.starts, words.ends))


def tokenize_letters(texts: pa.Array, digits: bool = False) -> LetterTokens:
    """Tokenize UTF-8 texts into runs of letters, including digits if `digits` is set. Invalid bytes are separators."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in decoded]))
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_classes, characters = (
        table.take(code_points, mode="clip") for table in _character_tables(digits)
    )

    in_word = char_classes >= _MARK
    is_ideograph = char_classes == _IDEOGRAPH
    starts, ends = find_true_runs(in_word & ~is_ideograph)
    if is_ideograph.any():
        ideographs = np.flatnonzero(is_ideograph)
        starts = np.sort(np.concatenate((starts, ideographs)))
        ends = np.sort(np.concatenate((ends, ideographs + 1)))
    if (char_classes[starts] == _MARK).any():
        cumulative_letters = lengths_to_offsets(char_classes >= _LETTER)
        has_letter = cumulative_letters[ends] > cumulative_letters[starts]
        starts = starts[has_letter]
        ends = ends[has_letter]
    hashes = mix64(_hash_spans(characters, starts, ends))
    return LetterTokens(
        characters, offsets, hashes, starts, ends, np.searchsorted(starts, offsets)
    )


def _hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the Karp-Rabin polynomial hash modulo 2**64 of each `values[start:end]` from a single prefix sum."""
    powers, inverse_powers = (
        _cached_powers()
        if len(values) <= _CACHED_POWERS_LENGTH
        else _compute_powers(len(values))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


@cache
def _cached_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(_CACHED_POWERS_LENGTH)


def _compute_powers(length: int) -> tuple[np.ndarray, ...]:
    bases = int(MULTIPLIER), pow(int(MULTIPLIER), -1, 2**64)
    return tuple(np.cumprod(np.full(length, base, np.uint64)) for base in bases)


@cache
def _character_tables(digits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of each code point."""
    characters = list(map(chr, range(_CODE_POINTS)))
    by_category = {"L": _LETTER, "M": _MARK, "N": _LETTER if digits else _SEPARATOR}
    char_classes = np.array(
        [
            by_category.get(unicodedata.category(char)[0], _SEPARATOR)
            for char in characters
        ],
        np.uint8,
    )
    for start, end in _IDEOGRAPH_BLOCKS:
        char_classes[start:end][char_classes[start:end] == _LETTER] = _IDEOGRAPH
    return char_classes, np.array(
        [ord(char.lower()[0]) for char in characters], np.uint32
    )
