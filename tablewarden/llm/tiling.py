"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Two sequences are tiled by repeatedly marking their longest common substring of unmarked tokens. Tiles never overlap
and may appear in any order, so reordered passages are still detected.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 20
_BASE, _MODULUS = 1_000_003, 2**61 - 1

Tokens = list[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return the tiles of at least `min_length` tokens, breaking ties by earliest position in `pattern`, then `text`.

    None never matches, and is used to mark tokens that already belong to a tile.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_length)
    while True:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            unmarked_parts = list(
                _split_at_marked_tokens(match, pattern, text, search_length)
            )
            if unmarked_parts == [match]:
                tiles.append(match)
                pattern[match.pattern_start : match.pattern_start + match.length] = [
                    None
                ] * match.length
                text[match.text_start : match.text_start + match.length] = [
                    None
                ] * match.length
            else:
                for part in unmarked_parts:
                    heapq.heappush(queue, (-part.length, part))
        if (
            search_length == min_length
            or len(pattern) - pattern.count(None) < min_length
        ):
            return tiles
        search_length = max(search_length // 2, min_length)


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield unmarked matches of at least `search_length` tokens that can't be extended in either direction."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _window_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(start)
    for text_start, window_hash in (
        _window_hashes(text, search_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if (
                pattern_start
                and text_start
                and _tokens_match(pattern[pattern_start - 1], text[text_start - 1])
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while length < max_length and _tokens_match(
                pattern[pattern_start + length], text[text_start + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(pattern_start, text_start, length)


def _window_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of each window that has no marked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    window_hash = 0
    n_unmarked = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_term = (
            tokens[position - length] * outgoing_weight if n_unmarked > length else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if n_unmarked >= length:
            yield position - length + 1, window_hash


def _split_at_marked_tokens(
    match: Tile, pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[Tile]:
    start = 0
    for end in range(match.length + 1):
        if end == match.length or not _tokens_match(
            pattern[match.pattern_start + end], text[match.text_start + end]
        ):
            if end - start >= min_length:
                yield Tile(
                    match.pattern_start + start, match.text_start + start, end - start
                )
            start = end + 1


def _tokens_match(left: int | None, right: int | None) -> bool:
    return left is not None and left == right
