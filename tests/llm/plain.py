"""Naive reference implementations of the operators, and synthetic texts to test them with."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from xxhash import xxh64_intdigest

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "日本語のテキスト",
    "é   \U0001f600",
    "a\x00b\r\nc\x0bd",
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ru", "sen", "té", "vo", "zu"),
) -> str:
    """Generate a text of random synthetic words in which repeated word sequences are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(
    texts: Iterable[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, masked in zip(data, duplicate_mask, strict=True)
                    if not masked
                ),
            )
        )
    return results


def find_shared_spans(
    texts: Iterable[str | None], length: int
) -> list[list[tuple[int, int]]]:
    ngrams_per_doc = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in map(words_of, texts)
    ]
    doc_frequencies = Counter(
        ngram for ngrams in ngrams_per_doc for ngram in set(ngrams)
    )
    results = []
    for ngrams in ngrams_per_doc:
        shared_mask = bytearray(len(ngrams) + length)
        for i, ngram in enumerate(ngrams):
            if doc_frequencies[ngram] > 1:
                shared_mask[i : i + length] = b"x" * length
        results.append([match.span() for match in re.finditer(b"x+", shared_mask)])
    return results


def simhash(text: str | None, size: int = 3) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[i : i + size]
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_hamming_pairs(hashes: dict[int, int], distance: int) -> list[tuple[int, int]]:
    pairs = ((left, right) for left in hashes for right in hashes if left < right)
    return [
        (left, right)
        for left, right in pairs
        if ((hashes[left] ^ hashes[right]) % 2**64).bit_count() <= distance
    ]


def base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
