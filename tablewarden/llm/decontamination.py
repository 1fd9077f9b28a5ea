"""Detect documents that contain a benchmark item, even if its passages are reordered, edited or scattered.

Each document's word n-grams (seeds) are matched against those of the items. The shared seeds give an upper bound on
the document's coverage of an item. If the bound reaches the threshold, greedy string tiling computes the actual
coverage. Items are broadcast in size-limited blocks, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablewarden.llm.arrays import (
    MULTIPLIER,
    bounded_slices,
    changes,
    lengths_to_offsets,
    concat_ranges,
)
from tablewarden.llm.columns import unique_column_name, utf8
from tablewarden.llm.tiling import greedy_string_tiling
from tablewarden.llm.words import LetterTokens, tokenize_letters
from tablewarden.llm.workers import broadcast_blocks, make_text_udf
from tablewarden.scratch import apply_stages

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
# Fields are ordered by sort priority, so the smallest struct is the best match.
_MATCH = pa.struct(
    {
        "uncovered": pa.float64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_SPAN),
    }
)
_MATCH_TYPE = from_arrow_type(_MATCH).simpleString()


def flag_contaminated(
    rows: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    threshold: float = 0.5,
    seed_words: int = 4,
    min_words: int = 8,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add a `contaminated` flag to `rows`, plus the `item_id`, `coverage` and `tiles` of the best-covered item.

    `benchmark` has an integer `item_id` and a `text`. Matching ignores case and punctuation. A text is contaminated
    if tiles of at least `seed_words` words cover a `threshold` fraction of an item's words, and either at least
    `min_words` words or the whole item. Tiles are zero-based code point spans in the text. Ties go to the smaller ID.

    Clean texts, including null and empty ones, have coverage 0, no item and no tiles. Items that are null or shorter
    than a seed never match. Duplicate rows are evaluated separately. Each `block_bytes` of benchmark takes one pass.
    """
    if not 0 < threshold <= 1 or seed_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and a seed at least one word long"
        )
    items = benchmark.select(F.col("item_id").cast("long"), utf8("text").alias("text"))
    match_col = unique_column_name(rows, "_match")

    def match_block(block: list[Row], df: DataFrame) -> DataFrame:
        index = ItemIndex(
            sorted(block, key=_item_sort_key), seed_words, threshold, min_words
        )
        return df.withColumn(
            match_col, F.least(match_col, _best_match(rows.sparkSession, index, text))
        )

    blocks = filter(None, broadcast_blocks(items, F.length("text") + 1, block_bytes))
    unscored = rows.withColumn(match_col, F.lit(None).cast(_MATCH_TYPE))
    scored = apply_stages(unscored, (partial(match_block, block) for block in blocks))
    match = F.col(match_col)
    results = {
        "contaminated": match.isNotNull(),
        "item_id": match["item_id"],
        "coverage": F.coalesce(match["coverage"], F.lit(0.0)),
        "tiles": F.coalesce(match["tiles"], F.array()),
    }
    return scored.withColumns(results).drop(match_col)


def drop_contaminated(
    rows: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated` and return the rest unchanged."""
    packed = rows.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        flag_contaminated(packed, benchmark, **options)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


class ItemIndex:
    """Tokenized benchmark items with an inverted index from each distinct seed to its positions."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, bytes]],
        seed_words: int,
        threshold: float,
        min_words: int,
    ):
        self._ids, texts = zip(*items, strict=True)
        words = tokenize_letters(pa.array(texts, pa.binary()), digits=True)
        self._seed_words = seed_words
        self._words = words.hashes
        self._first_word = words.first_word
        lengths = np.diff(words.first_word)
        self._needed = np.maximum(
            np.ceil(np.round(threshold * lengths, 9)), np.minimum(min_words, lengths)
        )

        seeds = _seed_hashes(words, seed_words)
        positions = _filter_seeds_within_text(np.arange(len(seeds)), words, seed_words)
        self._places = positions[np.argsort(seeds[positions])]
        self._seeds, counts = np.unique(seeds[positions], return_counts=True)
        self._first_place = lengths_to_offsets(counts)
        # A lookup table on the leading hash bits rejects most of a text's seeds before the binary search.
        prefix_bits = len(self._seeds).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._may_be_seed = np.zeros(2**prefix_bits, bool)
        self._may_be_seed[self._seeds >> self._shift] = True

    def best_matches(self, texts: pa.Array) -> pa.Array:
        words = tokenize_letters(texts, digits=True)
        hits, seed_ids = self._shared_seeds(words)
        best: list[tuple | None] = [None] * len(texts)
        for text_idx, item_idx in self._candidates(
            _text_indices(hits, words.first_word), seed_ids
        ):
            text_hits = hits[
                slice(*np.searchsorted(hits, words.first_word[text_idx : text_idx + 2]))
            ]
            match = self._tiled(
                item_idx, words, text_hits, words.text_offsets[text_idx]
            )
            if match and (best[text_idx] is None or match[0] < best[text_idx][0]):
                best[text_idx] = match
        return pa.array(best, _MATCH)

    def _shared_seeds(self, words: LetterTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions where an indexed seed starts, and the IDs of those seeds."""
        hashes = _seed_hashes(words, self._seed_words)
        hits = np.flatnonzero(self._may_be_seed[(hashes >> self._shift).view(np.int64)])
        hits = _filter_seeds_within_text(hits, words, self._seed_words)
        seed_ids = np.minimum(
            np.searchsorted(self._seeds, hashes[hits]), len(self._seeds) - 1
        )
        is_shared = self._seeds[seed_ids] == hashes[hits]
        return hits[is_shared], seed_ids[is_shared]

    def _candidates(
        self, text_ids: np.ndarray, seed_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text, item) index pairs whose shared seeds reach the item's required coverage."""
        text_ids, seed_ids = np.divmod(
            np.unique(text_ids * len(self._seeds) + seed_ids), max(len(self._seeds), 1)
        )
        counts = self._first_place[seed_ids + 1] - self._first_place[seed_ids]
        bounds = np.append(np.flatnonzero(changes(text_ids)), len(text_ids))
        for text_chunk in bounded_slices(
            np.diff(lengths_to_offsets(counts)[bounds]), 2**20
        ):
            chunk = slice(bounds[text_chunk.start], bounds[text_chunk.stop])
            positions = self._places[
                concat_ranges(self._first_place[seed_ids[chunk]], counts[chunk])
            ]
            sorted_keys = np.sort(
                np.repeat(text_ids[chunk], counts[chunk]) * len(self._words) + positions
            )
            text_idx, word_idx = np.divmod(sorted_keys, len(self._words))
            item_idx = _text_indices(word_idx, self._first_word)
            newly_covered = np.minimum(
                np.diff(sorted_keys, prepend=-self._seed_words), self._seed_words
            )
            pair_starts = np.flatnonzero(changes(text_idx) | changes(item_idx))
            pair_starts = pair_starts[
                np.add.reduceat(newly_covered, pair_starts)
                >= self._needed[item_idx[pair_starts]]
            ]
            yield from zip(
                text_idx[pair_starts].tolist(),
                item_idx[pair_starts].tolist(),
                strict=True,
            )

    def _tiled(
        self, item_idx: int, words: LetterTokens, hits: np.ndarray, text_offset: int
    ) -> tuple | None:
        """Match an item to one text, or return None if coverage is too low. Only words in shared seeds can be tiled."""
        seed_positions = np.unique(hits[:, None] + np.arange(self._seed_words))
        positions = np.insert(
            seed_positions, np.flatnonzero(np.diff(seed_positions) > 1) + 1, -1
        )
        tokens = np.where(
            positions < 0, None, words.hashes[positions].astype(object)
        ).tolist()
        pattern = self._words[
            self._first_word[item_idx] : self._first_word[item_idx + 1]
        ].tolist()
        tiles = greedy_string_tiling(pattern, tokens, self._seed_words)
        covered_words = sum(tile.length for tile in tiles)
        if covered_words < self._needed[item_idx]:
            return None
        word_ranges = [(positions[tile.text_start], tile.length) for tile in tiles]
        spans = sorted(
            (words.starts[i] - text_offset, words.ends[i + n - 1] - text_offset)
            for i, n in word_ranges
        )
        return (
            1 - covered_words / len(pattern),
            self._ids[item_idx],
            covered_words / len(pattern),
            spans,
        )


def _best_match(spark: SparkSession, index: ItemIndex, text: str) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return make_text_udf(
        spark, lambda texts: broadcast_index.value.best_matches(texts), _MATCH_TYPE
    )(utf8(text))


def _item_sort_key(item: tuple[int | None, bytes]) -> tuple[bool, int, bytes]:
    return item[0] is not None, item[0] or 0, item[1]


def _seed_hashes(words: LetterTokens, seed_words: int) -> np.ndarray:
    seeds = np.zeros(max(len(words.hashes) - seed_words + 1, 0), np.uint64)
    for shift in range(seed_words):
        seeds += words.hashes[shift : shift + len(seeds)]
        seeds *= MULTIPLIER
    return seeds


def _filter_seeds_within_text(
    starts: np.ndarray, words: LetterTokens, seed_words: int
) -> np.ndarray:
    return starts[
        starts + seed_words
        <= words.first_word[_text_indices(starts, words.first_word) + 1]
    ]


def _text_indices(positions: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(word_offsets, positions, side="right") - 1
