"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewarden.llm.arrays import lengths_to_offsets, owners, concat_ranges
from tablewarden.llm.columns import content_key, utf8
from tablewarden.llm.components import find_connected_components
from tablewarden.llm.hamming import find_spanning_edges
from tablewarden.llm.words import tokenize_on_whitespace
from tablewarden.llm.workers import make_text_udf
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize, materialize_unless_scan

_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(
    spark: SparkSession, text_column: str = "text", shingle_words: int = 3
) -> Column:
    """Return a text's signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` consecutive words joined by
    spaces, and every occurrence counts. A shorter text forms a single shingle. Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle is at least one word long")
    return make_text_udf(
        spark, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(utf8(text_column))


def find_near_duplicate_groups(
    df: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Rows are connected, directly or transitively, when their fingerprints differ by at most `max_distance` bits.
    Texts without words are matched like any others. Duplicate rows each produce an output row. Null ids are ignored
    when taking the minimum, so a component with only null ids has a null `component_id`.
    """
    simhash = fingerprint(df.sparkSession, text_column, shingle_words)
    members_df = materialize(
        df.select(F.col(id_column).alias("member"), simhash.alias("value"))
    )
    labelled_df = skew_join(
        members_df, _find_component_representatives(members_df, max_distance), "value"
    )
    return labelled_df.select("member", "value", "first").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    df: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicate_groups` group, choosing the smallest id (nulls last)."""
    df = materialize_unless_scan(df)
    key = content_key(
        F.concat(F.to_json(F.struct(id_column)).cast("binary"), utf8(text_column))
    ).alias("key")
    member = F.struct(
        F.isnull(id_column).alias("no_id"), F.col(id_column).alias("id"), key
    )
    simhash = fingerprint(df.sparkSession, text_column, shingle_words)
    members_df = materialize(df.select(member.alias("member"), simhash.alias("value")))
    retained_keys_df = materialize(
        _find_component_representatives(members_df, max_distance)
        .filter("is_root")
        .select("first.key")
    )
    # Duplicate rows are combined map-side before the shuffle, and the join reuses the resulting partitioning.
    distinct_df = df.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    return distinct_df.join(retained_keys_df, "key", "semi").select("row.*")


def _find_component_representatives(
    members_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint (`value`) with the smallest member of its component (`first`).

    `is_root` is true for exactly one fingerprint per component.
    """
    vertices_df = materialize(
        members_df.groupBy("value").agg(F.min("member").alias("member"))
    )
    roots_df = find_connected_components(
        find_spanning_edges(vertices_df, max_distance)
    ).toDF("value", "root")
    components_df = materialize(
        vertices_df.join(roots_df, "value", "left").withColumn(
            "root", F.coalesce("root", "value")
        )
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("member").alias("first")
    )
    return skew_join(components_df, representatives_df, "root").selectExpr(
        "value", "first", "root = value AS is_root"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = tokenize_on_whitespace(texts)
    # Normalise whitespace to one space after each word so that every shingle is a contiguous slice.
    keep_mask = words.in_word.copy()
    buffer = words.data.copy()
    keep_mask[words.ends], buffer[words.ends] = True, ord(" ")
    normalised = buffer[keep_mask].tobytes().lower()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.first_word)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_idx = owners(shingle_counts)
    first_word_idx = concat_ranges(words.first_word[:-1], shingle_counts)
    ends = (
        offsets[first_word_idx + np.minimum(word_counts, shingle_words)[text_idx]] - 1
    )
    shingle_spans = zip(offsets[first_word_idx].tolist(), ends.tolist(), strict=True)
    hashes = np.array(
        [
            xxh64_intdigest(normalised[start:end], _HASH_SEED)
            for start, end in shingle_spans
        ],
        "<u8",
    )

    bin_offsets = text_idx * 256
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hash_bytes
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
