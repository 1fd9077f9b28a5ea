"""Exact substring deduplication across a corpus using suffix arrays.

A single suffix array would be many times the size of the corpus. Identical windows have identical anchors, so
suffixes can instead be bucketed by anchor and each bucket sorted independently:

1. Count the anchors. A run of windows with a unique anchor has no duplicates, which rules out most of the corpus.
2. Extract the remaining runs as substrings ("pieces") and group them by anchor.
3. Sort their suffixes by bucket-pointer refinement and compare adjacent suffixes byte by byte.
4. If a bucket is too large for one task, deduplicate its pieces and recurse on them with longer anchors. At the last
   level an anchor covers its whole window, so distinct pieces rarely share one.

Window hashes only determine where windows are compared, so the result is exact. Running the same search over words
instead of bytes finds passages shared between texts, regardless of word length or whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import (
    bounded_slices,
    changes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)
from tablewarden.llm.columns import (
    content_key,
    with_lookup_fields,
    utf8,
    with_struct_fields,
)
from tablewarden.llm.suffix_array import group_equal_windows
from tablewarden.llm.windows import HASH_CHUNK_BYTES, ByteWindow, Window, WordWindow
from tablewarden.llm.workers import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_groups,
    text_chunks,
)
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import (
    apply_stages,
    materialize,
    materialize_and_measure,
    materialize_unless_scan,
)

_RUN_SCHEMA = "key binary, start bigint, windows bigint"
_PIECE_SCHEMA = "key binary, origin bigint, start bigint, anchor bigint, is_crowded boolean, content binary"
_SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_TYPE = f"struct<removed: {_SPAN_LIST_TYPE}, kept: binary>"
_SPAN_LIST_ARROW_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64())])
)
# Identical windows count as duplicates only if their origins differ. This sentinel is treated as different from
# every origin, including itself.
_MULTIPLE_ORIGINS = -1
# Sized so that a chunk's working arrays fit in the CPU cache.
_SORT_CHUNK_BYTES = 2**17


def remove_repeated_spans(
    df: DataFrame,
    text_column: str = "text",
    length: int = 400,
    bucket_pieces: int = 4096,
    shared_words: int | None = None,
) -> DataFrame:
    """Return `df` with `removed` (duplicate byte spans, as `start` and `end`) and `kept` (the remaining bytes).

    A byte is removed if it lies in a window of `length` bytes that also occurs elsewhere, in the same text or another.
    All occurrences are removed, including the first. Matches may overlap but never cross text boundaries, and a span
    may end inside a multi-byte character. Null text is treated as empty, texts shorter than `length` are unchanged,
    and duplicate rows match each other. No task sorts a bucket of more than `bucket_pieces` pieces; this limit does
    not affect the result.

    If `shared_words` is set, a `shared` column of spans is also added, as word offsets into the original text. These
    cover every passage of at least that many words that also appears in another row, ignoring differences in ASCII
    whitespace. This is for reporting only: such passages stay in `kept` unless they contain `length` repeated bytes.
    """
    if length < 1:
        raise ValueError("A repeat is at least one byte long")
    if shared_words is not None and shared_words < 1:
        raise ValueError("A shared passage is at least one word long")
    df = materialize_unless_scan(df)
    content = utf8(text_column)
    lookup_df = _collect_runs_by_text(
        df, text_column, F.lit(_MULTIPLE_ORIGINS), ByteWindow(length), bucket_pieces
    ).toDF("key", "removed")
    if shared_words is not None:
        lookup_df = materialize(
            lookup_df.join(
                _find_shared_spans(df, text_column, shared_words, bucket_pieces),
                "key",
                "full",
            )
        )

    has_repeats = F.col("removed").isNotNull()
    remove_runs_udf = make_arrow_udf(
        df.sparkSession, partial(_remove_runs, length=length), _RESULT_TYPE
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        shared_columns = (
            {} if shared_words is None else {"shared": F.coalesce("shared", F.array())}
        )
        return {
            "removed": result["removed"],
            "kept": F.coalesce(result["kept"], content),
            **shared_columns,
        }

    joined_df = with_lookup_fields(df, content_key(content), lookup_df)
    return with_struct_fields(
        joined_df,
        remove_runs_udf(F.when(has_repeats, content), "removed"),
        build_output_columns,
    )


def _find_shared_spans(
    df: DataFrame, text_column: str, min_words: int, bucket_pieces: int
) -> DataFrame:
    runs_df = _collect_runs_by_text(
        df,
        text_column,
        F.monotonically_increasing_id(),
        WordWindow(min_words),
        bucket_pieces,
    )
    merge_runs_udf = make_arrow_udf(
        df.sparkSession, partial(_runs_to_spans, length=min_words), _SPAN_LIST_TYPE
    )
    return runs_df.select("key", merge_runs_udf("runs").alias("shared"))


def _collect_runs_by_text(
    df: DataFrame, text_column: str, origin: Column, window: Window, bucket_pieces: int
) -> DataFrame:
    """Return the `key` and repeated `runs` of each text with duplicates. Intermediate results are not retained."""
    length, content = window.length, utf8(text_column)
    texts = df.filter(F.octet_length(text_column) >= length).select(
        content_key(content), origin.cast("long"), content
    )
    widths = sorted({max(1, 2 * length // 3), max(1, length // 16), 1}, reverse=True)

    def collect_runs(texts: DataFrame) -> DataFrame:
        runs_df = _find_repeated_runs(texts, window, widths, bucket_pieces)
        return runs_df.groupBy("key").agg(
            F.collect_set(F.struct("start", "windows")).alias("runs")
        )

    return apply_stages(
        texts.toDF("key", "origin", "content"),
        [collect_runs, lambda materialized_df: materialized_df],
    )


def _find_repeated_runs(
    texts: DataFrame, window: Window, widths: Sequence[int], bucket_pieces: int
) -> DataFrame:
    """Find runs of repeated windows in `texts`, which has `key`, `origin` and `content` columns."""
    pieces = _pieces_with_shared_anchors(texts, window, widths[0], bucket_pieces)
    pieces, has_skew = materialize_and_measure(pieces, F.bool_or("is_crowded"))
    runs_df = _find_repeats_by_anchor(pieces.filter(~F.col("is_crowded")), window)
    if not has_skew:
        return runs_df

    skewed_df = pieces.filter("is_crowded").withColumn("piece", content_key("content"))
    origin = F.when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
        _MULTIPLE_ORIGINS
    )
    aggs = [
        origin.alias("origin"),
        *(F.first(name).alias(name) for name in ("anchor", "content")),
    ]
    distinct_df = materialize(
        skewed_df.groupBy(F.col("piece").alias("key")).agg(
            *aggs, F.count("*").alias("copies")
        )
    )
    distinct_df = distinct_df.withColumn("start", F.lit(0).cast("long"))
    if widths[1:]:
        inner_runs_df = _find_repeated_runs(
            distinct_df.select("key", "origin", "content"),
            window,
            widths[1:],
            bucket_pieces,
        )
    else:
        inner_runs_df = _find_repeats_by_anchor(distinct_df, window)
    duplicates_df = distinct_df.filter(
        (F.col("copies") > 1) & (F.col("origin") == _MULTIPLE_ORIGINS)
    )
    full_runs_df = duplicates_df.select("key", "start", window.count_in("content"))
    piece_runs_df = inner_runs_df.union(full_runs_df).toDF("piece", "shift", "windows")
    joined_df = skew_join(
        skewed_df.select("piece", "key", "start"), piece_runs_df, "piece"
    )
    return runs_df.union(
        joined_df.select("key", F.col("start") + F.col("shift"), "windows")
    )


def _pieces_with_shared_anchors(
    texts: DataFrame, window: Window, width: int, bucket_pieces: int
) -> DataFrame:
    find_runs = partial(_find_runs, window=window, width=width)
    runs_df = materialize(
        map_batches(texts, find_runs, f"{_RUN_SCHEMA}, anchor bigint, recurs boolean")
    )
    buckets_df = runs_df.groupBy("anchor").agg(
        F.count("*").alias("pieces"), F.bool_or("recurs").alias("recurs")
    )
    anchors_df = buckets_df.filter((F.col("pieces") > 1) | F.col("recurs"))
    anchors_df = materialize(
        anchors_df.select(
            "anchor", (F.col("pieces") > bucket_pieces).alias("is_crowded")
        )
    )
    runs_agg = F.collect_set(
        F.struct("start", "windows", "anchor", "is_crowded")
    ).alias("runs")
    candidates_df = materialize(
        skew_join(runs_df, anchors_df, "anchor").groupBy("key").agg(runs_agg)
    )
    return map_batches(
        skew_join(texts, candidates_df, "key"),
        partial(_extract_pieces, window=window),
        _PIECE_SCHEMA,
    )


def _find_repeats_by_anchor(pieces: DataFrame, window: Window) -> DataFrame:
    pieces = pieces.select("key", "origin", "start", "anchor", "content")
    return map_groups(
        pieces, "anchor", partial(_find_runs_in_buckets, window=window), _RUN_SCHEMA
    )


def _find_runs(texts: pa.RecordBatch, window: Window, width: int) -> Batches:
    batches = []
    for chunk in text_chunks(texts["content"], HASH_CHUNK_BYTES):
        for runs in window.runs(texts["content"][chunk], width):
            columns = runs._asdict()
            batches.append(
                pa.record_batch(
                    {"key": texts["key"][chunk].take(columns.pop("text")), **columns}
                )
            )
    if batches:
        yield pa.concat_batches(batches)


def _extract_pieces(texts: pa.RecordBatch, window: Window) -> Batches:
    for chunk in (texts[row_slice] for row_slice in text_chunks(texts["content"])):
        runs = chunk["runs"].flatten()
        text_idx, starts = (
            owners(chunk["runs"].value_lengths().to_numpy()),
            runs.field("start").to_numpy(),
        )
        ends = starts + runs.field("windows").to_numpy() + window.length - 1
        pieces = pa.array(
            window.cut(chunk["content"], text_idx, starts, ends), pa.binary()
        )
        text_fields = {name: chunk[name].take(text_idx) for name in ("key", "origin")}
        run_fields = {
            name: runs.field(name) for name in ("start", "anchor", "is_crowded")
        }
        yield pa.record_batch({**text_fields, **run_fields, "content": pieces})


def _find_runs_in_buckets(pieces: pa.RecordBatch, window: Window) -> Batches:
    bounds = np.append(
        np.flatnonzero(changes(pieces["anchor"].to_numpy())), len(pieces)
    )
    bucket_bytes = np.diff(
        lengths_to_offsets(pc.binary_length(pieces["content"]).to_numpy())[bounds]
    )
    chunks = (
        pieces[bounds[buckets.start] : bounds[buckets.stop]]
        for buckets in bounded_slices(bucket_bytes, _SORT_CHUNK_BYTES)
    )
    yield pa.concat_batches([_find_runs_in_pieces(chunk, window) for chunk in chunks])


def _find_runs_in_pieces(pieces: pa.RecordBatch, window: Window) -> pa.RecordBatch:
    """Find runs of repeated windows in complete buckets, deduplicating pieces before building the suffix array."""
    encoded = pieces["content"].dictionary_encode()
    dict_idx = encoded.indices.to_numpy()
    origins, is_duplicate = _resolve_group_origins(
        dict_idx, pieces["origin"].to_numpy()
    )
    data, offsets = window.symbols(encoded.dictionary)
    positions, group_ids = group_equal_windows(data, offsets, window.length)
    _, is_repeated_group = _resolve_group_origins(
        group_ids, np.repeat(origins, np.diff(offsets))[positions]
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[positions] = is_repeated_group[group_ids]
    is_repeated[
        concat_ranges(
            offsets[:-1][is_duplicate], np.diff(offsets)[is_duplicate] - window.length
        )
    ] = True

    starts, ends = find_true_runs(is_repeated)
    run_offsets = np.searchsorted(starts, offsets)
    run_counts = np.diff(run_offsets)[dict_idx]
    piece_idx = owners(run_counts)
    run_idx = concat_ranges(run_offsets[dict_idx], run_counts)
    start = (
        pieces["start"].to_numpy()[piece_idx]
        + starts[run_idx]
        - offsets[dict_idx[piece_idx]]
    )
    return pa.record_batch(
        {
            "key": pieces["key"].take(piece_idx),
            "start": start,
            "windows": (ends - starts)[run_idx],
        }
    )


def _resolve_group_origins(
    group_ids: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common origin (or `_MULTIPLE_ORIGINS`) and a duplicate flag for each group of identical strings."""
    sizes = np.bincount(group_ids)
    group_origins = np.empty(len(sizes), np.int64)
    group_origins[group_ids] = origins
    group_origins[group_ids[group_origins[group_ids] != origins]] = _MULTIPLE_ORIGINS
    return group_origins, (sizes > 1) & (group_origins == _MULTIPLE_ORIGINS)


def _remove_runs(contents: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    removed, cleaned = [], []
    for content, text_runs in zip(contents, runs, strict=True):
        spans = _merge_runs(text_runs, length)
        data, bounds = content.as_py(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        removed.append(spans)
        cleaned.append(
            data
            and b"".join(
                data[start:end]
                for start, end in zip(bounds[0::2], bounds[1::2], strict=True)
            )
        )
    return to_struct_array(
        removed=pa.array(removed, _SPAN_LIST_ARROW_TYPE),
        kept=pa.array(cleaned, pa.binary()),
    )


def _runs_to_spans(runs: pa.Array, length: int) -> pa.Array:
    return pa.array(
        [_merge_runs(text_runs, length) for text_runs in runs], _SPAN_LIST_ARROW_TYPE
    )


def _merge_runs(runs: pa.ListScalar, length: int) -> list[tuple[int, int]]:
    """Convert one text's runs of windows to (start, end) spans, merging overlapping and adjacent spans."""
    spans: list[tuple[int, int]] = []
    for start, num_windows in sorted(
        (run["start"], run["windows"]) for run in runs.as_py() or ()
    ):
        end = start + num_windows + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
