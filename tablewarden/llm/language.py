"""Word-level language identification that detects code-switching within a text.

The model is fitted on a bounded sample of labelled documents and has a fixed size per language. It is broadcast to
the executors and labels every word in a single pass without a shuffle.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.draws import DEFAULT_SEED
from tablewarden.llm.arrays import changes, owners, to_struct_array
from tablewarden.llm.columns import uniform, utf8, with_struct_fields
from tablewarden.llm.language_model import LanguageModel, fit_model
from tablewarden.llm.words import tokenize_letters
from tablewarden.llm.workers import make_text_udf
from tablewarden.sources.literals import create_literal_df

_log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Per-chunk arrays have one row per language, so the chunk size shrinks as the number of languages grows.
_CHUNK_BYTES_TIMES_LANGUAGES = 2**22
# Probability that a word in a script unseen during training still belongs to one of the model's languages.
_UNREAD_WEIGHT = 0.01
_RESULT_TYPE = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 4000,
    excerpt_chars: int = 1500,
    seed: int = DEFAULT_SEED,
    max_languages: int = 128,
) -> LanguageModel:
    """Fit a language identification model on the rows that have a label and a text with at least one letter.

    Samples up to `max_documents` documents, stratified equally by language, and takes `excerpt_chars` characters from
    each at a seeded offset. Sampling depends only on the texts, and duplicate texts count once.
    Each language adds 2 MiB to the broadcast, so exceeding `max_languages` raises a `ValueError`.
    """
    labelled_df = labelled_df.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).dropna()
    labelled_df = labelled_df.filter(_has_letter("text")).withColumn(
        "draw", uniform(seed, "text")
    )
    lang_counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"The labels name more than max_languages, which is {max_languages}"
        )
    quota = max(1, max_documents // max(1, len(lang_counts)))
    # Downsample each language to about twice its quota during the scan, regardless of its size.
    rates = [
        (language, (2 * quota + 20) / max(1, n_texts))
        for language, n_texts in lang_counts
    ]
    joined_df = labelled_df.join(
        F.broadcast(
            create_literal_df(
                labelled_df.sparkSession, rates, "lang string, rate double"
            )
        ),
        "lang",
    )
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    excerpt = F.substring(
        "text", (uniform(seed + 1, "draw") * max_offset).cast("int") + 1, excerpt_chars
    )
    excerpts_df = (
        joined_df.filter("draw < rate")
        .select("lang", "draw", excerpt.cast("binary").alias("text"))
        .distinct()
    )
    ranked_df = excerpts_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = (
        ranked_df.filter(F.col("rank") <= quota)
        .select(uniform(seed + 2, "draw"), "lang", "text")
        .collect()
    )
    return fit_model([(language, text) for _, language, text in sorted(sample)], seed)


def identify_languages(
    df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score`, and the text's language `spans` to `df`.

    The prediction is the language with the largest expected fraction of words, and the score is that fraction. Ties
    are broken by language name. Spans are runs of words with the same most likely language, as zero-based code point
    offsets. Words in scripts unseen during training contribute very little to any score, and their spans are `und`.
    Null texts and texts without letters return `und` with score 0 and no spans, as do all texts if the model had no
    training data. Results depend only on the text, so duplicate rows get the same prediction.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = _CHUNK_BYTES_TIMES_LANGUAGES // max(8, len(model.languages))
    predict_udf = make_text_udf(
        df.sparkSession,
        lambda texts: _predict_languages(texts, model_bc.value),
        _RESULT_TYPE,
        chunk_bytes,
    )
    return with_struct_fields(df, predict_udf(utf8(text_col)))


def filter_by_language_score(
    df: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, in which one of the model's languages accounts for at least `min_score` of the words.

    Null texts and texts without letters are always dropped. If the model had no training data, all other rows are kept.
    """
    if not model.languages:
        _log.warning("No language was learned, so every text with a letter is kept")
        return df.filter(_has_letter(text_col))
    predictions_df = identify_languages(
        df.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model
    )
    return predictions_df.filter(
        (F.col("score") > 0) & (F.col("score") >= min_score)
    ).select("row.*")


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    tokens = tokenize_letters(texts if model.languages else pa.repeat(b"", len(texts)))
    word_counts = np.diff(tokens.first_word)
    text_ids = owners(word_counts)
    is_known_script = model.can_read(tokens)
    marginals = model.marginals(tokens) if len(text_ids) else np.zeros((1, 0))
    marginals[:, ~is_known_script] *= _UNREAD_WEIGHT
    scores = np.array(
        [np.bincount(text_ids, row, len(texts)) for row in marginals]
    ) / np.maximum(word_counts, 1)
    scores = scores.round(4)
    languages = pa.array([*model.languages, UNDETERMINED])

    labels = np.where(is_known_script, marginals.argmax(axis=0), len(model.languages))
    span_first = np.flatnonzero(changes(labels) | changes(text_ids))
    span_last = np.append(span_first, len(text_ids))[1:] - 1
    text_starts = tokens.text_offsets[text_ids[span_first]]
    spans = to_struct_array(
        start=tokens.starts[span_first] - text_starts,
        end=tokens.ends[span_last] - text_starts,
        lang=languages.take(labels[span_first]),
    )
    return to_struct_array(
        lang_pred=languages.take(
            np.where(word_counts > 0, scores.argmax(axis=0), len(model.languages))
        ),
        score=scores.max(axis=0),
        spans=pa.ListArray.from_arrays(
            np.searchsorted(span_first, tokens.first_word).astype(np.int32), spans
        ),
    )
