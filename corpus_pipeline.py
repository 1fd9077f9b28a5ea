"""Pipeline that transforms raw documents into training shards.

Each stage reads the previous stage's output and is materialized before the next one starts. All stages except the last
preserve the document schema. Every stage passes through extra columns regardless of their names, processes text
without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.columns import word_count
from tablewarden.llm.decontamination import drop_contaminated
from tablewarden.llm.jobs import SHARDS, SOURCE_WEIGHTS
from tablewarden.llm.language import fit_language_model, filter_by_language_score
from tablewarden.llm.mixing import assign_cyclic_weights, mix_sources
from tablewarden.llm.sharding import assign_shards
from tablewarden.llm.simhash import drop_near_duplicates
from tablewarden.llm.tables import read_table
from tablewarden.scratch import apply_stages, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no dominant language.

    Null and empty texts are dropped. Documents with a null `lang` are excluded from training but still scored. If no
    document has a `lang`, all documents containing a letter are kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates.

    The document with the smallest id is kept (nulls last), with ties broken by text hash. Duplicate rows are reduced
    to one. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three epochs) so that word counts per source follow the source weights.

    A null source is treated as a separate source, and null and empty texts count as zero words. Rows with the same
    source, id and text are sampled the same number of times.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, word_count("text"), F.xxhash64("doc_id", "text"), max_epochs=3
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle documents into shards of nearly equal byte size, adding `size`, `shard` and `slot` columns.

    Input columns with these names are overwritten. Null and empty texts have size 1. Every row gets its own slot,
    including duplicate rows and rows without an id.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. The shared scratch directory holds at most two stage outputs."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize(apply_stages(read_table(spark, sf_dir, "documents"), stages))
