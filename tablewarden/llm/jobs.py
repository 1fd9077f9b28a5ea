"""Predefined corpus jobs. Each applies one operator to a full table and returns a result for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import archive, language, mixing, quality, warc
from tablewarden.llm.columns import utf8, word_count
from tablewarden.llm.decontamination import flag_contaminated
from tablewarden.llm.repeats import remove_repeated_spans
from tablewarden.llm.sharding import assign_shards
from tablewarden.llm.simhash import find_near_duplicate_groups
from tablewarden.llm.style_tree import extract_main_text
from tablewarden.llm.tables import read_table
from tablewarden.llm.text_statistics import with_text_statistics
from tablewarden.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tablewarden.scratch import materialize, new_scratch_path
from tablewarden.sources.literals import create_literal_df

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), shards, key=F.xxhash64("text")
    )
    return sharded_df.select(
        "doc_id",
        "size",
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 400, shared_words: int = 51
) -> DataFrame:
    """Remove long duplicate substrings from the corpus and report what is removed and retained per document.

    `n_shared_words` counts the words in passages of at least `shared_words` words that also occur in another document,
    whether or not those passages meet the byte threshold for removal.
    """
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned_df = remove_repeated_spans(
        documents_df, length=length, shared_words=shared_words
    )
    n_shared_words = F.aggregate(
        "shared", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    n_bytes = F.length(utf8("text")).cast("long")
    return cleaned_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_shared_words.alias("n_shared_words"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    main_text_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return main_text_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def page_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive pages as WARC records with deduplicated payloads, then read the archive back and list its records."""
    folder = folder or new_scratch_path(spark, "archive")
    archive.archive_pages(read_table(spark, data_dir, "pages"), folder)
    records_df = archive.read_archive(spark, folder).withColumn(
        "sha1", F.sha1("payload")
    )
    return records_df.select(
        warc.header_field("Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_hex_to_base32("sha1").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matched item and its coverage."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    flagged_df = flag_contaminated(
        documents_df.select("doc_id", "text"), benchmark_df, threshold=threshold
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        "coverage",
        "item_id",
        F.size("tiles").alias("n_tiles"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on an 80% split and holding out the rest to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    documents_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.fit_language_model(documents_df.filter(~F.col("held_out")))
    predictions_df = language.identify_languages(documents_df, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    urls_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = apply_url_rules(
        urls_df, create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def source_mix(
    spark: SparkSession, data_dir: str, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    documents_df = read_table(spark, data_dir, "documents")
    doc_key = F.xxhash64("doc_id", "text").alias("identity")
    sizes_df = materialize(
        documents_df.select(
            "doc_id", "source", word_count("text").alias("size"), doc_key
        )
    )
    weights_df = mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    mix_df = mixing.with_copy_counts(
        sizes_df,
        weights_df,
        F.col("size"),
        F.col("identity"),
        share=share,
        max_epochs=max_epochs,
    )
    n_sampled_words = F.col("size") * F.col("copies")
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality rule statistics and whether it passes the quality filter."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = materialize(with_text_statistics(documents_df).drop("text"))
    scored_df = quality.score_quality(
        stats_df,
        quality.fit_quality_model(stats_df, read_table(spark, data_dir, "labels")),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    documents_df = read_table(spark, data_dir, "documents")
    groups_df = find_near_duplicate_groups(
        documents_df, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
