"""A content-addressed web archive that deduplicates payloads and can restore every record byte for byte.

    payloads/    `digest` (SHA-256) and `payload`, one row per distinct payload
    headers/     `header`, `inline` and `digest`, one row per record

Headers are written last, so their presence means the archive is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.columns import utf8
from tablewarden.llm.warc import UNKNOWN_DATE, build_page_headers, strong_digest
from tablewarden.operators.joins import join_without_broadcast
from tablewarden.scratch import materialize, materialize_unless_scan
from tablewarden.session import eager_shuffle_cleanup


def archive_pages(pages: DataFrame, folder: str, date: str = UNKNOWN_DATE) -> None:
    """Write one record per page to a new folder. See `build_page_headers` for revisits, nulls and duplicate rows."""
    pages = materialize_unless_scan(pages)
    payloads = pages.select(
        strong_digest(utf8("html")).alias("digest"), utf8("html").alias("payload")
    )
    _store(build_page_headers(pages, date), payloads, folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write existing records, such as those from `read_warc`, to a new folder. Duplicate records are preserved."""
    hashed = materialize(
        records.select(
            "header", "inline", "payload", strong_digest("payload").alias("digest")
        )
    )
    _store(hashed.drop("payload"), hashed.select("digest", "payload").dropna(), folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records, verifying each payload's digest. A missing or corrupt payload raises an error.

    Revisit records created by `archive_pages` are returned with the payload they reference. Records that share a
    frequent payload are spread across tasks, and the payload is hashed only once.
    """
    headers = spark.read.schema("header binary, inline boolean, digest binary").parquet(
        f"{folder}/headers"
    )
    payloads = spark.read.schema("digest binary, payload binary").parquet(
        f"{folder}/payloads"
    )
    error_message = F.concat(
        F.lit(f"The archive {folder} has no intact payload "), F.lower(F.hex("digest"))
    )
    validated = payloads.withColumn(
        "payload", F.when(strong_digest("payload") == F.col("digest"), F.col("payload"))
    )
    payload = F.when(
        F.isnotnull("digest"), F.coalesce("payload", F.raise_error(error_message))
    )
    return join_without_broadcast(headers, validated, "digest", "left").select(
        "header", payload.alias("payload"), "inline"
    )


def _store(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write the archive, deduplicating payloads map-side first. Length and a second hash detect digest collisions."""
    checksum = F.xxhash64(F.length("payload"), "payload")
    collision_error = F.raise_error(
        F.concat(F.lit("Different payloads have the digest "), F.lower(F.hex("digest")))
    )
    verified_payload = F.when(
        F.min(checksum) == F.max(checksum), F.first("payload")
    ).otherwise(collision_error)
    deduplicated = payloads.groupBy("digest").agg(verified_payload.alias("payload"))
    with eager_shuffle_cleanup(headers.sparkSession):
        deduplicated.write.parquet(f"{folder}/payloads", compression="zstd")
        headers.write.parquet(f"{folder}/headers", compression="zstd")
