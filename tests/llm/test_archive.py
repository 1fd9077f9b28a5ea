"""Tests for WARC records and the content-addressed archive. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tablewarden.llm import archive, warc
from tablewarden.llm.tables import CORPUS_TABLES
from tablewarden.session import session_settings
from tests.helpers import assert_same_rows, make_df, get_query_plan
from tests.llm.helpers import with_conflicting_columns

LONG_HTML = "<p>long</p>" * 200_000
PAGES = [
    (7, "http://a/", "same é"),
    (3, "http://b/\r\nWARC-Type: forged", "same é"),
    (3, "http://b/\r\nWARC-Type: forged", "same é"),
    (None, "http://c/", "same é"),
    (5, None, None),
    (4, "http://d/", ""),
    (6, "http://e/", "\r\n\r\nWARC/1.1\r\nPage-ID: 9\r\n\r\n"),
    (8, "http://f/", LONG_HTML),
]


def record(
    warc_type: str,
    block: bytes,
    content_type: str = "application/http; msgtype=response",
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nX-Own: é\r\nContent-Type: {content_type}\r\n"
    return header.encode() + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(block),
        block,
    )


def format_sha1_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pages") / "archive"
    pages_df = make_df(spark, CORPUS_TABLES["pages"], PAGES)
    archive.archive_pages(
        with_conflicting_columns(pages_df, "digest", "header", "payload", "length"),
        str(path),
    )
    return path


def test_smallest_id_is_the_response_and_payloads_are_deduplicated(
    spark, folder, nothing_is_small
):
    fields = map(
        warc.header_field,
        ["Page-ID", "warc-type", "Refers-To-Page-ID", "WARC-Payload-Digest"],
    )
    expected = [
        ("7", "revisit", "3"),
        ("3", "response", None),
        ("3", "revisit", "3"),
        (None, "revisit", "3"),
        ("5", "revisit", "4"),
        ("4", "response", None),
        ("6", "response", None),
        ("8", "response", None),
    ]
    payloads = [(html or "").encode() for *_, html in PAGES]
    assert_same_rows(
        archive.read_archive(spark, str(folder))
        .select(*fields, "payload")
        .toDF(*"abcde"),
        [
            (*headers, format_sha1_digest(payload), payload)
            for headers, payload in zip(expected, payloads, strict=True)
        ],
    )
    assert spark.read.parquet(str(folder / "payloads")).count() == 4


def test_revisits_reference_their_response_record(spark, folder):
    fields = map(warc.header_field, ["WARC-Record-ID", "WARC-Refers-To"])
    rows = (
        archive.read_archive(spark, str(folder))
        .select(*fields, F.md5("payload"))
        .collect()
    )
    responses = {
        digest: record_id for record_id, refers_to, digest in rows if refers_to is None
    }
    assert len(set(responses.values())) == 4
    assert all(
        refers_to in (None, responses[digest]) and refers_to != record_id
        for record_id, refers_to, digest in rows
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_records_round_trip_through_warc_files(spark, folder, tmp_path, compressed):
    records_df = archive.read_archive(spark, str(folder))
    warc.write_warc(records_df, str(tmp_path / "files"), compressed)
    reloaded_df = warc.read_warc(spark, str(tmp_path / "files"))
    assert_same_rows(
        *(df.select("header", warc.record_bytes()) for df in (reloaded_df, records_df))
    )


def test_external_records_are_reconstructed_byte_for_byte(spark, tmp_path):
    body = bytes(range(256))
    records = [
        record("warcinfo", b"software: test\r\n\r\n", "application/warc-fields"),
        record("response", b"HTTP/1.1 200 OK\r\nDate: Monday\r\n\r\n" + body),
        *[record("response", b"HTTP/1.0 200 Fine\r\n\r\n" + body)] * 2,
        record("resource", body, "image/png"),
        record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        record("response", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive.archive_records(
        warc.read_warc(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    assert_same_rows(
        archive.read_archive(spark, str(tmp_path / "archive")).select(
            warc.record_bytes()
        ),
        zip(records),
    )
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_files_exceeding_split_and_batch_size_are_streamed_byte_for_byte(
    spark, tmp_path, suffix
):
    rng = random.Random(0)
    parts = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r",
        b"\xff\x00",
        record("resource", b"inner"),
    ]
    blocks = (
        b"".join(rng.choices(parts, [40] * 5 + [1], k=rng.randint(0, 4000)))
        for _ in range(240)
    )
    records = [record("resource", block, "application/warc") for block in blocks]
    for i in range(3):
        encoded_records = map(
            gzip.compress if suffix.endswith(".gz") else bytes, records[i::3]
        )
        (tmp_path / f"{i}.{suffix}").write_bytes(b"".join(encoded_records))
    size_limits = {
        "spark.sql.files.maxPartitionBytes": "50k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
    }
    with session_settings(spark, {**size_limits, "io.file.buffer.size": "61"}):
        assert_same_rows(
            warc.read_warc(spark, str(tmp_path)).select(warc.record_bytes()),
            zip(records),
        )


def test_payload_join_avoids_broadcast_and_partition_skew(spark, tmp_path):
    pages = [
        (page_id, "http://a/", "own " * page_id if page_id < 20 else "frequent")
        for page_id in range(1000)
    ]
    archive.archive_pages(
        make_df(spark, CORPUS_TABLES["pages"], pages), str(tmp_path / "archive")
    )
    records_df = archive.read_archive(spark, str(tmp_path / "archive"))
    partition_sizes = [
        n
        for _, n in records_df.groupBy(F.spark_partition_id())
        .agg(F.count("payload"))
        .collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 600
    assert "SortMergeJoin" in get_query_plan(records_df)


@pytest.mark.parametrize("damage", ["unhex('00')", "binary(null)"])
def test_corrupt_or_missing_payload_raises(spark, folder, tmp_path, damage):
    spark.read.parquet(str(folder / "headers")).write.parquet(str(tmp_path / "headers"))
    payloads_df = spark.read.parquet(str(folder / "payloads"))
    payloads_df.withColumn("payload", F.expr(damage)).write.parquet(
        str(tmp_path / "payloads")
    )
    with pytest.raises(Exception, match="no intact payload"):
        archive.read_archive(spark, str(tmp_path)).collect()


def test_digest_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "strong_digest", lambda payload: F.substring(payload, 1, 1)
    )
    records_df = make_df(
        spark,
        warc.RECORD_SCHEMA,
        [(b"header", b"one", True), (b"header", b"other", True)],
    )
    with pytest.raises(Exception, match="Different payloads have the digest 6f"):
        archive.archive_records(records_df, str(tmp_path / "archive"))


def test_truncated_file_raises_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("resource", b"content")[:-6])
    with pytest.raises(Exception, match=r"Damaged WARC file .*cut\.warc"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    archive.archive_pages(
        make_df(spark, CORPUS_TABLES["pages"], []), str(tmp_path / "archive")
    )
    assert archive.read_archive(spark, str(tmp_path / "archive")).collect() == []
