"""Build, read and write WARC 1.1 records as DataFrames.

Each record is a row with three columns. `header` holds the exact bytes preceding the payload, including any HTTP
headers. `payload` holds the full payload, if known. `inline` indicates whether the payload is stored in the record
itself, and is false for revisit records.
"""

from __future__ import annotations

import io
import re
import string
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.columns import utf8
from tablewarden.llm.workers import Batches, map_partitions
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize
from tablewarden.session import session_settings

RECORD_SCHEMA = "header binary, payload binary, inline boolean"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's `conv` and RFC 4648, respectively.
_RADIX_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"
_FIELD = re.compile(rb"^([\w-]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
_RECORDS_PER_BATCH = 64
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def build_page_headers(pages: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Build the record `header`, `inline` flag and payload `digest` for each row of `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads, the one with the
    smallest ID gets a response record and the rest get revisit records. Null IDs sort last, and duplicate rows never
    produce more than one response. A null URL becomes `about:blank`, and line breaks in URLs are percent-encoded.
    Payloads are never shuffled.
    """
    payload = utf8("html")
    uri = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    page = F.struct(F.isnull("page_id").alias("no_id"), "page_id", uri.alias("uri"))
    digests = materialize(
        pages.select(
            page.withField("serial", F.monotonically_increasing_id()).alias("page"),
            strong_digest(payload).alias("digest"),
            F.sha1(payload).alias("sha1"),
            F.length(payload).alias("length"),
        )
    )
    with_original = skew_join(
        digests,
        digests.groupBy("digest").agg(F.min("page").alias("original")),
        "digest",
    )
    is_response = F.col("page.serial") == F.col("original.serial")
    return with_original.select(
        _build_header(is_response, date).alias("header"),
        is_response.alias("inline"),
        "digest",
    )


def record_bytes() -> Column:
    """Serialize a record to the bytes stored in a WARC file."""
    return F.concat(_bytes_before_separator(), F.lit(_BLANK_LINE))


def header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    warc_header = F.substring_index(
        F.col("header").cast("string"), _BLANK_LINE.decode(), 1
    )
    return F.get(
        F.regexp_extract_all(warc_header, F.lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)")),
        0,
    )


def strong_digest(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def sha1_hex_to_base32(hex_col: str) -> Column:
    """Convert hex SHA-1 digests to the Base32 form used by WARC. Every ten hex digits map to eight Base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(hex_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _RADIX_DIGITS, _BASE32_DIGITS)


def write_warc(records: DataFrame, output_dir: str, compressed: bool = True) -> None:
    """Write records to a new directory, one WARC file per partition. File names are assigned by Spark."""
    writer = records.select(_bytes_before_separator().cast("string")).write
    writer.text(
        output_dir,
        compression="gzip" if compressed else "none",
        lineSep=_BLANK_LINE.decode(),
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read plain or `.gz` WARC files under `input_dir`. A corrupt file raises an error with its path.

    Files are streamed, so they don't have to fit in executor memory. Each file is read by a single task, because a
    payload can look like the start of a record. Spark never splits gzipped files. If any file is uncompressed, the
    records are materialized eagerly with settings that prevent file splitting.
    """
    chunks = spark.read.text(
        input_dir, lineSep=_BLANK_LINE.decode(), recursiveFileLookup=True
    )
    content = F.concat(utf8("value"), F.lit(_BLANK_LINE)).alias("content")
    records = map_partitions(
        chunks.select("_metadata.file_path", content), _parse_warc_files, RECORD_SCHEMA
    )
    if all(path.endswith(".gz") for path in chunks.inputFiles()):
        return records
    with session_settings(spark, _ONE_TASK_PER_FILE):
        return materialize(records)


def _bytes_before_separator() -> Column:
    return F.when(F.col("inline"), F.concat("header", utf8("payload"))).otherwise(
        F.col("header")
    )


def _build_header(is_response: Column, date: str) -> Column:
    http_header = F.format_string(_HTTP_HEADER, "length")
    record_type = F.when(is_response, "response").otherwise("revisit")
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original", F.lit("response")),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.lit(date),
        "Refers-To-Page-ID": F.col("original.page_id"),
    }
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id("page", record_type),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("page.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_hex_to_base32("sha1")),
        "Page-ID": F.col("page.page_id"),
        **{name: F.when(~is_response, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_response, F.col("length")).otherwise(0),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _record_id(page_col: str, record_type: Column) -> Column:
    """Derive a deterministic UUID from the record's contents, so that task retries produce the same ID."""
    digest = F.md5(
        F.concat_ws(
            "\n",
            record_type,
            F.col(page_col)["page_id"],
            F.col(page_col)["uri"],
            "sha1",
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _parse_warc_files(batches: Batches) -> Batches:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for path, file_chunks in groupby(chunks, itemgetter("file_path")):
        records = _parse_records(
            io.BufferedReader(_ChunkStream(map(itemgetter("content"), file_chunks)))
        )
        try:
            while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
                headers, payloads = (
                    pa.array(column, pa.binary())
                    for column in zip(*batch_records, strict=True)
                )
                yield pa.record_batch(
                    {
                        "header": headers,
                        "payload": payloads,
                        "inline": payloads.is_valid(),
                    }
                )
        except (ValueError, EOFError, OSError) as error:
            raise ValueError(f"Damaged WARC file {path}: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield the header and payload of each record, skipping extra blank lines after a record."""
    while header := stream.readline():
        if header == b"\r\n":
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError("a record doesn't begin with its version")
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        fields = dict(_FIELD.findall(header.lower()))
        block = stream.read(int(fields.get(b"content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record doesn't end where its length says")
        if fields.get(b"warc-type") == b"revisit":
            yield header + block, None
        elif (
            fields.get(b"content-type", b"").startswith(b"application/http")
            and _BLANK_LINE in block
        ):
            http_header, _, payload = block.partition(_BLANK_LINE)
            yield header + http_header + _BLANK_LINE, payload
        else:
            yield header, block
