"""Full-table tests of the corpus jobs, validated against plain SQL, brute force or held-out rows."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewarden.job_index import expected_sql
from tablewarden.llm import jobs
from tablewarden.llm.tables import CORPUS_TABLES
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm import plain
from tests.llm.helpers import collect_sorted_by_id


@pytest.fixture(scope="module")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def tables(data_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in CORPUS_TABLES
    }


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return dict(sorted((row["doc_id"], row["text"]) for row in tables["documents"]))


def test_document_shards(spark, data_dir, texts):
    rows = collect_sorted_by_id(jobs.document_shards(spark, data_dir))
    shard_sizes = Counter()
    encoded_texts = [text.encode() for text in texts.values()]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded_texts
    ]
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 16)
        <= max(map(len, encoded_texts))
        for shard in range(16)
    )


def test_repeated_passages(spark, data_dir, texts):
    dedup_results = zip(
        texts.items(), plain.without_repeats(texts.values(), 400), strict=True
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in dedup_results
    ]
    shared_counts = [
        sum(end - start for start, end in spans)
        for spans in plain.find_shared_spans(texts.values(), 51)
    ]
    expected = [
        (*row, n_shared_words)
        for row, n_shared_words in zip(expected, shared_counts, strict=True)
    ]
    assert_same_rows(jobs.repeated_passages(spark, data_dir), expected)


def test_page_main_text(spark, data_dir, tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub(
                "<br?>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
            ),
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    articles = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in tables["pages"]
    ]
    assert_same_rows(
        jobs.page_main_text(spark, data_dir),
        [(*page, len(page[2])) for page in articles],
    )


def test_page_archive(spark, data_dir, tables):
    expected, first_id_by_digest = [], {}
    for page_id, payload in sorted(
        (page["page_id"], page["html"].encode()) for page in tables["pages"]
    ):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if digest in first_id_by_digest else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, first_id_by_digest.get(digest))
        )
        first_id_by_digest.setdefault(digest, page_id)
    assert_same_rows(jobs.page_archive(spark, data_dir), expected)


def test_benchmark_contamination(spark, data_dir, tables, texts):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(item["text"]) for item in tables["benchmark"]]
    expected = [
        any(item in text for item in items)
        for text in map(normalize_text, texts.values())
    ]
    assert [
        row.contaminated
        for row in collect_sorted_by_id(jobs.benchmark_contamination(spark, data_dir))
    ] == expected
    assert any(expected)


def test_document_languages(spark, data_dir, tables):
    languages = {row["doc_id"]: row["lang"] for row in tables["documents"]}
    rows = jobs.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_source_mix(spark, data_dir, texts):
    rows = collect_sorted_by_id(jobs.source_mix(spark, data_dir))
    sampled_sizes = Counter()
    assert [row.size for row in rows] == [
        len(plain.words_of(text)) for text in texts.values()
    ]
    for row in rows:
        sampled_sizes[row.source, row.target] += row.taken
        assert row.taken <= 3 * row.size and row.target <= 3 * row.source_size
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row.size for row in rows)
    )
    for (source, target), num_words in sampled_sizes.items():
        assert (
            abs(num_words - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_document_quality(spark, data_dir, tables, texts):
    rows = {row.doc_id: row for row in jobs.document_quality(spark, data_dir).collect()}
    assert {n: row[1:6] for n, row in rows.items()} == {
        n: plain.base_statistics(text) for n, text in texts.items()
    }
    labelled_rows = [
        (rows[label["doc_id"]], label["quality"]) for label in tables["labels"]
    ]
    is_correct = [
        row.kept == bool(quality)
        for row, quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_near_duplicates(spark, data_dir, texts):
    hashes = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    cluster_ids = plain.smallest_reachable(hashes, plain.find_hamming_pairs(hashes, 3))
    assert_same_rows(
        jobs.near_duplicates(spark, data_dir),
        [(n, f"{hashes[n]:016x}", cluster_ids[n]) for n in hashes],
    )


def test_url_verdicts(spark, data_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, data_dir), data_dir, expected_sql(jobs.url_verdicts)
    )
