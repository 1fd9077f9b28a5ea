"""Test that jobs return the same results from JSON landing folders as from the landing_lines table."""

from __future__ import annotations

import shutil

import pytest

from tablewarden.job_index import discover_jobs
from tests.helpers import assert_same_rows, run_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def tables(test_data):
    return test_data / "sf0.001"


@pytest.fixture(scope="module")
def folders(tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("folders")
    files_sql = "SELECT feed, file_path, list(line_text ORDER BY line_no) FROM landing_lines GROUP BY ALL"
    for feed, file_path, lines in run_sql(tables, files_sql).fetchall():
        path = data_dir / "landing" / feed / file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    for table in ("customers", "permission_feed"):
        shutil.copy(tables / f"{table}.parquet", data_dir)
    return data_dir


@pytest.mark.parametrize(
    "name",
    ["audit_file_listing", "audit_file_reconciliation", "customers_append_new_ids"],
)
def test_folder_and_table_sources_produce_same_results(spark, tables, folders, name):
    results = [JOBS[name](spark, str(data_dir)) for data_dir in (folders, tables)]
    assert_same_rows(*(df.drop("file_path", "modified_at", "id") for df in results))
