"""Compare each job that has an exact expected result against its reference SQL."""

from __future__ import annotations

import re

import pytest

from tablewarden.job_index import discover_jobs, expected_sql
from tests.helpers import assert_matches_sql, get_query_plan, plans_of_writes
from tests.rough_data import write_empty_copy, write_dirty_copy

JOBS = discover_jobs()
EXACT_JOBS = [name for name, job in JOBS.items() if expected_sql(job)]

# Matches operators that scale poorly: Cartesian and nested loop joins, unpartitioned windows, and Python UDFs.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|windowspecdefinition\([^,]* (ASC|DESC) |EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def rough_data(test_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(test_data / "sf0.001", data_dir)
    return data_dir


@pytest.fixture(scope="module")
def empty_data(test_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(test_data / "sf0.001", data_dir)
    return data_dir


def assert_job_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        JOBS[name](spark, str(data_dir)), data_dir, expected_sql(JOBS[name])
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_standard_data(spark, test_data, name):
    assert_job_matches_sql(spark, name, test_data / "sf0.01")


@pytest.mark.slow
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_dirty_data_without_broadcasts(
    spark, rough_data, nothing_is_small, name
):
    with plans_of_writes() as plans:
        result_df = JOBS[name](spark, str(rough_data))
    assert_matches_sql(result_df, rough_data, expected_sql(JOBS[name]))
    assert not UNSCALABLE_PLAN_PATTERN.search(
        "".join([*plans, get_query_plan(result_df)])
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_data, name):
    if name in EXACT_JOBS:
        assert_job_matches_sql(spark, name, empty_data)
    else:
        JOBS[name](spark, str(empty_data)).collect()
