"""Test query plan properties that cannot be verified from results on small datasets."""

from __future__ import annotations

import re

import pytest

from tablewarden.audit import silver, upkeep
from tablewarden.audit.jobs import DEFAULT_RETENTION_START
from tablewarden.job_index import discover_jobs
from tablewarden.sources.inputs import Inputs
from tests.helpers import get_query_plan, plans_of_writes


@pytest.fixture
def plan(spark, test_data):
    return lambda job: get_query_plan(
        discover_jobs()[job](spark, str(test_data / "sf0.001"))
    )


def shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_scans_prune_unused_nested_fields(plan):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan("most_active_users"))
    assert read_schemas == [
        "struct<service_name:string,action_name:string,user_identity:struct<email:string>>"
    ]


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(action_name,generateTemporaryTableCredential)" in plan(
        "table_access_daily"
    )
    assert "EqualTo(securable,core.acl.customers)" in plan("show_grants")


@pytest.mark.parametrize(
    "job",
    ["customers_masked_view", "customers_group_view", "customers_masked_view_strict"],
)
def test_views_shuffle_only_current_reader_rules(plan, job):
    plan_text = plan(job)
    assert re.search(r"EqualTo\(\w+,lead.analyst@corp.example\)", plan_text)
    assert "BroadcastHashJoin" in plan_text and shuffles(plan_text) == 1


def test_top_tables_apply_partial_limit_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan("top_tables_per_workspace")


@pytest.mark.parametrize("job", ["approx_daily_users", "approx_delivery_lag"])
def test_approximate_aggregations_use_one_shuffle(plan, job):
    assert shuffles(plan(job)) == 1


def test_large_service_table_rebuild_and_retention_delete_avoid_shuffles(
    spark, warehouse, test_data, monkeypatch
):
    monkeypatch.setattr(silver, "SMALL_WRITE_BYTES", 1_000)
    events_df = Inputs(spark, str(test_data / "sf0.001")).read("audit_events")
    table = upkeep.events_table(warehouse).create_as(events_df)
    with plans_of_writes() as plans:
        silver.rebuild_service_tables(warehouse, events_df)
        upkeep.delete_expired(table, DEFAULT_RETENTION_START)
    assert list(map(shuffles, plans)) == [0, 0]
