from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewarden.access import permissions
from tablewarden.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tablewarden.job_index import expected_sql
from tablewarden.operators import mutations
from tablewarden.scratch import get_checkpoint_dir
from tablewarden.sources.inputs import Inputs
from tablewarden.streaming import access, jobs, monitors
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    add_input_file,
    make_event,
    make_df,
    make_grant,
    plans_of_writes,
)

# Each entry is (job, streaming source tables, target table whose write is interrupted).
STREAMING_JOBS = [
    (jobs.stream_silver_dedup, ["audit_events"], "datacatalog"),
    (jobs.stream_table_access_totals, ["audit_events"], "table_request_totals"),
    (jobs.stream_denial_bursts, ["audit_events"], "denial_alerts"),
    (jobs.stream_user_sessions, ["audit_events"], "user_sessions"),
    (jobs.stream_grant_then_access, ["audit_events", "grant_log"], "grants_used"),
    (jobs.stream_permission_upsert, ["permission_feed"], "current_permissions"),
    (
        jobs.stream_masked_customers,
        ["customers"],
        access.get_reader_table_name("lead.analyst@corp.example"),
    ),
]


def test_backlog_is_split_into_micro_batches_and_intermediate_results_are_deleted(
    spark, warehouse, tmp_path
):
    for index in range(3):
        add_input_file(
            tmp_path,
            "audit_events",
            make_df(spark, "audit_events", [make_event(index, index, status=403)]),
        )
    initial_checkpoints = set(Path(get_checkpoint_dir(spark)).glob("step_*"))
    totals_df = monitors.maintain_request_totals(
        warehouse, Inputs(spark, str(tmp_path), 1).stream("audit_events")
    )
    assert_same_rows(totals_df.drop("event_date"), [("t", 3, 3, 2)])
    assert warehouse.table("table_request_totals").version() == 1 + 3
    assert set(Path(get_checkpoint_dir(spark)).glob("step_*")) == initial_checkpoints


def test_late_event_merges_sessions_across_week_boundary(spark, warehouse, tmp_path):
    def run_batch(*events):
        add_input_file(tmp_path, "audit_events", make_df(spark, "audit_events", events))
        return jobs.stream_user_sessions(spark, str(tmp_path), warehouse.root).drop(
            "email"
        )

    monday_ms, gap_ms = 4 * DAY_MS, 30 * MINUTE_MS
    start_ms = monday_ms - gap_ms
    end_ms = monday_ms + gap_ms
    next_session_ms = monday_ms + 2 * gap_ms + 1
    assert (
        run_batch(
            make_event(1, start_ms),
            make_event(2, end_ms, status=403),
            make_event(3, next_session_ms),
            make_event(4, 0, email=None),
        ).count()
        == 3
    )
    assert_same_rows(
        run_batch(make_event(5, monday_ms), make_event(1, start_ms)),
        [(start_ms, end_ms, 3, 1), (next_session_ms, next_session_ms, 1, 0)],
    )


def test_grant_access_join_includes_both_bounds_of_one_hour_window(
    spark, warehouse, tmp_path
):
    issued_ms = DAY_MS + 7
    events = [
        make_event(n, issued_ms + delay_ms)
        for n, delay_ms in enumerate([-1, 0, HOUR_MS, HOUR_MS + 1])
    ]
    grant_log = [
        make_grant(1, "t", "a@x", None, issued_at=at(issued_ms), issued_by="a@x"),
        make_grant(2, "t", "a@x", "SELECT", issued_at=at(issued_ms + 0.5)),
    ]
    add_input_file(tmp_path, "audit_events", make_df(spark, "audit_events", events * 2))
    add_input_file(tmp_path, "grant_log", make_df(spark, "grant_log", grant_log))
    matches_df = jobs.stream_grant_then_access(spark, str(tmp_path)).drop(
        "email", "table_name"
    )
    assert_same_rows(
        matches_df, [(1, 1, 0, True), (1, 2, HOUR_MS, True), (2, 2, HOUR_MS - 1, False)]
    )


def test_denial_bursts_count_late_events_and_ignore_duplicates(
    spark, warehouse, tmp_path
):
    def run_batch(*event_ids: int, event_ms: int):
        denials = [
            make_event(n, event_ms, status=403, table=f"t{n % 2}") for n in event_ids
        ]
        add_input_file(
            tmp_path, "audit_events", make_df(spark, "audit_events", denials)
        )
        return jobs.stream_denial_bursts(spark, str(tmp_path), warehouse.root).drop(
            "email"
        )

    monday_ms = 4 * DAY_MS
    add_input_file(
        tmp_path,
        "audit_events",
        make_df(spark, "audit_events", [make_event(9, 60 * DAY_MS, status=403)]),
    )
    assert run_batch(1, 2, 3, 4, event_ms=monday_ms).isEmpty()
    assert run_batch(4, event_ms=monday_ms).isEmpty()
    assert_same_rows(
        run_batch(5, event_ms=monday_ms),
        [(at(monday_ms), 5, 2), (at(monday_ms - 5 * MINUTE_MS), 5, 2)],
    )


def test_denial_batch_reads_only_affected_hours_and_writes_only_changed_alerts(
    spark, warehouse, tmp_path
):
    def run_batch(*denials: tuple[int, int]):
        events = [
            make_event(event_id, hour * HOUR_MS + 30 * MINUTE_MS, status=403)
            for event_id, hour in denials
        ]
        add_input_file(tmp_path, "audit_events", make_df(spark, "audit_events", events))
        return jobs.stream_denial_bursts(spark, str(tmp_path), warehouse.root)

    assert run_batch(*((n, n % 10) for n in range(50))).count() == 20
    with plans_of_writes() as plans:
        result_df = run_batch((50, 3))
    assert_same_rows(result_df.groupBy("denials").count(), [(5, 18), (6, 2)])
    alerts_table = warehouse.table("denial_alerts")
    assert alerts_table.read(after_version=alerts_table.version() - 1).count() == 2
    assert "EqualTo(hour,3)" in "".join(plans)


def test_permission_changes_with_null_email_are_quarantined(spark, warehouse, tmp_path):
    feed = [
        (1, at(5), "a", "FR", 0),
        (2, at(5), "a", None, None),
        (3, at(4), "a", "DE", 1),
        (4, at(9), None, "UK", 1),
    ]
    add_input_file(tmp_path, "permission_feed", make_df(spark, "permission_feed", feed))
    assert_same_rows(
        jobs.stream_permission_upsert(spark, str(tmp_path), warehouse.root),
        [("a", None, None, at(5), 2)],
    )
    assert_same_rows(
        access.get_rejected_changes_table(warehouse).read(), [(None, "UK", 1, at(9), 4)]
    )


def test_permission_change_applies_from_next_batch(spark, warehouse, tmp_path):
    rules_table = permissions.permissions_table(warehouse).create_as(
        make_df(spark, "analyst_permissions", [("me", "FR", 0)])
    )

    def run_batch(first_id: int):
        new_customers = [
            {"id": first_id, "country": "FR"},
            {"id": first_id + 1, "country": "DE"},
        ]
        add_input_file(
            tmp_path, "customers", make_df(spark, "customers", new_customers)
        )
        return access.append_masked_customers(
            warehouse,
            Inputs(spark, str(tmp_path)).stream("customers"),
            rules_table,
            "me",
        )

    run_batch(0)
    permissions.update_permission(rules_table, "me", "DE", 1)
    masked_df = run_batch(10)
    assert_same_rows(masked_df.select("id"), [(0,), (11,)])
    parquet_files = Path(
        warehouse.table(access.get_reader_table_name("me")).location
    ).rglob("*.parquet")
    assert {tuple(pq.read_schema(path).names) for path in parquet_files} == {
        tuple(masked_df.columns)
    }


@pytest.mark.parametrize(
    ("job", "streamed", "stored"),
    [STREAMING_JOBS[1], STREAMING_JOBS[3], STREAMING_JOBS[5]],
)
def test_small_batches_write_incrementally_until_layers_are_compacted(
    spark, warehouse, test_data, tmp_path, monkeypatch, job, streamed, stored
):
    monkeypatch.setattr(mutations, "MAX_LAYERS", 2)
    source_rows = pq.read_table(test_data / "sf0.01" / f"{streamed[0]}.parquet")
    table = warehouse.table(stored)
    written_counts = []
    for batch in (source_rows[60:], source_rows[:30], source_rows[30:60]):
        add_input_file(tmp_path, streamed[0], batch)
        result_df = job(spark, str(tmp_path), warehouse.root)
        written_counts.append(table.read(after_version=table.version() - 1).count())
        assert_matches_sql(result_df, tmp_path, expected_sql(job))
    assert written_counts[0] > 100 and 0 < written_counts[1] <= 30 < written_counts[2]
    assert max(table.layers().values()) <= 2
