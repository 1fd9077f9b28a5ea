from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewarden import Warehouse
from tablewarden.access.grants import grants_table
from tablewarden.audit import bronze, estimates, jobs, reports, silver, upkeep
from tablewarden.functions.times import DAY_MS, HOUR_MS, day_start_ms
from tablewarden.job_index import expected_sql
from tablewarden.operators.compaction import file_counts
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    backdate,
    add_input_file,
    make_event,
    make_df,
    get_query_plan,
    run_sql,
    stopped,
)


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (jobs.audit_workspaces, "workspace_id", False),
        (jobs.audit_services, "service_name", True),
        (jobs.catalog_action_types, "action_name", False),
        (jobs.catalog_action_counts, "action_count", True),
        (jobs.most_active_users, "num_actions", True),
        (jobs.table_access_requests, "date_time", True),
        (jobs.table_access_daily, "event_date", True),
    ],
)
def test_results_are_sorted_with_nulls_lowest(
    spark, test_data, job, column, descending
):
    values = job(spark, str(test_data / "sf0.01")).toArrow()[column].to_pylist()
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=descending
    )


def test_files_are_ingested_exactly_once_across_interruptions_reruns_and_compaction(
    spark, warehouse, test_data, tmp_path
):
    def run_pipeline():
        return jobs.audit_end_to_end(spark, str(tmp_path), warehouse.root)

    lines = pq.read_table(test_data / "sf0.001" / "landing_lines.parquet").sort_by(
        "delivered_at"
    )
    add_input_file(tmp_path, "landing_lines", lines[:100])
    run_pipeline()
    add_input_file(tmp_path, "landing_lines", lines[100:200])
    with stopped("services"):
        run_pipeline()
    silver.compact_audit_tables(warehouse, slack=1)
    assert {
        row.files for row in file_counts(bronze.bronze_table(warehouse).table).collect()
    } == {1}
    backdate(add_input_file(tmp_path, "landing_lines", lines[200:]))
    run_pipeline()
    assert_matches_sql(run_pipeline(), tmp_path, expected_sql(jobs.audit_end_to_end))

    silver_tables = (
        silver.service_tables(warehouse)
        .read()
        .select("silver_table")
        .distinct()
        .collect()
    )
    table_names = [f"audit_log.{name}" for (name,) in [*silver_tables, ("bronze",)]]
    expected_grants = [
        ("TABLE", name, "account users", "ALL PRIVILEGES") for name in table_names
    ]
    assert_same_rows(grants_table(warehouse).read(), expected_grants)
    assert_same_rows(upkeep.compaction_list(warehouse).read(), zip(table_names))
    assert (
        bronze.bronze_table(warehouse).table.compacts()
        and silver.service_tables(warehouse).compacts()
    )


def test_read_service_returns_one_service_with_partition_pruning(
    spark, warehouse, tmp_path
):
    service_names = ["Jobs", "jobs", "", None, "a/b É", "007"]
    events = [
        make_event(n, 0, service_name=name, request_params={"a": None, "b": ""})
        for n, name in enumerate(service_names)
    ]
    add_input_file(tmp_path, "audit_events", make_df(spark, "audit_events", events))
    for _ in range(2):
        jobs.audit_silver_split(spark, str(tmp_path), warehouse.root)
    for name, event_ids in {
        "jobs": [0, 1],
        "unknown": [2, 3],
        "a/b é": [4],
        "007": [5],
    }.items():
        service_df = silver.read_service(warehouse, name)
        assert {
            row.event_id: row.request_params for row in service_df.collect()
        } == dict.fromkeys(event_ids, {"b": ""})
        assert "PartitionFilters: [isnotnull(service_key" in get_query_plan(service_df)
    assert silver.service_tables(warehouse).read().count() == len(service_names)


def test_retention_empties_expired_partitions_without_rewriting_unaffected_ones(
    spark, warehouse
):
    events = [
        make_event(1, DAY_MS - 1, workspace_id=1),
        make_event(2, DAY_MS, workspace_id=2),
        make_event(3, 0, workspace_id=None),
        make_event(4, 0, workspace_id=None, response=None),
        make_event(5, 0, workspace_id=None, status=403),
    ]
    table = upkeep.events_table(warehouse).create_as(
        make_df(spark, "audit_events", events)
    )
    unaffected_files = table.read({"2"}).inputFiles()
    with stopped(table.name):
        upkeep.delete_expired(table, dt.date(1970, 1, 2))
    assert table.read().count() == 5
    for _ in range(2):
        upkeep.delete_expired(table, dt.date(1970, 1, 2))
    assert_same_rows(
        table.read(), make_df(spark, "audit_events", [events[1], *events[3:]])
    )
    assert table.read({"2"}).inputFiles() == unaffected_files


def test_retention_rewrites_only_old_periods_and_purges_files_from_current_run(
    spark, warehouse
):
    def read_ids_on_disk() -> list[int]:
        files = Path(table.location).rglob("*.parquet")
        return sorted(
            event_id
            for path in files
            for event_id in pq.ParquetFile(path).read()["event_id"].to_pylist()
        )

    events = make_df(
        spark, "audit_events", [make_event(day, day * DAY_MS) for day in (0, 8, 9, 20)]
    )
    table = upkeep.events_table(warehouse, period_days=7).create_as(events)
    latest_period_files = {
        path for path in table.read().inputFiles() if "_period=2" in path
    }
    upkeep.delete_expired(table, dt.date(1970, 1, 10))
    assert upkeep.purge_deleted(table) == []
    assert read_ids_on_disk() == [9, 20]
    assert latest_period_files and latest_period_files < set(table.read().inputFiles())
    assert table.read().columns == events.columns

    reopened_table = upkeep.events_table(Warehouse(spark, warehouse.root))
    upkeep.delete_expired(reopened_table, dt.date(1970, 1, 15))
    assert [
        Path(directory).name for directory in upkeep.purge_deleted(reopened_table)
    ] == ["_period=1"]
    assert (read_ids_on_disk(), reopened_table.read().count()) == ([9, 20], 1)


def test_compaction_reports_stats_per_workspace(spark, warehouse):
    table = upkeep.events_table(warehouse)
    for _ in range(2):
        table.append(
            make_df(
                spark,
                "audit_events",
                [
                    make_event(1, 0),
                    make_event(2, 0, workspace_id=None, request_params=None),
                ],
            )
        )
    assert_same_rows(
        upkeep.compact_with_report(table), [(1, 2, 1, 4, 2, 1), (None, 2, 1, 0, 2, 1)]
    )


def test_pseudonymization_is_consistent_across_columns_and_preserves_nulls(spark):
    params = {"target_user": "a@x", "statement_text": "select 1", "other": "a@x"}
    events = [
        make_event(1, 0, request_params=params),
        make_event(2, 0, user_identity=None, request_params=None),
    ]
    pseudonymized = upkeep.pseudonymize_events(make_df(spark, "audit_events", events))
    first, second = pseudonymized.orderBy("event_id").collect()
    assert (
        "source_ip" not in pseudonymized.columns
        and len(first.user_identity.email) == 40
    )
    assert first.request_params == {
        "target_user": first.user_identity.email,
        "other": "a@x",
    }
    assert (second.user_identity, second.request_params) == (None, None)


def test_repeated_dst_hour_is_aggregated_into_one_group(spark):
    day = dt.date(2024, 10, 27)
    events = make_df(
        spark,
        "audit_events",
        [make_event(hour, day_start_ms(day) + hour * HOUR_MS) for hour in range(3)],
    )
    assert_same_rows(
        reports.count_activity_by_local_hour(events, "Europe/Paris").drop(
            "service_name"
        ),
        [(day, 2, 2, 1), (day, 3, 1, 1)],
    )


def assert_estimates(result, exact_rows, num_key_columns: int):
    exact = {row[:num_key_columns]: row[num_key_columns:] for row in exact_rows}
    estimated = {
        row[:num_key_columns]: row[num_key_columns:] for row in result.collect()
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.03)


def test_daily_estimates_are_within_tolerance(spark, test_data):
    data_dir = test_data / "sf0.1"
    exact_sql = """
        SELECT workspace_id, make_timestamp_ms(event_ms)::DATE, count(*),
               count(DISTINCT user_identity.email), count(DISTINCT request_params['table_full_name'])
        FROM audit_events GROUP BY ALL"""
    assert_estimates(
        jobs.approx_daily_users(spark, str(data_dir)),
        run_sql(data_dir, exact_sql).fetchall(),
        3,
    )


def test_rolling_estimates_are_within_tolerance(spark, test_data):
    data_dir = test_data / "sf0.1"
    exact_sql = """
        WITH visits AS (
            SELECT DISTINCT service_name, make_timestamp_ms(event_ms)::DATE AS day, user_identity.email AS email
            FROM audit_events
        )
        SELECT d.service_name, d.day, count(DISTINCT email) FILTER (d.day - v.day < 7), count(DISTINCT email)
        FROM (SELECT DISTINCT service_name, day FROM visits) d
        JOIN visits v ON v.service_name IS NOT DISTINCT FROM d.service_name AND d.day - v.day BETWEEN 0 AND 27
        GROUP BY ALL"""
    assert_estimates(
        jobs.approx_rolling_users(spark, str(data_dir)),
        run_sql(data_dir, exact_sql).fetchall(),
        2,
    )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    events = make_df(
        spark,
        "audit_events",
        [
            make_event(1, 0, email="", table=None),
            make_event(2, 0, email=None, table=None),
        ],
    )
    assert_same_rows(
        estimates.estimate_daily_reach(events).select(
            "row_count", "users", "tables_named"
        ),
        [(2, 1, 0)],
    )


def test_rolling_windows_end_on_event_date_and_skip_days_without_events(spark):
    visits = [(0, "a"), (0, "a"), (6, "b"), (7, None), (27, "b"), (28, "B")]
    events = [
        make_event(n, day * DAY_MS, email, service_name=None)
        for n, (day, email) in enumerate(visits)
    ]
    rolling = estimates.estimate_rolling_users(
        estimates.daily_user_sketches(make_df(spark, "audit_events", events))
    )
    assert_same_rows(
        rolling.selectExpr("unix_date(event_date)", "users_7d", "users_28d"),
        [(0, 1, 1), (6, 2, 2), (7, 1, 2), (27, 1, 2), (28, 2, 2)],
    )


def test_lag_is_rounded_down_and_may_be_negative(spark):
    lags = [-0.001, -0.001, -0.001, HOUR_MS + 0.999, HOUR_MS + 1]
    events = [
        make_event(n, 0, service_name=None, received_at=at(lag))
        for n, lag in enumerate(lags)
    ]
    max_lag = HOUR_MS + 1
    assert_same_rows(
        estimates.summarize_delivery_lag(make_df(spark, "audit_events", events)),
        [(None, 5, 1, max_lag, -1, max_lag, max_lag)],
    )


def test_delivery_lag_has_exact_counts_and_percentiles_within_tolerance(
    spark, test_data
):
    data_dir = test_data / "sf0.1"
    exact_sql = """
        SELECT service_name, list_sort(list(epoch_us(received_at) // 1000 - event_ms))
        FROM audit_events GROUP BY ALL"""
    lags_by_service = dict(run_sql(data_dir, exact_sql).fetchall())
    rows = jobs.approx_delivery_lag(spark, str(data_dir)).collect()
    assert len(rows) == len(lags_by_service)
    for row in rows:
        lags = lags_by_service[row.service_name]
        late_count = sum(lag > HOUR_MS for lag in lags)
        assert (row.row_count, row.late_rows, row.max_lag_ms) == (
            len(lags),
            late_count,
            lags[-1],
        )
        for quantile, lag in {
            0.5: row.p50_ms,
            0.95: row.p95_ms,
            0.99: row.p99_ms,
        }.items():
            assert lag in lags
            assert (
                bisect_left(lags, lag) / len(lags) - 0.001
                <= quantile
                <= bisect_right(lags, lag) / len(lags) + 0.001
            )
