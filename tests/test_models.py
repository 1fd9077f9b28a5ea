from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewarden.functions.times import DAY_MS, day_start_ms
from tablewarden.models import denial_risk, forecast, jobs, outliers, roles
from tablewarden.operators import spreading
from tablewarden.session import get_shuffle_partitions
from tablewarden.sources.inputs import Inputs
from tests.helpers import (
    assert_same_rows,
    add_input_file,
    make_event,
    make_df,
    plans_of_writes,
    run_sql,
)

EVENTS_SQL = """(
    SELECT DISTINCT event_id, make_timestamp_ms(event_ms)::DATE AS day, user_identity.email AS email, source_ip,
        lower(service_name) AS service, action_name, response.status_code AS status,
        request_params['table_full_name'] AS table_name
    FROM audit_events
)"""


def test_similar_users_match_brute_force_pairs(spark, test_data):
    data_dir = test_data / "sf0.1"
    accessed_tables_sql = f"""
        SELECT email, list(DISTINCT table_name) FROM {EVENTS_SQL}
        WHERE action_name = 'generateTemporaryTableCredential' AND status = 200 AND email NOTNULL AND table_name NOTNULL
        GROUP BY email"""
    user_tables = {
        email: set(tables)
        for email, tables in run_sql(data_dir, accessed_tables_sql).fetchall()
        if len(tables) >= 5
    }
    pairs = (
        (
            a,
            b,
            len(user_tables[a] & user_tables[b]),
            len(user_tables[a] | user_tables[b]),
        )
        for a, b in combinations(sorted(user_tables), 2)
    )
    expected = [
        (a, b, shared_count, shared_count / union_count)
        for a, b, shared_count, union_count in pairs
        if 5 * shared_count >= 3 * union_count
    ]
    assert expected
    assert_same_rows(jobs.similar_access_users(spark, str(data_dir)), expected)


def test_similar_users_count_distinct_successfully_accessed_tables(spark):
    user_tables = {
        "a": "12345",
        "A": "1234512345",
        "b": "1234",
        "c": "123467",
        None: "12345",
    }
    events = [
        make_event(0, 0, email, table=table)
        for email, tables in user_tables.items()
        for table in tables
    ]
    events += [
        make_event(0, 0, "b", status=403, table="5"),
        make_event(0, 0, "b", table=None),
    ]
    events = [row | {"event_id": event_id} for event_id, row in enumerate(events)]
    assert_same_rows(
        roles.find_similar_users(make_df(spark, "audit_events", events * 2)),
        [("A", "a", 5, 1.0)],
    )


def test_role_clusters_explain_most_profile_variance(spark, test_data):
    data_dir = test_data / "sf0.01"
    counts = f"SELECT email, service, count(*) FROM {EVENTS_SQL} WHERE email NOTNULL AND service NOTNULL GROUP BY ALL"
    counts = (
        pd.DataFrame(run_sql(data_dir, counts).fetchall())
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    assignments = (
        jobs.user_role_clusters(spark, str(data_dir)).toPandas().set_index("email")
    )
    assert assignments.events.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.role_id) == {0, 1, 2, 3}

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[assignments.index]
    centroids = profiles.groupby(assignments.role_id).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.role_id]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.25 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_identical_profiles_share_role_with_fewer_profiles_than_clusters(spark):
    service_by_user = {"a": "jobs", "b": "JOBS", "c": "vault", None: "jobs", "d": None}
    events = [
        make_event(100 * index + n, 0, email, service_name=service)
        for index, (email, service) in enumerate(service_by_user.items())
        for n in range(20)
    ]
    events += [make_event(999, 0, "copies only")] * 30
    role_by_user = {
        row.email: row.role_id
        for row in roles.cluster_user_roles(
            make_df(spark, "audit_events", events)
        ).collect()
    }
    assert role_by_user.keys() == {"a", "b", "c"}
    assert role_by_user["a"] == role_by_user["b"] != role_by_user["c"]


def test_clustering_finds_four_roles_across_hundreds_of_services(spark):
    services_by_user = {
        f"user {n}": [f"own {n % 4}"] * 20 + [f"rare {n}", f"rare {n + 1}"]
        for n in range(200)
    }
    pairs = [
        (email, service)
        for email, services in services_by_user.items()
        for service in services
    ]
    events = [
        make_event(event_id, 0, email, service_name=service)
        for event_id, (email, service) in enumerate(pairs)
    ]
    assignments = roles.cluster_user_roles(
        make_df(spark, "audit_events", events)
    ).collect()
    assert (
        len({(services_by_user[row.email][0], row.role_id) for row in assignments})
        == len({row.role_id for row in assignments})
        == 4
    )


def test_user_day_scores_match_squared_mahalanobis_distance(spark, test_data):
    data_dir = test_data / "sf0.01"
    user_days_sql = f"""
        SELECT email, day, count(*), count(*) FILTER (status = 403),
            count(DISTINCT table_name), count(DISTINCT source_ip)
        FROM {EVENTS_SQL} WHERE email NOTNULL GROUP BY ALL"""
    rows = jobs.unusual_user_days(spark, str(data_dir)).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(data_dir, user_days_sql).fetchall()
    )

    features = np.log1p([row[2:-1] for row in rows])
    deviations = features - features.mean(axis=0)
    precision = np.linalg.inv(np.cov(features.T, bias=True) + 0.01 * np.eye(4))
    assert [row.score for row in rows] == pytest.approx(
        (deviations @ precision * deviations).sum(axis=1), rel=1e-9
    )


def test_user_day_aggregation_avoids_expand(spark):
    events = [
        *[make_event(1, 0, status=403, source_ip="here")] * 3,
        make_event(2, 0, source_ip="here"),
        make_event(3, 0, table="T", source_ip=""),
        make_event(4, 0, table=None, response=None, source_ip="there"),
        make_event(5, DAY_MS, request_params=None),
        make_event(6, 0, email=None),
    ]
    with plans_of_writes() as plans:
        user_days_df = outliers.score_user_days(make_df(spark, "audit_events", events))
    expected = [
        ("a@x", dt.date(1970, 1, 1), 4, 1, 2, 3),
        ("a@x", dt.date(1970, 1, 2), 1, 0, 0, 0),
    ]
    assert_same_rows(user_days_df.drop("score"), expected)
    assert plans and not any("Expand" in plan for plan in plans)


def test_shuffle_partitions_scale_with_input_size_when_known(
    spark, tmp_path, monkeypatch
):
    path = add_input_file(
        tmp_path,
        "audit_events",
        make_df(spark, "audit_events", [make_event(n, 0) for n in range(9)]),
    )
    monkeypatch.setattr(spreading, "_AGGREGATED_BYTES", path.stat().st_size // 30)
    parquet_df = Inputs(spark, str(tmp_path)).read("audit_events")
    default_partitions = get_shuffle_partitions(spark)
    for events_df, expected_partitions in [
        (parquet_df, 30),
        (spark.createDataFrame(parquet_df.rdd, parquet_df.schema), default_partitions),
    ]:
        with plans_of_writes() as plans:
            assert outliers.score_user_days(events_df).first().events == 9
        assert f", {expected_partitions}), ENSURE_REQUIREMENTS" in plans[0]
        assert get_shuffle_partitions(spark) == default_partitions


def test_single_user_day_has_zero_outlier_score(spark):
    events_df = make_df(
        spark,
        "audit_events",
        [make_event(1, 0, response=None), make_event(2, 0, email=None)],
    )
    assert [row.score for row in outliers.score_user_days(events_df).collect()] == [0]


def test_denial_risk_is_accurate_on_holdout_without_label_leakage(spark, test_data):
    data_dir = test_data / "sf0.01"
    scored = jobs.denial_risk_model(spark, str(data_dir)).toPandas()
    requests = f"""
        SELECT event_id, status = 403, day >= DATE '2025-03-31' FROM {EVENTS_SQL}
        WHERE action_name = 'generateTemporaryTableCredential' AND status IN (200, 403)
          AND email NOTNULL AND table_name NOTNULL"""
    requests = pd.DataFrame(
        run_sql(data_dir, requests).fetchall(),
        columns=["event_id", "was_denied", "is_later"],
    )
    outcome_columns = ["event_id", "was_denied"]
    assert_same_rows(
        scored[outcome_columns].to_numpy().tolist(),
        requests[requests.is_later][outcome_columns].to_numpy().tolist(),
    )

    denied_scores = scored.risk[scored.was_denied].to_numpy()
    allowed_scores = scored.risk[~scored.was_denied].to_numpy()
    assert scored.risk.between(0, 1).all()
    assert (denied_scores[:, None] > allowed_scores).mean() >= 0.85
    training_denial_rate = requests.was_denied[~requests.is_later].mean()
    assert ((scored.risk - scored.was_denied) ** 2).mean() < 0.8 * (
        (training_denial_rate - scored.was_denied) ** 2
    ).mean()

    status = F.col("response.status_code")
    is_holdout = F.col("event_ms") >= day_start_ms(jobs.DEFAULT_SCORING_START)
    flipped_status = F.when(is_holdout & status.isin(200, 403), 603 - status).otherwise(
        status
    )
    events_df = Inputs(spark, str(data_dir)).read("audit_events")
    events_df = events_df.withColumn(
        "response", F.col("response").withField("status_code", flipped_status)
    )
    rescored_df = denial_risk.predict_denial_risk(
        events_df, jobs.DEFAULT_SCORING_START
    ).select("event_id", "risk")
    assert dict(rescored_df.collect()) == dict(
        zip(scored.event_id, scored.risk, strict=True)
    )


@pytest.mark.parametrize("training", [[], [200, 200], [403], [200, 403]], ids=str)
def test_denial_risk_handles_minimal_training_data(spark, training):
    events = [make_event(n, n, status=status) for n, status in enumerate(training)]
    events += [
        make_event(9, DAY_MS, "new@x", 403, operation=None, workspace_id=None)
    ] * 2 + [make_event(10, DAY_MS, status=500)]
    [row] = denial_risk.predict_denial_risk(
        make_df(spark, "audit_events", events), dt.date(1970, 1, 2)
    ).collect()
    assert (row.event_id, row.was_denied) == (9, True) and 0 < row.risk < 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, test_data, scale):
    data_dir = test_data / scale
    counts_sql = f"SELECT service, day, count(*) FROM {EVENTS_SQL} WHERE service NOTNULL GROUP BY ALL"
    daily_counts = pd.DataFrame(
        run_sql(data_dir, counts_sql).fetchall(), columns=["service", "day", "events"]
    )
    baseline = (
        daily_counts[daily_counts.day < jobs.DEFAULT_FORECAST_START]
        .groupby("service")
        .events.sum()
        / 49
    )
    actual = daily_counts.set_index(["service", "day"]).events

    rows = jobs.audit_volume_forecast(spark, str(data_dir)).collect()
    assert len(rows) == 7 * len(baseline)
    assert all(
        row.actual_events == actual.get((row.service, row.event_date), 0)
        for row in rows
    )
    error = sum(abs(row.forecast_events - row.actual_events) for row in rows)
    assert error <= 0.75 * sum(
        abs(baseline[row.service] - row.actual_events) for row in rows
    )


def test_forecast_ignores_future_events_and_isolated_spikes(spark):
    start_day = 1_000
    daily_counts = {
        start_day - 28: 2,
        start_day - 21: 2,
        start_day - 14: 50,
        start_day - 7: 2,
        start_day: 9,
    }
    events = [
        make_event(day * 100 + n, day * DAY_MS)
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    events += [
        make_event(1, 0, service_name="retired"),
        make_event(2, start_day * DAY_MS, service_name="new"),
        *events[:3],
    ]
    start_date = dt.date(1970, 1, 1) + dt.timedelta(days=start_day)
    forecast_df = forecast.forecast_weekly_volume(
        make_df(spark, "audit_events", events), start_date
    )
    assert forecast_df.count() == 14
    assert_same_rows(
        forecast_df.where("actual_events + forecast_events != 0"),
        [("datacatalog", start_date, 9, 2.0)],
    )


def test_forecast_uses_full_history_and_falls_back_to_daily_mean_for_new_services(
    spark,
):
    start_day = 1_000
    active_days = {
        "old": range(start_day - 126, start_day - 63),
        "young": range(start_day - 3, start_day),
    }
    pairs = [
        (service, day)
        for service in active_days
        for day in active_days[service]
        for _ in range(4)
    ]
    events = [
        make_event(event_id, day * DAY_MS, service_name=service)
        for event_id, (service, day) in enumerate(pairs)
    ]
    forecast_df = forecast.forecast_weekly_volume(
        make_df(spark, "audit_events", events),
        dt.date(1970, 1, 1) + dt.timedelta(start_day),
    )
    assert_same_rows(
        forecast_df.select("service", "forecast_events"),
        7 * [("old", 2.0), ("young", 4.0)],
    )
