"""Tests for the customer table. All customer records and malformed lines are synthetic."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import pytest

from tablewarden.customers import jobs, loading, masking, quality, synthetic
from tests.helpers import assert_same_rows, make_df, get_query_plan, run_sql


def test_generated_customers(spark, warehouse, test_data):
    data_dir = test_data / "sf0.01"
    jobs.customers_generate(spark, str(data_dir), warehouse.root, seed=1)
    generated_df = jobs.customers_generate(spark, str(data_dir), warehouse.root)
    rows = generated_df.collect()
    [(count,)] = run_sql(data_dir, "SELECT count(*) FROM customers").fetchall()

    assert len(generated_df.inputFiles()) == 3
    assert sorted(row.id for row in rows) == list(range(count))
    assert all(value not in (None, "") for row in rows for value in row)
    assert all(
        row.customer_email.isascii() and row.customer_email.count("@") == 1
        for row in rows
    )
    assert {
        f"{dt.datetime.strptime(row.creation_date, '%m-%d-%Y %H:%M:%S'):%Y-%m}"
        for row in rows
    } == {"2025-04"}
    for name in ("customer_firstname", "customer_lastname", "address"):
        assert len({row[name] for row in rows}) > 1_000

    expected_distributions = {
        "country": dict.fromkeys(["FR", "USA", "SPAIN"], 1 / 3),
        "gender": {0: 0.3, 1: 0.7},
        "age_group": dict.fromkeys(range(1, 10), 0.1) | {0: 0.05, 10: 0.05},
    }
    for column, expected in expected_distributions.items():
        frequencies = {
            value: n / count
            for value, n in Counter(row[column] for row in rows).items()
        }
        assert frequencies == pytest.approx(expected, abs=2 / math.sqrt(count))
    assert_same_rows(synthetic.generate_customers(spark, count, parts=11), rows)


def test_append_assigns_new_ids_and_is_idempotent(spark, warehouse):
    existing_rows = [{"id": 2**63 - 10, "country": "FR"}, {"id": None}]
    table = loading.customers_table(warehouse).create_as(
        make_df(spark, "customers", existing_rows)
    )
    batch = [
        ("a", 1, '{"id": "x", "gender": "?", "country": "DE"}'),
        ("a", 2, "cut {"),
        ("a", 3, '{"id": 1}'),
    ]
    for lines in (batch, batch, [*batch, ("b", 1, '{"id": 1}')]):
        loading.append_with_new_ids(
            table,
            make_df(spark, "file_path string, line_no bigint, line_text string", lines),
        )
    assert_same_rows(
        table.read().select("id"),
        [(None,)] + [(2**63 - 10 + offset,) for offset in range(4)],
    )
    assert_same_rows(
        table.read().select(
            "file_path", "line_no", "previous_max", "country", "gender"
        ),
        [
            (None, None, None, "FR", None),
            (None, None, None, None, None),
            ("a", 1, 2**63 - 10, "DE", None),
            ("a", 3, 2**63 - 10, None, None),
            ("b", 1, 2**63 - 8, None, None),
        ],
    )


def test_appends_all_landed_customers(spark, test_data):
    data_dir = test_data / "sf0.01"
    appended_df = jobs.customers_append_new_ids(spark, str(data_dir))
    expected_sql = """
        SELECT file_path, line_no, (SELECT max(id) FROM customers), doc ->> 'customer_email', doc ->> 'country'
        FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM landing_lines)
        WHERE feed = 'customers' AND json_type(doc) = 'OBJECT'"""
    assert_same_rows(appended_df.drop("id"), run_sql(data_dir, expected_sql).fetchall())
    id_offsets = sorted(row.id - row.previous_max for row in appended_df.collect())
    assert id_offsets == list(range(1, len(id_offsets) + 1))


def test_export_partitions_edge_case_countries_and_masks_pii(spark, warehouse):
    countries = [
        "FR",
        "fr",
        " FR",
        "",
        None,
        "007",
        "a/b=c",
        "MÉXICO",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    pii_fields = {"customer_email": "secret@x", "address": "secret"}
    customers = [
        {"id": index, "country": country, **pii_fields}
        for index, country in enumerate(countries)
    ]
    export_dir = warehouse.folder("export")
    masking.write_masked_export(
        make_df(spark, "customers", [{"id": -1, "country": "gone"}]), export_dir
    )
    masking.write_masked_export(make_df(spark, "customers", customers), export_dir)

    assert_same_rows(
        masking.read_masked_export(spark, export_dir).select("id", "country"),
        enumerate(countries),
    )
    for country in ("fr", "", "007", "__HIVE_DEFAULT_PARTITION__"):
        country_df = masking.read_masked_export(spark, export_dir, country)
        assert [row.country for row in country_df.collect()] == [country]
        assert "PartitionFilters: [isnotnull(country_key" in get_query_plan(country_df)
    exported_text = "".join(
        path.read_text(encoding="utf-8") for path in Path(export_dir).rglob("*.json")
    )
    assert "secret" not in exported_text and "address" not in exported_text


def test_quality_checks_flag_invalid_codes_and_duplicate_ids(spark):
    valid_row = {
        "id": 1,
        "creation_date": "02-29-2024 00:00:00",
        "country": "FR",
        "gender": 1.0,
        "age_group": 10.0,
    }
    rows = [
        valid_row,
        valid_row,
        valid_row | {"address": ""},
        valid_row | {"id": 2, "gender": -0.0, "age_group": 2.5},
        valid_row
        | {"id": 3, "gender": math.nan, "age_group": math.nan, "country": "DE"},
        {},
        {},
    ]
    permissions_df = make_df(
        spark, "analyst_permissions", [("a", "FR", 0), ("b", "FR", 1), (None, "DE", 0)]
    )
    report_df = quality.quality_report(
        make_df(spark, "customers", rows), permissions_df
    )
    assert {row.check_name: row.failed_rows for row in report_df.collect()} == {
        "missing_id": 2,
        "repeated_row": 2,
        "conflicting_id": 3,
        "bad_creation_date": 2,
        "bad_gender": 3,
        "bad_age_group": 4,
        "unreachable_country": 3,
    }
