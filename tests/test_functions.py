from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tablewarden.functions import json_values, text, times
from tablewarden.session import session_settings
from tests.helpers import at, make_df


@pytest.fixture
def assert_maps(spark):
    def check(column_fn, cases: dict, dtype: str = "string"):
        df = make_df(spark, f"given {dtype}", [(value,) for value in cases])
        assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases

    return check


def test_pseudonym_hashes_exact_bytes(assert_maps):
    values = ["Ada", "", " ada ", "\u00e9", "e\u0301"]
    assert_maps(
        text.pseudonym,
        {None: None}
        | {value: hashlib.sha1(value.encode()).hexdigest() for value in values},
    )


def test_user_identifier(assert_maps):
    assert_maps(
        text.user_identifier,
        {
            "ann.lee@x.example": "ann_lee",
            "a@old@x": "a_old",
            "@x": "_x",
            "@a@b": "_a",
            "plain": "plain",
            "a -+b_c@x": "a_b_c",
            "søür.サカ@x": "søür_サカ",
            "e\u0301z\n@x\n": "e_z_",
            "": "",
        },
    )


def test_folder_path_functions(assert_maps):
    assert_maps(
        text.home_folder_user, {"SØÜR@X/": "søür@x", " a /": " a ", "/": "", "": ""}
    )
    assert_maps(
        text.parent_folder,
        {"s://a/b.c": "s://a/", "s://a/": "s://a/", "plain": "", None: None},
    )
    assert_maps(
        text.as_folder, {"s://a": "s://a/", "s://a/": "s://a/", "": None, None: None}
    )


def test_parses_only_valid_timestamps_in_exact_format(assert_maps):
    out_of_range = [
        "02-29-2025 00:00:00",
        "13-01-2025 00:00:00",
        "01-01-2025 24:00:00",
        "01-01-2025 00:00:60",
    ]
    malformed = [
        "1-1-2025 00:00:00",
        " 01-01-2025 00:00:00",
        "01-01-2025 00:00:00\n",
        "2025-01-01T00:00:00",
        "",
        None,
    ]
    valid = {
        "02-29-2024 23:59:59": dt.date(2024, 2, 29),
        "03-09-2025 02:30:00": dt.date(2025, 3, 9),
    }
    assert_maps(times.month_first_date, valid | dict.fromkeys(out_of_range + malformed))


def test_epoch_conversions_ignore_session_time_zone(assert_maps):
    dst_gap_ms = 1_741_487_400_000
    assert_maps(
        times.utc_time,
        {ms: at(ms) for ms in (-1, 0, dst_gap_ms)} | {2**62: None},
        "bigint",
    )
    assert_maps(
        times.utc_date,
        {-1: dt.date(1969, 12, 31), 0: dt.date(1970, 1, 1), -(2**63): None},
        "bigint",
    )
    assert_maps(
        times.first_ms_from,
        {at(5): 5, at(5.001): 6, at(-5.001): -5, at(dst_gap_ms): dst_gap_ms},
        "timestamp_ntz",
    )


def test_ms_as_micros_clamps_to_avoid_overflow(assert_maps):
    boundary_cases = {2**63 - 1: 92 * 10**17, -(2**63): -92 * 10**17, 10**15: 10**18}
    assert_maps(times.ms_as_micros, {-5: -5_000, None: None} | boundary_cases, "bigint")


def test_supports_timestamps_beyond_year_9999(assert_maps):
    far_future_ms = 1_744_588_800_000_000
    assert_maps(
        lambda ms: F.unix_date(times.utc_date(ms)),
        {far_future_ms: 20_192_000, 2**63 - 1: None},
        "bigint",
    )
    assert_maps(
        lambda ms: F.unix_millis(times.millis_to_timestamp(ms)),
        {far_future_ms: far_future_ms},
        "bigint",
    )
    assert_maps(
        lambda ms: times.first_ms_from(times.utc_time(ms)),
        {far_future_ms: far_future_ms},
        "bigint",
    )


def test_accepts_only_single_well_formed_json_object(spark, assert_maps):
    # Synthetic lines that are intentionally malformed.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":',
        "{'a':1}",
        '{"a":NaN}',
        "",
        None,
    ]
    non_objects = ["[{}]", "null", "1", '"{}"']
    objects = ["{}", ' {"a": [1, {"b": null}]}\t', '{"a":1,"a":2}']
    cases = dict.fromkeys(objects, True) | dict.fromkeys(malformed + non_objects, False)
    with session_settings(spark, json_values.ALLOW_DUPLICATE_KEYS_CONF):
        assert_maps(json_values.is_json_object, cases)
        parsed_df = json_values.with_json_object(
            make_df(spark, "line string", zip(cases)), "value", F.col("line")
        )
        assert (
            dict(parsed_df.selectExpr("line", "value IS NOT NULL").collect()) == cases
        )
