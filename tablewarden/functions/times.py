"""Conversions between epoch values and UTC timestamps, all independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# About 291,000 years either side of 1970, just inside the limit where Spark's microsecond timestamps overflow.
_TIMESTAMP_RANGE_MS = (-92 * 10**14, 92 * 10**14)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MONTH_FIRST_TIME = r"\A\d{2}-\d{2}-(?!0000)\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def day_start_ms(day: dt.date) -> int:
    """Return midnight UTC at the start of `day` in epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def millis_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a `timestamp`."""
    return F.timestamp_millis(_null_if_out_of_range(epoch_ms))


def utc_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a `timestamp_ntz` in UTC."""
    return F.expr(_EPOCH) + _null_if_out_of_range(epoch_ms) * F.expr(
        "INTERVAL '0.001' SECOND"
    )


def utc_now() -> Column:
    return utc_time(F.unix_millis(F.current_timestamp()))


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date. A value becomes null only if its day count overflows."""
    return F.date_from_unix_date(
        floor_div(F.when(epoch_ms > -(2**62), epoch_ms), DAY_MS).try_cast("int")
    )


def week_start(day: Column) -> Column:
    return F.trunc(day, "week")


def epoch_micros(utc: Column) -> Column:
    """Convert a `timestamp_ntz` in UTC to epoch microseconds."""
    return F.call_function(
        "div", utc - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def ms_as_micros(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to microseconds, clamping to the supported timestamp range to avoid overflow."""
    min_ms, max_ms = map(F.lit, _TIMESTAMP_RANGE_MS)
    return (
        F.when(epoch_ms < min_ms, min_ms)
        .when(epoch_ms > max_ms, max_ms)
        .otherwise(epoch_ms)
        * 1000
    )


def first_ms_from(utc: Column) -> Column:
    """Round a UTC timestamp up to whole epoch milliseconds, for comparison with event times."""
    return floor_div(epoch_micros(utc) + 999, 1000)


def month_first_date(text: Column) -> Column:
    """Parse the date from a valid timestamp in exactly `MM-dd-yyyy HH:mm:ss` format; otherwise return null."""
    iso_date = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 5))
    return F.when(text.rlike(_MONTH_FIRST_TIME), iso_date.try_cast("date"))


def _null_if_out_of_range(epoch_ms: Column) -> Column:
    return F.when(epoch_ms.between(*_TIMESTAMP_RANGE_MS), epoch_ms)
