from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from tablewarden.operators.timeline import SLICE_MICROS, as_of_join, validity_periods
from tests.helpers import assert_same_rows, at, make_df

# Timestamps on, just before and just after time bucket boundaries, with empty buckets in between.
BOUNDARY_TIMESTAMPS = [
    boundary * SLICE_MICROS + offset
    for boundary in (-2, 0, 1, 2, 9)
    for offset in (-1, 0, 1, 500)
]


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(3)
    versions = [
        (key, timestamp, rng.choice([1, 2, None]))
        for key in "ab"
        for timestamp in rng.sample(BOUNDARY_TIMESTAMPS, 7)
    ]
    facts = [
        (key, timestamp)
        for key in ("a", "b", "unknown", None)
        for timestamp in BOUNDARY_TIMESTAMPS
    ] + [("a", 0)]

    def get_version_as_of(key, timestamp):
        candidates = [
            (valid_from, value)
            for k, valid_from, value in versions
            if k == key and valid_from <= timestamp
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        make_df(spark, "key string, moment bigint", facts),
        F.col("moment"),
        make_df(
            spark,
            "key string, since bigint, value int",
            [*versions, (None, BOUNDARY_TIMESTAMPS[0], 9)],
        ),
        F.col("since"),
        ["key"],
    )
    assert_same_rows(joined_df, [(*fact, *get_version_as_of(*fact)) for fact in facts])


def test_validity_periods_merge_consecutive_equal_values_across_time_buckets(spark):
    rng = random.Random(4)
    histories = {
        key: [
            (at(timestamp / 1000), rng.choice([1, 1, None]))
            for timestamp in BOUNDARY_TIMESTAMPS
        ]
        for key in "abcdefgh"
    }
    expected = []
    for key, history in histories.items():
        starts = [
            next(run) for _, run in groupby(history, key=lambda version: version[1])
        ]
        ends = [timestamp for timestamp, _ in starts[1:]] + [None]
        expected += [
            (key, start, end, value)
            for (start, value), end in zip(starts, ends, strict=True)
        ]

    rows = [
        (key, *version)
        for key, history in histories.items()
        for version in reversed(history)
    ]
    versions_df = make_df(spark, "key string, moment timestamp_ntz, value int", rows)
    assert_same_rows(
        validity_periods(versions_df, ["key"], "moment", ["value"]), expected
    )
