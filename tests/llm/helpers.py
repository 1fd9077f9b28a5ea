"""Helpers for building and checking small document DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally, plus some that are hard to quote.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "result",
    "_result",
    "_match",
    "_key_hash",
    "place",
    "range",
    "value",
    "page",
    "a.`b",
]


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[Row]:
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column] or 0)
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a sentinel column for each name in `CONFLICTING_COLUMN_NAMES` and an operator's `output_columns`."""
    return df.withColumns(
        {
            name: F.create_map(F.lit("k"), F.lit(name))
            for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
        }
    )


def assert_conflicting_columns_preserved(rows: list[Row]) -> None:
    assert rows
    for row in rows:
        assert len({name.lower() for name in row.__fields__}) == len(row)
        assert all(row[name] == {"k": name} for name in CONFLICTING_COLUMN_NAMES)
