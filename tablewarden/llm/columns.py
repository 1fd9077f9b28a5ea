"""Column expressions for text and URLs, and helpers that add result columns to DataFrames of any schema."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import skew_join

Outputs = Callable[[Column], Mapping[str, Column]]

_WORD = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def utf8(text_col: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")


def content_key(content: Column | str) -> Column:
    """Return the first 16 bytes of the content's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and keys, so it is stable on task retry."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def url_host(url_col: str) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return F.translate(
        _url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _url_part(url_col, 2)


def with_struct_fields(
    df: DataFrame, result: Column, outputs: Outputs | None = None
) -> DataFrame:
    """Add the fields of the `result` struct to `df`, or the columns that `outputs` derives from that struct."""
    return _unpack_result(
        df.select(F.struct("*").alias("row"), result.alias("result")), outputs
    )


def with_lookup_fields(
    df: DataFrame, key: Column, lookup: DataFrame, outputs: Outputs | None = None
) -> DataFrame:
    """Left join `lookup` on `key` and add its fields as in `with_struct_fields`. Handles skewed keys in `df`."""
    packed = df.select(F.struct("*").alias("row"), key.alias("key"))
    results = lookup.select(
        "key", F.struct(*lookup.drop("key").columns).alias("result")
    )
    return _unpack_result(skew_join(packed, results, "key", "left"), outputs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _unpack_result(packed: DataFrame, outputs: Outputs | None) -> DataFrame:
    name = unique_column_name(packed.select("row.*"), "_result")
    result = F.col(name)
    new_cols = (
        outputs(result)
        if outputs
        else {field: result[field] for field in packed.schema["result"].dataType.names}
    )
    return (
        packed.select("row.*", F.col("result").alias(name))
        .withColumns(dict(new_cols))
        .drop(name)
    )


def _url_part(url_col: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH, group), F.lit(""))
