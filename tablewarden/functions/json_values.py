"""Strict parsing of JSON text that may be malformed or have an unknown schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON allows duplicate keys in an object. This setting keeps the last value, matching `from_json`.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Randomized so that it cannot collide with a field name in the input.
_SENTINEL = f"seal_{uuid.uuid4().hex[:16]}"


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one JSON object."""
    return _is_single_object(text, _parse_with_sentinel(text)).eqNullSafe(True)


def with_json_object(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Add `text` as a variant column if it is exactly one JSON object, else null. Parses the text only once."""
    wrapped = F.col(col_name)
    json_object = F.when(
        _is_single_object(text, wrapped), F.try_variant_get(wrapped, "$[0]", "variant")
    )
    return df.withColumn(col_name, _parse_with_sentinel(text)).withColumn(
        col_name, json_object
    )


def members(variant: Column) -> Column:
    """Return the fields of a variant as a map, or null if it is not an object."""
    return variant.try_cast("map<string, variant>")


def with_record(df: DataFrame, col_name: str, text: Column, schema: str) -> DataFrame:
    """Add `text` as a struct column if it is exactly one JSON object matching `schema`, else null. Parses only once."""
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    wrapper_schema = (
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, unfit string"
    )
    parsed = F.from_json(
        wrapped, wrapper_schema, {**STRICT_JSON, "columnNameOfCorruptRecord": "unfit"}
    )
    record, sentinel = (F.get(F.col(col_name)[_SENTINEL], index) for index in (0, 1))
    is_valid = F.col(col_name)["unfit"].isNull() & sentinel[_SENTINEL]
    return df.withColumn(col_name, parsed).withColumn(
        col_name, F.when(is_valid, record.dropFields(_SENTINEL))
    )


def _parse_with_sentinel(text: Column) -> Column:
    """Parse `text` wrapped in a JSON array, with its own hash appended as a sentinel.

    Spark's parsers stop after the first value and ignore trailing content. The sentinel is the second array
    element only if `text` contains exactly one value.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def _is_single_object(text: Column, wrapped: Column) -> Column:
    return text.rlike(r"\A\s*\{") & (
        F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)
    )
