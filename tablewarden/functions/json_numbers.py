"""Preserve the original text of JSON numbers.

Spark parses decimals as doubles even for string columns, so `1.50` becomes `1.5`, `1e3` becomes `1000.0`, and
long values lose precision. Lines containing such numbers are parsed a second time with the numbers quoted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from tablewarden.functions.columns import quoted
from tablewarden.functions.json_values import STRICT_JSON

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Numbers that round-trip through a bigint or double: integers of up to 18 digits, or short decimals from 0.001 up.
_PLAIN_NUMBER = r"(?:0|-?[1-9]\d{0,17}|(?!-?0\.000|-0\.0\b)-?\d{1,7}\.(?:\d{0,7}[1-9]|0))(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_LOSSY_NUMBER = rf'\G((?:[^"\d-]++|{_STRING}|{_PLAIN_NUMBER})*+)({_NUMBER})'
# Distinguishes the numbers quoted by this module from strings in the source data.
_NUMBER_MARKER = uuid.uuid4().hex


def has_lossy_number(text: Column) -> Column:
    """Check whether JSON text contains a number that Spark might round or reformat."""
    return text.rlike(_UP_TO_LOSSY_NUMBER)


def with_exact_number_text(
    df: DataFrame, record_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Restore the original number text in the string fields of `record_col`, parsed from `text` with `schema`."""
    quoted_text = F.regexp_replace(
        text, _UP_TO_LOSSY_NUMBER, f'$1"<{_NUMBER_MARKER}$2>"'
    )
    reparsed = F.when(
        has_lossy_number(text), F.from_json(quoted_text, schema, STRICT_JSON)
    )
    restored = F.expr(_restore_strings_sql(quoted(record_col), "_reparsed", schema))
    return (
        df.withColumn("_reparsed", reparsed)
        .withColumn(record_col, restored)
        .drop("_reparsed")
    )


def _restore_strings_sql(
    original: str, reparsed: str, data_type: DataType
) -> str | None:
    """Build SQL that takes a value's strings from the second parse. Return None if the type needs no rewrite."""
    if data_type == StringType():
        return f"""regexp_replace({reparsed}, '"?<{_NUMBER_MARKER}([^>]*)>"?', '$1')"""
    if isinstance(data_type, MapType) and data_type.valueType == StringType():
        return f"transform_values({reparsed}, (key, value) -> {_restore_strings_sql('value', 'value', data_type.valueType)})"
    if not isinstance(data_type, StructType):
        return None
    field_exprs = []
    for field in data_type:
        name = quoted(field.name)
        expr = (
            _restore_strings_sql(
                f"{original}.{name}", f"{reparsed}.{name}", field.dataType
            )
            or f"{original}.{name}"
        )
        field_exprs.append(f"{expr} AS {name}")
    return f"if({reparsed} IS NULL OR {original} IS NULL, {original}, struct({', '.join(field_exprs)}))"
