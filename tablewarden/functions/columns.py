"""Helpers for referencing columns whose names may contain special characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column_at(*path: str) -> Column:
    """Return the column or nested field at `path`."""
    return F.col(".".join(map(quoted, path)))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` by name, casting mismatched types and filling missing columns with null."""
    source_schema = df.schema.toNullable()
    target_schema = schema.toNullable()
    if source_schema == target_schema:
        return df
    source_types = {field.name: field.dataType for field in source_schema}
    if all(source_types.get(field.name) == field.dataType for field in target_schema):
        # `DataFrame.to` would rebuild every map and array row by row, even though no type changes.
        return df.select(*map(column_at, target_schema.names))
    return df.to(target_schema)
