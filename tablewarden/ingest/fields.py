"""Field profiling for JSON objects, and schema evolution based on the observed fields."""

from __future__ import annotations

import copy
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tablewarden.functions.json_values import members
from tablewarden.scratch import materialize, materialize_and_measure

# Objects wider or deeper than these limits are treated as data rather than schema. They add no columns, so they
# can't crowd out other fields, and their rows retain the raw line.
MAX_OBJECT_FIELDS = 250
MAX_NESTING = 10
# Soft column limit: once it is reached, a new field must appear in at least this fraction of a batch to be added.
MANY_COLUMNS = 1_000
COMMON_FIELD_RATIO = 0.01

OBJECT = "OBJECT"
EMPTY_OBJECT = "OBJECT<>"
EMPTY_ARRAY = "ARRAY<VOID>"
MIXED_ARRAY = "ARRAY<VARIANT>"
SPRAWLING = "SPRAWLING"

_SCALAR_TYPES = {
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "STRING": StringType(),
}
_COLUMN_TYPES = {
    **_SCALAR_TYPES,
    **{f"ARRAY<{kind}>": ArrayType(scalar) for kind, scalar in _SCALAR_TYPES.items()},
    EMPTY_ARRAY: ArrayType(StringType()),
    MIXED_ARRAY: ArrayType(VariantType()),
}
_LEVELS_PER_PASS = 2


class FieldObservation(NamedTuple):
    """A value type observed at a field path."""

    path: tuple[str, ...]
    kind: str


def variant_kind(value: Column) -> Column:
    """Classify a variant as a supported column type, `OBJECT` or `OBJECT<>`. Return null for a JSON null."""
    variant_schema = F.schema_of_variant(value)
    return (
        F.when(variant_schema.isin(*_COLUMN_TYPES, EMPTY_OBJECT), variant_schema)
        .when(variant_schema.startswith("DECIMAL"), "DOUBLE")
        .when(variant_schema.startswith("ARRAY<DECIMAL"), "ARRAY<DOUBLE>")
        .when(variant_schema.startswith("ARRAY"), MIXED_ARRAY)
        .when(variant_schema.startswith("OBJECT"), OBJECT)
    )


def count_fields(
    objects: DataFrame, whole: Collection[str] = (), bounded: bool = False
) -> DataFrame:
    """Count `rows` by field `path` and value `kind` for the variants in the `value` column.

    Objects are flattened recursively, except for the top-level fields listed in `whole`. Arrays aren't flattened.
    If `bounded`, objects over the width or depth limit aren't flattened either, and get the kind `SPRAWLING`. All
    other columns of `objects` are used as grouping keys.
    """
    group_cols = [name for name in objects.columns if name != "value"]
    path = F.col("path")
    is_opaque = F.coalesce(F.get(path, 0).isin(list(whole)), F.lit(False))
    fields = objects.withColumns(
        {"path": F.array().cast("array<string>"), "sprawls": F.lit(False)}
    )
    fields = _explode_objects(fields, group_cols, is_opaque, bounded).filter(
        (F.size(path) > 0) | F.col("sprawls")
    )
    needs_flattening = (F.col("kind") == OBJECT) & ~is_opaque
    counts = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            fields = _explode_objects(fields, group_cols, is_opaque, bounded)
        leaves = fields.withColumn(
            "kind",
            F.when(F.col("sprawls"), SPRAWLING).otherwise(variant_kind(F.col("value"))),
        )
        pass_counts, pending_count = materialize_and_measure(
            leaves.groupBy(*group_cols, "path", "kind").agg(F.count("*").alias("rows")),
            F.count_if(needs_flattening),
        )
        counts.append(pass_counts.filter(F.col("kind").isNotNull() & ~needs_flattening))
        if not pending_count:
            return reduce(DataFrame.union, counts)
        fields = materialize(leaves.filter(needs_flattening).drop("kind"))


def widen_schema(
    schema: StructType,
    frequencies: Mapping[FieldObservation, float],
    reserved: Collection[str] = (),
) -> StructType:
    """Return `schema` plus a column for each new field, typed by its first observation. Existing types don't change.

    `frequencies` maps each observation to the fraction of the batch that contains it. A field with both integer and
    fractional values becomes a double. Spark column names are case-insensitive, so if names differ only by case,
    only the first is added.
    """
    schema = copy.deepcopy(schema)
    column_count = len(leaf_paths(schema))
    double_paths = {path for path, kind in frequencies if kind == "DOUBLE"}
    for path, kind in sorted(frequencies, key=lambda obs: obs.kind == EMPTY_ARRAY):
        is_eligible = kind in _COLUMN_TYPES and (
            column_count < MANY_COLUMNS or frequencies[path, kind] >= COMMON_FIELD_RATIO
        )
        if kind == "BIGINT" and path in double_paths:
            kind = "DOUBLE"
        if is_eligible and all(path) and path[0].lower() not in reserved:
            column_count += _add_column(schema, path, _COLUMN_TYPES[kind])
    return schema


def fits_schema(schema: StructType, observation: FieldObservation) -> bool:
    """Check whether `schema` can store the observed field type losslessly."""
    column_type: DataType = schema
    for name in observation.path:
        if not isinstance(column_type, StructType) or name not in column_type.names:
            return False
        column_type = column_type[name].dataType
    if isinstance(column_type, MapType | StructType):
        return observation.kind in (OBJECT, EMPTY_OBJECT)
    if isinstance(column_type, ArrayType) and observation.kind.startswith("ARRAY"):
        return observation.kind == EMPTY_ARRAY or column_type in (
            _COLUMN_TYPES[observation.kind],
            _COLUMN_TYPES[MIXED_ARRAY],
        )
    return column_type == _COLUMN_TYPES.get(observation.kind)


def leaf_paths(schema: StructType) -> list[tuple[str, ...]]:
    """Return the paths of all non-struct fields, including nested ones."""
    return [
        (field.name, *subpath)
        for field in schema
        for subpath in (
            leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
    ]


def _explode_objects(
    fields: DataFrame, group_cols: list[str], is_opaque: Column, bounded: bool
) -> DataFrame:
    """Explode each non-empty object into one row per member, or set `sprawls` if it exceeds the limits."""
    over_limit = (
        f"(size(members) > if(size(path) < {MAX_NESTING}, {MAX_OBJECT_FIELDS}, 0)) <=> true"
        if bounded
        else "false"
    )
    return (
        fields.select(
            "*",
            F.when(~is_opaque & ~F.col("sprawls"), members(F.col("value"))).alias(
                "members"
            ),
        )
        .selectExpr(
            "*", f"explode_outer(if({over_limit}, NULL, members)) AS (name, member)"
        )
        .selectExpr(
            *group_cols,
            "if(name IS NULL, path, array_append(path, name)) AS path",
            "if(name IS NULL, value, member) AS value",
            f"sprawls OR {over_limit} AS sprawls",
        )
    )


def _add_column(struct: StructType, path: Sequence[str], column_type: DataType) -> bool:
    name, subpath = path[0], path[1:]
    if name.casefold() not in map(str.casefold, struct.names):
        struct.add(name, StructType() if subpath else column_type)
        if not subpath:
            return True
    if (
        subpath
        and name in struct.names
        and isinstance(struct[name].dataType, StructType)
    ):
        return _add_column(struct[name].dataType, subpath, column_type)
    return False
