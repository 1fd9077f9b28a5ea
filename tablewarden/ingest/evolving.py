"""Streaming ingestion of JSON lines into a table whose schema is inferred, persisted and evolved as fields arrive.

Spark's JSON streaming source fixes its schema at startup and silently drops unknown fields. This module streams
raw lines instead, and evolves the schema from each micro-batch before parsing it. No restart is needed, and there
is no race with files arriving between schema inference and loading.

Existing columns never change type. If a value can't be stored losslessly, the row's raw line is retained in
`_rescued_line`, so the data available to readers doesn't depend on batch boundaries.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablewarden.functions.columns import column_at
from tablewarden.functions.json_numbers import has_lossy_number, with_exact_number_text
from tablewarden.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    STRICT_JSON,
    with_json_object,
)
from tablewarden.ingest.fields import (
    EMPTY_OBJECT,
    MANY_COLUMNS,
    FieldObservation,
    count_fields,
    fits_schema,
    leaf_paths,
    widen_schema,
)
from tablewarden.ingest.lines import (
    NOT_AN_OBJECT,
    is_blank,
    parse_and_materialize,
    rejected_lines,
)
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import make_broadcastable
from tablewarden.session import session_settings
from tablewarden.sources.stored_table import PERIOD_COLUMN, WRITE_COLUMN, Batch
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming.runner import run_batches

_log = logging.getLogger(__name__)

SOURCE_FILE = "_source_file"
INGEST_BATCH = "_ingest_batch"
RESCUED_LINE = "_rescued_line"
OWN_COLUMNS = (SOURCE_FILE, INGEST_BATCH, RESCUED_LINE)

# These names are reserved by the table or by Spark, so input fields that use them are not added as columns.
_RESERVED_NAMES = (
    *OWN_COLUMNS,
    WRITE_COLUMN,
    PERIOD_COLUMN,
    "_metadata",
    "_corrupt_record",
)
_OBSERVATION_ID = "xxhash64(path, kind)"


class EvolvingTable:
    """A table loaded from JSON lines with schema evolution. `hints` overrides type inference for top-level fields."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        hints: str,
        partition_by: str | None = None,
    ):
        self.table = warehouse.table(name, partition_by)
        self.rejected = rejected_lines(warehouse, self.table)
        self.checkpoint = warehouse.checkpoint(name)
        self.table.create(
            f"{hints}, {SOURCE_FILE} string, {INGEST_BATCH} bigint, {RESCUED_LINE} string"
        )

    def ingest(self, lines: DataFrame) -> None:
        """Ingest everything new since the last run from a stream of `file_path` and `line_text`, then stop."""
        self.rejected.create(lines.withColumn("reason", F.lit(NOT_AN_OBJECT)).schema)
        run_batches(lines, self.checkpoint, self.store_batch)

    def store_batch(self, lines: DataFrame, batch: Batch) -> None:
        """Append the lines that are JSON objects and quarantine the rest. Replaying a batch is a no-op."""
        if self.table.has_batch(batch):
            return
        text = F.col("line_text")
        is_object = F.col("shape").isNotNull()
        batch_df, line_count = parse_and_materialize(lines, _with_schema_fingerprint)
        self.rejected.append(
            batch_df.filter(~is_object)
            .drop("shape")
            .withColumn("reason", F.lit(NOT_AN_OBJECT)),
            batch,
        )

        objects = batch_df.filter(is_object)
        schema, incompatible_fingerprints = _evolve_schema(
            _field_schema(self.table.schema()), objects, line_count
        )
        map_schema = StructType([schema[name] for name in _map_column_names(schema)])
        parsed = skew_join(objects, incompatible_fingerprints, "shape", "left")
        parsed = parsed.withColumn("record", F.from_json(text, schema, STRICT_JSON))
        parsed = parsed.withColumn(
            "maps", F.struct(*(column_at("record", name) for name in map_schema.names))
        )
        output_df = with_exact_number_text(parsed, "maps", text, map_schema).select(
            *(
                column_at("maps" if name in map_schema.names else "record", name)
                for name in schema.names
            ),
            F.col("file_path").alias(SOURCE_FILE),
            F.lit(self.table.version() + 1).cast("bigint").alias(INGEST_BATCH),
            F.when(F.col("is_unfit") | has_lossy_number(text), text).alias(
                RESCUED_LINE
            ),
        )
        self.table.append(output_df, batch, widen=True)

    def read_as(self, schema: str, after_batch: int = -1) -> DataFrame:
        """Read the table as if its raw lines had been parsed with `schema`. Incompatible values become null.

        With `after_batch`, only later batches are read, and only the directories written since then are listed.
        """
        target_schema = StructType.fromDDL(schema)
        df = self.table.read(after_version=after_batch).filter(
            F.col(INGEST_BATCH) > after_batch
        )
        stored_schema = _field_schema(df.schema)
        rescued_line = F.col(RESCUED_LINE)
        rescued_record = F.col("rescued")
        existing_columns = [
            column_at(name)
            for name in target_schema.names
            if name in stored_schema.names
        ]
        df = df.select(F.struct(*existing_columns).alias("row"), rescued_line)
        df = df.withColumn(
            "rescued", F.from_json(rescued_line, target_schema, STRICT_JSON)
        )
        df = with_exact_number_text(df, "rescued", rescued_line, target_schema)

        def resolve_column(field: StructField) -> Column:
            stored_type = (
                stored_schema[field.name].dataType
                if field.name in stored_schema.names
                else None
            )
            converted_value = _convert_value(
                F.col("row")[field.name], stored_type, field.dataType
            )
            if field.name == self.table.partition_by:
                return converted_value
            return F.when(F.col(RESCUED_LINE).isNull(), converted_value).otherwise(
                rescued_record[field.name]
            )

        return df.select(
            *(resolve_column(field).alias(field.name) for field in target_schema)
        )

    def reconcile(self, lines: DataFrame) -> DataFrame:
        """Reconcile the source `lines` against the stored and rejected row counts for each file.

        `missing_lines` counts lines that aren't blank, stored or rejected. It is negative if lines were duplicated.
        """
        dfs_by_status = {
            "delivered": lines.select("file_path", is_blank().alias("is_blank")),
            "stored": self.table.read().select(
                F.col(SOURCE_FILE).alias("file_path"), F.lit(False)
            ),
            "rejected": self.rejected.read().select("file_path", F.lit(False)),
        }
        combined = reduce(
            DataFrame.union,
            (
                df.withColumn("fate", F.lit(status))
                for status, df in dfs_by_status.items()
            ),
        )
        delivered, stored, rejected = (
            F.count_if(F.col("fate") == status) for status in dfs_by_status
        )
        blank = F.count_if("is_blank")
        return combined.groupBy("file_path").agg(
            delivered.alias("delivered_lines"),
            blank.alias("blank_lines"),
            stored.alias("stored_lines"),
            rejected.alias("rejected_lines"),
            (delivered - blank - stored - rejected).alias("missing_lines"),
        )

    def field_profile(self) -> DataFrame:
        """Return `filled_rows`, `empty_rows` and `first_batch` for each `field_path` that has a non-null value."""
        df = self.table.read()
        schema = _field_schema(df.schema)
        non_null_paths = (
            F.when(column_at(*path).isNotNull(), ".".join(path))
            for path in leaf_paths(schema)
        )
        column_counts = df.filter(F.col(RESCUED_LINE).isNull()).select(
            F.explode(F.array(*non_null_paths)).alias("field_path"),
            INGEST_BATCH,
            F.lit(1).alias("rows"),
        )
        rescued = df.dropna(subset=RESCUED_LINE).select(
            INGEST_BATCH, F.parse_json(RESCUED_LINE).alias("value")
        )
        with session_settings(df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
            rescued_counts = count_fields(rescued, _map_column_names(schema))
        rescued_counts = rescued_counts.filter(
            (F.col("kind") != EMPTY_OBJECT)
            | F.col("path")[0].isin(_map_column_names(schema))
        )
        return (
            column_counts.dropna()
            .union(
                rescued_counts.select(F.array_join("path", "."), INGEST_BATCH, "rows")
            )
            .groupBy("field_path")
            .agg(
                F.sum("rows").alias("filled_rows"),
                F.min(INGEST_BATCH).alias("first_batch"),
            )
            .select(
                "field_path",
                "filled_rows",
                (df.select(F.count("*")).scalar() - F.col("filled_rows")).alias(
                    "empty_rows"
                ),
                "first_batch",
            )
        )


def _with_schema_fingerprint(lines: DataFrame) -> DataFrame:
    """Add `shape`, a hash of each line's field names and types. It is null for lines that aren't JSON objects."""
    variant_schema = F.schema_of_variant("shape")
    return with_json_object(lines, "shape", F.col("line_text")).withColumn(
        "shape", F.md5(variant_schema)
    )


def _evolve_schema(
    current_schema: StructType, objects: DataFrame, line_count: int
) -> tuple[StructType, DataFrame]:
    """Return the evolved schema for a batch, and the incompatible fingerprints (`shape`) flagged as `is_unfit`.

    One sample line is inspected per fingerprint. Only the batch's most frequent fields are considered, up to several
    times the table's column count. Rows with rarer fields are rescued, and a later batch can still add those columns.
    """
    samples = objects.groupBy("shape").agg(
        F.count("*").alias("lines"), F.first("line_text").alias("value")
    )
    with session_settings(objects.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        fields = count_fields(
            samples.withColumn("value", F.parse_json("value")),
            _map_column_names(current_schema),
            bounded=True,
        )
    totals = fields.groupBy("path", "kind").agg(
        F.sum("lines").alias("lines"), F.expr(_OBSERVATION_ID).alias("id")
    )
    top_fields = totals.orderBy(F.desc("lines"), "path", "kind").take(
        4 * len(leaf_paths(current_schema)) + MANY_COLUMNS
    )
    frequencies = {
        FieldObservation(tuple(row.path), row.kind): row.lines / line_count
        for row in top_fields
    }
    schema = widen_schema(current_schema, frequencies, _RESERVED_NAMES)
    if added_paths := sorted(set(leaf_paths(schema)) - set(leaf_paths(current_schema))):
        _log.info("New columns: %s", ", ".join(map(".".join, added_paths)))
    compatible_ids = [
        row.id
        for row, obs in zip(top_fields, frequencies, strict=True)
        if fits_schema(schema, obs)
    ]
    incompatible = (
        fields.filter(
            f"{_OBSERVATION_ID} NOT IN ({', '.join(map(str, compatible_ids))})"
        )
        if compatible_ids
        else fields
    )
    incompatible_fingerprints = incompatible.select("shape").distinct()
    return schema, make_broadcastable(
        incompatible_fingerprints.withColumn("is_unfit", F.lit(True))
    )


def _convert_value(
    value: Column, stored_type: DataType | None, target_type: DataType
) -> Column:
    """Convert a stored value as if its original JSON had been parsed as `target_type`."""
    if stored_type == target_type:
        return value
    if isinstance(stored_type, StructType) and isinstance(target_type, StructType):
        field_types = {field.name: field.dataType for field in stored_type}
        fields = (
            _convert_value(value[f.name], field_types.get(f.name), f.dataType).alias(
                f.name
            )
            for f in target_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if stored_type is not None and target_type == StringType():
        return (
            value.cast("string")
            if isinstance(stored_type, AtomicType)
            else F.to_json(value)
        )
    if stored_type == LongType() and isinstance(target_type, NumericType):
        return value.try_cast(target_type)
    return F.lit(None).cast(target_type)


def _field_schema(table_schema: StructType) -> StructType:
    return StructType(
        [field for field in table_schema if field.name not in OWN_COLUMNS]
    )


def _map_column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, MapType)]
