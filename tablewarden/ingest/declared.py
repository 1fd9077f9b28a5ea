"""Exactly-once ingestion of JSON files into a table with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.functions.json_numbers import with_exact_number_text
from tablewarden.functions.json_values import is_json_object, with_record
from tablewarden.ingest.lines import (
    NOT_AN_OBJECT,
    TYPE_MISMATCH,
    parse_and_materialize,
    rejected_lines,
)
from tablewarden.operators.joins import skew_join
from tablewarden.operators.mutations import find_unmatched_rows
from tablewarden.scratch import (
    discarding_steps,
    materialize_and_measure,
    make_broadcastable,
)
from tablewarden.sources.stored_table import Batch, StoredTable
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming.runner import run_batches

_LOADS = "file loads"


def loaded_files(warehouse: Warehouse, table: StoredTable) -> StoredTable:
    """Return the log of files registered for loading into `table`, each with its load number."""
    return warehouse.table(f"{table.name}_files")


def load_new_files(
    warehouse: Warehouse, lines: DataFrame, table: StoredTable, schema: str
) -> None:
    """Append rows from the files in `lines` that haven't been loaded yet. Blank lines are skipped.

    `lines` has the columns `file_path` and `line_text`. It must contain complete files; for a stream, this applies
    to each micro-batch.
    """
    if lines.isStreaming:
        run_batches(
            lines,
            warehouse.checkpoint(table.name),
            lambda df, _: _run_load(warehouse, df, table, schema),
        )
    else:
        with discarding_steps(warehouse.spark):
            _run_load(warehouse, lines, table, schema)


def _run_load(
    warehouse: Warehouse, lines: DataFrame, table: StoredTable, schema: str
) -> None:
    """Log new files before writing their rows, so that the next run can resume an interrupted load."""
    file_log = loaded_files(warehouse, table)
    last_batch = Batch(_LOADS, file_log.last_batch(_LOADS))
    if not table.has_batch(last_batch):
        _store_load(warehouse, lines, table, schema, last_batch)

    files = lines.select("file_path").distinct()
    new_files, new_file_count = materialize_and_measure(
        (
            find_unmatched_rows(files, file_log.read(), ["file_path"])
            if file_log.exists()
            else files
        ),
        F.count("*"),
    )
    if new_file_count:
        batch = Batch(_LOADS, last_batch.number + 1)
        file_log.append(new_files.withColumn("load_number", F.lit(batch.number)), batch)
        _store_load(warehouse, lines, table, schema, batch)


def _store_load(
    warehouse: Warehouse,
    lines: DataFrame,
    table: StoredTable,
    schema: str,
    batch: Batch,
) -> None:
    files = (
        loaded_files(warehouse, table)
        .read()
        .filter(F.col("load_number") == batch.number)
    )
    batch_lines = skew_join(
        lines, make_broadcastable(files.select("file_path")), "file_path", "semi"
    )
    is_rejected = F.col("reason").isNotNull()
    validated, _ = parse_and_materialize(
        batch_lines, lambda df: _validate_lines(df, schema)
    )
    rejected_lines(warehouse, table).append(
        validated.filter(is_rejected).drop("record"), batch
    )
    table.append(validated.filter(~is_rejected).select("record.*"), batch)


def _validate_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Add the parsed `record` and any rejection `reason`. `line_text` is retained only for rejected lines."""
    text = F.col("line_text")
    parsed = with_exact_number_text(
        with_record(lines, "record", text, schema),
        "record",
        text,
        StructType.fromDDL(schema),
    )
    reason = F.when(is_json_object(text), TYPE_MISMATCH).otherwise(NOT_AN_OBJECT)
    validated = parsed.withColumn("reason", F.when(F.col("record").isNull(), reason))
    return validated.withColumn("line_text", F.when(F.col("reason").isNotNull(), text))
