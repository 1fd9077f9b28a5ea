"""Load delivered customer files into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.functions.json_numbers import with_exact_number_text
from tablewarden.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    STRICT_JSON,
    is_json_object,
)
from tablewarden.ingest.declared import load_new_files
from tablewarden.operators.mutations import find_unmatched_rows
from tablewarden.operators.numbering import with_row_numbers
from tablewarden.schemas import CUSTOMERS
from tablewarden.scratch import materialize
from tablewarden.session import session_settings
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

LINE_KEY = ["file_path", "line_no"]


def customers_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("customers")


def load_customers(warehouse: Warehouse, lines: DataFrame) -> StoredTable:
    """Load the files that have not been loaded yet, preserving their source IDs."""
    table = customers_table(warehouse).create(CUSTOMERS)
    load_new_files(warehouse, lines, table, CUSTOMERS)
    return table


def append_with_new_ids(table: StoredTable, lines: DataFrame) -> None:
    """Append each line that is a JSON object, assigning sequential IDs after the current maximum.

    Adds the lineage columns `file_path`, `line_no` and `previous_max` to the table. They record the source of
    each appended row and prevent later runs from appending it again.
    """
    existing = table.create(CUSTOMERS).read()
    if set(LINE_KEY) <= set(existing.columns):
        lines = find_unmatched_rows(
            lines, existing.filter(F.col("file_path").isNotNull()), LINE_KEY
        )
    text = F.col("line_text")
    records = lines.filter(is_json_object(text)).withColumn(
        "customer", F.from_json(text, CUSTOMERS, STRICT_JSON)
    )
    records = with_exact_number_text(
        records, "customer", text, StructType.fromDDL(CUSTOMERS)
    )
    with session_settings(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        parsed = materialize(records.select(*LINE_KEY, "customer"))
    previous_max = F.lit(existing.select(F.max("id")).first()[0] or 0).cast("bigint")
    numbered = with_row_numbers(parsed, "number", LINE_KEY).withColumn(
        "customer", F.col("customer").withField("id", previous_max + F.col("number"))
    )
    table.append(
        numbered.select("customer.*", *LINE_KEY, previous_max.alias("previous_max")),
        widen=True,
    )
