"""Shared loader utilities for parsing input lines once and quarantining invalid ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from tablewarden.operators.spreading import repartition_evenly
from tablewarden.plans.size import input_bytes
from tablewarden.scratch import materialize_and_measure
from tablewarden.session import session_settings
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

NOT_AN_OBJECT = "not one JSON object"
TYPE_MISMATCH = "a value doesn't fit its column"

# Below this size, shuffling the input takes longer than parsing it.
_MIN_REPARTITION_BYTES = 2**19


def is_blank() -> Column:
    return F.trim("line_text") == ""


def rejected_lines(warehouse: Warehouse, table: StoredTable) -> StoredTable:
    """Return the quarantine table for `table`, which holds each rejected line with its source file and `reason`."""
    return warehouse.table(f"{table.name}_rejected")


def parse_and_materialize(
    lines: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Apply `parse` to the non-blank lines and return the materialized result and its row count. Nothing is cached.

    Parsing dominates the cost of a load, so an input too small to use all cores is repartitioned across them.
    """
    lines = lines.filter(~is_blank())
    if input_bytes(lines) > _MIN_REPARTITION_BYTES:
        lines = repartition_evenly(lines)
    with session_settings(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        return materialize_and_measure(parse(lines), F.count("*"))
