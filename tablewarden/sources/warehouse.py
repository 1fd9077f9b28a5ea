"""The root directory for the tables, exports and streaming checkpoints that jobs write."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tablewarden.operators.compaction import compact_after_append
from tablewarden.scratch import new_scratch_path
from tablewarden.sources.stored_table import StoredTable, WriteResult


class Warehouse:
    """Named tables under one root directory. Rerunning a job on the same root resumes where it left off.

    If no root is given, a new path in the cluster's shared scratch directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.write_listeners: list[Callable[[WriteResult], None]] = [
            compact_after_append
        ]
        self._tables: dict[str, StoredTable] = {}

    def table(
        self, name: str, partition_by: str | None = None, period: str | None = None
    ) -> StoredTable:
        """Return the named table, which may not exist yet. `partition_by` and `period` apply only to new tables."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, f"{self.root}/tables/{name}", listeners=self.write_listeners
            )
        table = self._tables[name]
        if (partition_by or period) and not table.exists():
            table.partition_by, table.period = partition_by, period
        return table

    def folder(self, name: str) -> str:
        """Return a directory path for plain files exported to other systems."""
        return f"{self.root}/files/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
