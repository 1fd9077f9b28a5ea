"""Automatic lineage capture for a job's writes, with no declarations needed in the job."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import utc_now
from tablewarden.lineage.edges import COLUMN_EDGE
from tablewarden.operators.mutations import get_latest_records
from tablewarden.plans.column_flow import KINDS, ColumnTracer, WriteLineage, table_at
from tablewarden.plans.interception import InterceptedWrite, watching_plain_writes
from tablewarden.scratch import is_step_folder, watching_steps
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import WRITE_FOLDER, WriteResult
from tablewarden.sources.warehouse import Warehouse

_EDGE_SCHEMA = ", ".join(f"{name} string" for name in [*COLUMN_EDGE, "transform_kind"])
_LOG_SCHEMA = f"run_id bigint, run_at timestamp_ntz, run_by string, {_EDGE_SCHEMA}, target_rows bigint, bucket int"

# Edges are hash-partitioned by target table, so recording a write rewrites only a small part of the table.
_BUCKETS = 256


class LineageRecorder:
    """Maintains the warehouse's `lineage` table: one row per edge, from the latest write that produced it."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("lineage", partition_by="bucket").create(
            _LOG_SCHEMA
        )
        self.tracer = ColumnTracer()

    def edges(self) -> DataFrame:
        """Return the recorded edges in the `lineage_log` schema, so any lineage report can use them.

        `target_rows` is the number of rows written. For Spark catalog tables it is the total row count after the
        write, and for path-based writes it is null. Table-level edges have null source and target columns.
        """
        return self.table.read().drop("bucket")

    def record(
        self, target_table: str, query: DataFrame, target_rows: int | None
    ) -> None:
        """Record the edges of a successful write to any destination."""
        self._store(
            WriteLineage(target_table, query.columns, self.tracer.trace(query)),
            target_rows,
        )

    def record_plain(self, write: InterceptedWrite) -> None:
        """Record the edges of a native Spark write. For SQL, this covers `CREATE TABLE ... AS` and `INSERT`."""
        spark = write.query.sparkSession
        if write.table:
            table = spark.catalog.getTable(write.table)
            qualified_name = ".".join([table.catalog, *table.namespace, table.name])
            self.record(qualified_name, write.query, spark.table(write.table).count())
        elif write.path:
            if WRITE_FOLDER not in write.path and not is_step_folder(spark, write.path):
                self.record(table_at(write.path), write.query, None)
        elif lineage := self.tracer.trace_statement(write.query):
            self._store(lineage, spark.table(lineage.table).count())

    def _store(self, lineage: WriteLineage, target_rows: int | None) -> None:
        bucket = zlib.crc32(lineage.table.encode()) % _BUCKETS
        edges_df = create_literal_df(
            self.table.spark, _extract_edges(lineage), _EDGE_SCHEMA
        ).select(
            F.lit(self.table.version() + 1).cast("bigint").alias("run_id"),
            utc_now().alias("run_at"),
            F.current_user().alias("run_by"),
            "*",
            F.lit(target_rows).cast("bigint").alias("target_rows"),
            F.lit(bucket).alias("bucket"),
        )
        partition = {str(bucket)}
        if not self.table.is_blank(partition):
            edges_df = get_latest_records(
                self.table.read(partition).union(edges_df), COLUMN_EDGE, ["run_id"]
            )
        self.table.overwrite(edges_df, partition, rebalance=False)


@contextmanager
def capture_lineage(warehouse: Warehouse) -> Iterator[LineageRecorder]:
    """Capture lineage for writes inside the block to `warehouse` tables, Spark catalog tables and file paths.

    Jobs need no changes and can use `write`, `writeTo` and `spark.sql` as usual.
    """
    recorder = LineageRecorder(warehouse)

    def on_write(write: WriteResult) -> None:
        if write.table is not recorder.table:
            recorder.record(write.table.name, write.query, write.read_back().count())

    warehouse.write_listeners.append(on_write)
    try:
        with (
            watching_steps(
                lambda step: recorder.tracer.see_through(step.query, step.rows)
            ),
            watching_plain_writes(recorder.record_plain),
        ):
            yield recorder
    finally:
        warehouse.write_listeners.remove(on_write)


def _extract_edges(lineage: WriteLineage) -> list[tuple]:
    """Return an edge per source table and per column origin. A write with no source table yields one `LOAD` edge."""
    target, columns, query_lineage = lineage
    kind_by_edge = {(table, None, target, None): None for table in query_lineage.tables}
    for column, origins in zip(columns, query_lineage.columns, strict=True):
        # If several paths link two columns, keep the transform kind that exposes the most source data.
        for origin in sorted(origins, key=lambda origin: -KINDS.index(origin.kind)):
            kind_by_edge[origin.table, origin.column, target, column] = origin.kind
    return [(*edge, kind) for edge, kind in kind_by_edge.items()] or [
        (None, None, target, None, "LOAD")
    ]
