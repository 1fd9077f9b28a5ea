"""Streaming access control: current permissions from a change feed, and delivery of masked customer records."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.governed import Source, read_source
from tablewarden.access.permissions import PERMISSION_COLUMNS, latest_changes
from tablewarden.access.views import masked_customers
from tablewarden.customers.masking import masked_columns
from tablewarden.operators.mutations import (
    update_incremental_aggregates,
    read_incremental_aggregates,
)
from tablewarden.sources.stored_table import Batch, StoredTable
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming.runner import run_batches

# Number of hash buckets. Delta layers are compacted per bucket.
PERMISSION_BUCKETS = 16


def get_rejected_changes_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("current_permissions_rejected")


def maintain_current_permissions(
    warehouse: Warehouse, permission_feed: DataFrame
) -> DataFrame:
    """Maintain and return each analyst's latest change. A batch writes its own changes, not the whole table."""
    bucket = F.pmod(F.xxhash64("analyst_email"), F.lit(PERMISSION_BUCKETS)).alias(
        "bucket"
    )
    changes = permission_feed.select(
        *PERMISSION_COLUMNS, "changed_at", "change_id", bucket
    )
    table = warehouse.table("current_permissions", partition_by="bucket").create(
        changes.schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        get_rejected_changes_table(warehouse).append(
            batch_df.filter(F.col("analyst_email").isNull()).drop("bucket"), batch
        )
        update_incremental_aggregates(table, batch_df, latest_changes, batch)

    run_batches(changes, warehouse.checkpoint(table.name), process_batch)
    return read_incremental_aggregates(table, latest_changes).drop("bucket")


def get_reader_table_name(reader: str) -> str:
    return f"customers_for_{hashlib.sha256(reader.encode()).hexdigest()[:16]}"


def append_masked_customers(
    warehouse: Warehouse, customers: DataFrame, permissions: Source, reader: str
) -> DataFrame:
    """Append the masked view of a customer stream to the reader's own table, and return the table.

    If `permissions` is a stored table, it is reloaded for every batch, so changes take effect in the next batch.
    """
    table = warehouse.table(get_reader_table_name(reader)).create(
        customers.select(masked_columns()).schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(
            masked_customers(
                batch_df, read_source(warehouse.spark, permissions), reader
            ),
            batch,
        )

    run_batches(
        customers.drop("address"), warehouse.checkpoint(table.name), process_batch
    )
    return table.read()
