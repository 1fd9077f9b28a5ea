"""UPDATE, DELETE and MERGE for Parquet tables, which Spark doesn't support natively.

Each operation has a DataFrame transformation and a function that applies it to a stored table, rewriting only
the affected directories. As in SQL, a null condition selects no rows and a null key never matches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.columns import conform_to_schema
from tablewarden.operators.joins import skew_join
from tablewarden.plans.size import fits_broadcast
from tablewarden.sources.stored_table import Batch, StoredTable

MAX_LAYERS = 32


def updated(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows matching `condition`. The condition and values are evaluated on the original row."""
    if unknown_cols := sorted(set(values) - set(rows.columns)):
        raise ValueError(f"There are no columns named {unknown_cols}")
    update_exprs = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return conform_to_schema(rows.withColumns(update_exprs), rows.schema)


def drop_matching_rows(rows: DataFrame, condition: Column) -> DataFrame:
    """Return the rows for which `condition` is false or null."""
    return rows.filter(~condition.eqNullSafe(True))


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target, preserving duplicates."""
    target_keys = target.select(*keys)
    if not fits_broadcast(target_keys) and fits_broadcast(source):
        # Prefilter with the small source to avoid shuffling every key of a large target.
        target_keys = target_keys.join(F.broadcast(source), list(keys), "semi")
    return skew_join(source, target_keys.distinct(), keys, "anti").select(
        source.columns
    )


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matched target rows from the source and insert unmatched source rows.

    Adds an `outcome` column set to `updated`, `inserted` or `kept`. Duplicate target keys are preserved.
    The job fails if multiple source rows match the same target row, since the update would be ambiguous.
    """
    value_cols = [name for name in target.columns if name not in keys]
    updates = source.groupBy(*keys).agg(
        F.count("*").alias("_sources"), F.first(F.struct(*value_cols)).alias("_new")
    )
    ambiguous_match_error = F.raise_error(
        "Several source rows match the same target row"
    )
    is_matched = F.when(F.col("_sources") > 1, ambiguous_match_error).otherwise(
        F.col("_sources").isNotNull()
    )
    existing = skew_join(target, updates, keys, "left").withColumns(
        {
            **{
                name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
                for name in value_cols
            },
            "outcome": F.when(is_matched, "updated").otherwise("kept"),
        }
    )
    inserted = find_unmatched_rows(source, target, keys).withColumn(
        "outcome", F.lit("inserted")
    )
    return existing.select(*target.columns, "outcome").union(
        inserted.select(*target.columns, "outcome")
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Uses an aggregate, not a window, to reduce hot keys map-side."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(rows.columns)


def update_where(
    table: StoredTable, condition: Column, values: Mapping[str, Column]
) -> None:
    table.rewrite(condition, lambda rows: updated(rows, condition, values))


def delete_where(table: StoredTable, condition: Column) -> None:
    table.rewrite(condition, lambda rows: drop_matching_rows(rows, condition))


def insert_missing(table: StoredTable, source: DataFrame, keys: Sequence[str]) -> None:
    """Append source rows whose key is not yet in the table, without rewriting existing rows."""
    table.append(
        source if table.is_blank() else find_unmatched_rows(source, table.read(), keys)
    )


def upsert(table: StoredTable, source: DataFrame, keys: Sequence[str]) -> None:
    """Merge the source into the table. In a partitioned table, a row's key must determine its partition."""
    if table.is_blank():
        table.append(source)
    else:
        partitions = table.partitions_of(source)
        table.overwrite(
            merge_rows(table.read(partitions), source, keys).drop("outcome"), partitions
        )


def update_incremental_aggregates(
    table: StoredTable,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch,
) -> None:
    """Incrementally update an aggregate table with new rows. Read it with `read_incremental_aggregates`.

    `combine` must reduce its input to one row per key and preserve the schema, so that its output can be
    re-aggregated with new rows. A row's key must determine its partition.

    Each batch is written as a separate layer. A partition is compacted only once it has `MAX_LAYERS` layers.
    """
    partitions_to_compact = {
        partition
        for partition, num_layers in table.layers().items()
        if num_layers >= MAX_LAYERS
    }
    table.overwrite(
        combine(
            rows.unionByName(table.read(partitions_to_compact))
            if partitions_to_compact
            else rows
        ),
        partitions_to_compact,
        batch,
    )


def read_incremental_aggregates(
    table: StoredTable, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return table.read() if table.is_one_write() else combine(table.read())
