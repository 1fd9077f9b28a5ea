"""Partitioning helpers that provide enough parallelism to use all cores and keep each task's input small."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from tablewarden.plans.size import input_bytes, is_scan
from tablewarden.session import (
    get_advisory_partition_bytes,
    session_settings,
    get_shuffle_partitions,
)

# A file of up to this size may be a single row group, which can't be split across tasks.
_SPLIT_BYTES = 128 * 2**20
# Rows take up many times their on-disk or shuffle size in an aggregation hash table.
_AGGREGATED_BYTES = 16 * 2**20
# Spark's default size estimate for non-file sources of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition `rows` evenly across the cluster. A scan with at least one split per core is returned unchanged."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if input_bytes(rows) < num_cores * _SPLIT_BYTES:
        return rows.repartition(num_cores)
    return rows if is_scan(rows) else rows.repartition(get_shuffle_partitions(spark))


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the input size of `rows`, never below the session setting.

    Intended for high-cardinality aggregations that retain most rows. AQE coalesces only small partitions.
    """
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    required_partitions = (
        size_bytes // _AGGREGATED_BYTES if size_bytes < _UNKNOWN_BYTES else 0
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(required_partitions, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(_AGGREGATED_BYTES, get_advisory_partition_bytes(spark))
        ),
    }
    return session_settings(spark, settings)
