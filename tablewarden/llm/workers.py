"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import math
import os
import re
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.arrays import bounded_slices
from tablewarden.scratch import new_scratch_path, materialize_unless_scan
from tablewarden.sources.files import FileStore

CHUNK_BYTES = 2**18

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, unless it was loaded from a zip Spark already distributes."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        paths = filter(
            None, [sc.environment.get("PYTHONPATH"), str(package_dir.parent)]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    else:
        scratch_dir = new_scratch_path(spark, "code")
        zip_name = f"{package_dir.name}_{uuid.uuid4().hex[:8]}.zip"
        FileStore(spark, scratch_dir).publish(zip_name, _zip_package(package_dir))
        sc.addPyFile(f"{scratch_dir}/{zip_name}")
    _shipped_contexts.add(sc)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF. It is marked nondeterministic only to stop Spark from evaluating it twice."""
    ship_library(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to binary texts, `chunk_bytes` at a time. Longer texts aren't split."""

    def process_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunks(texts, chunk_bytes)]
        )

    return make_arrow_udf(spark, process_in_chunks, return_type)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's stream of Arrow record batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow record batch and flatten the results."""
    return map_partitions(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer `key`. Group size must be bounded.

    Unlike `applyInArrow`, this passes thousands of small groups in a single call.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def broadcast_blocks(
    df: DataFrame, row_size: Column, block_size: int
) -> Iterator[list[Row]]:
    """Collect a lookup table's distinct rows in blocks of about `block_size`, always yielding at least one block."""
    df = materialize_unless_scan(df)
    n_blocks = max(1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / block_size))
    for block_id in range(n_blocks):
        yield df.filter(
            F.pmod(F.xxhash64(*df.columns), F.lit(n_blocks)) == block_id
        ).distinct().collect()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
