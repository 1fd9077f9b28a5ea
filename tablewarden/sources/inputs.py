"""Inputs for the built-in jobs, stored under a single data directory.

    <table>.parquet     one Parquet file or directory for each table in `schemas.INPUT_TABLES`
    landing/<feed>/     the JSON files delivered by a feed

A feed with no landing directory falls back to the `landing_lines` table, which has one row per delivered line.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.schemas import INPUT_TABLES
from tablewarden.sources.files import FileStore
from tablewarden.sources.json_folder import (
    BATCH_BYTES,
    create_file_stream_reader,
    read_lines,
    read_numbered_lines,
    stream_lines,
)


class ParquetSource(NamedTuple):
    """The path and schema of an input table, so that a view can resolve it later."""

    path: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


class Inputs:
    """Reads a data directory's landing files and its input tables, using their declared schemas.

    Streaming reads split a backlog into micro-batches of about `batch_bytes`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._batch_bytes = batch_bytes

    def read(self, table: str) -> DataFrame:
        return self.source(table).read(self._spark)

    def source(self, table: str) -> ParquetSource:
        return ParquetSource(f"{self._data_dir}/{table}.parquet", INPUT_TABLES[table])

    def stream(self, table: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = create_file_stream_reader(self._spark, self._batch_bytes).schema(
            INPUT_TABLES[table]
        )
        # The braces make the path a glob, which lets the file stream source read either a single file or a directory.
        return reader.parquet(f"{self._data_dir}/{{{table}.parquet}}")

    def feed(self, name: str) -> FolderFeed | TableFeed:
        """Return a feed reader that produces `file_path`, `delivered_at` and `line_text` columns."""
        if FileStore(self._spark, self._data_dir).exists(f"landing/{name}"):
            return FolderFeed(
                self._spark, f"{self._data_dir}/landing/{name}", self._batch_bytes
            )
        return TableFeed(self, name)


class FolderFeed:
    """A feed backed by files in a landing directory."""

    def __init__(self, spark: SparkSession, landing_dir: str, batch_bytes: int):
        self._spark = spark
        self._folder = landing_dir
        self._batch_bytes = batch_bytes

    def read(self) -> DataFrame:
        return read_lines(self._spark, self._folder)

    def read_numbered(self) -> DataFrame:
        """Read the feed with an additional `line_no` column."""
        return read_numbered_lines(self._spark, self._folder)

    def stream(self) -> DataFrame:
        return stream_lines(self._spark, self._folder, self._batch_bytes)

    def whole_files(self) -> DataFrame:
        """Read without splitting files across batches. Streaming is cheapest because it skips processed files."""
        return self.stream()


class TableFeed:
    """A feed backed by the `landing_lines` table."""

    def __init__(self, inputs: Inputs, name: str):
        self._inputs = inputs
        self._is_own = F.col("feed") == name

    def read(self) -> DataFrame:
        return self._inputs.read("landing_lines").filter(self._is_own).drop("feed")

    def read_numbered(self) -> DataFrame:
        return self.read()

    def stream(self) -> DataFrame:
        return self._inputs.stream("landing_lines").filter(self._is_own).drop("feed")

    def whole_files(self) -> DataFrame:
        """Read all lines in one batch, since streaming the table could split a delivered file across micro-batches."""
        return self.read()
