"""Read and write directories of JSON Lines files, the format used for ingestion and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablewarden.functions.times import utc_time
from tablewarden.plans.size import input_bytes
from tablewarden.scratch import materialize, make_broadcastable

DEFAULT_FILE_COUNT = 3
BATCH_BYTES = 256 * 2**30
_INPUT_BYTES_PER_FILE = 128 * 2**20
_UNLIMITED_FILE_AGE = "10000000d"


def write_json(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Overwrite `path` with `df` as JSON. Defaults to three output files, or more for large inputs."""
    num_files = num_files or max(
        DEFAULT_FILE_COUNT, input_bytes(df) // _INPUT_BYTES_PER_FILE
    )
    df.repartition(num_files).write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read trusted JSON files with an explicit schema, failing on malformed records."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under `path` as rows of `file_path`, `delivered_at` and `line_text`."""
    return spark.read.text(path, recursiveFileLookup=True).select(_line_columns())


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the same rows as `read_lines`, processing each file once."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .text(path, recursiveFileLookup=True)
        .select(_line_columns())
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int
) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files over a week older than the latest seen."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the same rows as `read_lines`, adding a 1-based `line_no` within each file.

    Large files are split into blocks read by separate tasks. Each task numbers its own lines, and those numbers are
    then offset by the line count of the preceding blocks.
    """
    block_start = F.col("_metadata.file_block_start").alias("block")
    position = F.monotonically_increasing_id()
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = materialize(
        text_df.select(*_line_columns(), block_start, position.alias("position"))
    )
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = lines_df.groupBy("file_path", "block").agg(
        (last_line_no - F.max("position")).alias("shift")
    )
    return lines_df.join(
        make_broadcastable(offsets_df), ["file_path", "block"]
    ).selectExpr(
        "file_path", "position + shift AS line_no", "delivered_at", "line_text"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files under `path` using the `storage_listing` schema, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        F.col("path").alias("entry_path"),
        F.substring_index("path", "/", -1).alias("entry_name"),
        F.col("length").alias("size_bytes"),
        utc_time(F.unix_millis("modificationTime")).alias("modified_at"),
    )


def _line_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_path"),
        utc_time(F.unix_millis("_metadata.file_modification_time")).alias(
            "delivered_at"
        ),
        F.col("value").alias("line_text"),
    ]
