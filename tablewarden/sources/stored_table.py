"""Parquet tables with atomic commits, so that an interrupted job leaves the previous version readable.

Spark can't overwrite a table that it is reading, and an overwrite that fails midway loses both the old and the
new data. Every write therefore goes to a new folder and is committed by a small manifest file, written last,
that lists the folders in the new version:

    <location>/data/_write=v3-1f0c9a2e/[<column>=<value>/][_period=<value>/]part-....parquet
    <location>/versions/3.json

A table supports one writer at a time. Writes never delete files, so a DataFrame keeps reading its original snapshot.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewarden.functions.columns import conform_to_schema
from tablewarden.sources.files import FileStore

_log = logging.getLogger(__name__)

WRITE_COLUMN = "_write"
WRITE_FOLDER = f"data/{WRITE_COLUMN}="
PERIOD_COLUMN = "_period"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition column value as a string. An unpartitioned table has the single partition None.
Partition = str | None


class Batch(NamedTuple):
    """A batch identifier for idempotent writes. A table commits each batch from a source at most once."""

    source: str
    number: int


class FolderMetadata(NamedTuple):
    """The write ID, partition and period encoded in a folder path."""

    write: str
    partition: Partition
    period: str | None


class WriteResult(NamedTuple):
    """A completed write: its source query, and a callable that reads the written rows without recomputing them."""

    table: StoredTable
    query: DataFrame
    read_back: Callable[[], DataFrame]
    is_append: bool = True


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    period: str | None = None
    compacts: bool = False
    sizes: dict[str, tuple[int, int]] = field(default_factory=dict)


class StoredTable:
    """A table at `location`, optionally partitioned by one column. An existing table keeps its partitioning.

    Writes to a partitioned table are rebalanced, so that a small partition gets one file and a large one is split
    across tasks. Pass `rebalance=False` to skip that shuffle when each task holds rows from only a few partitions.

    `period` is a SQL expression used for subpartitioning, such as a row's month. Different periods never share a
    folder, so updating old rows doesn't rewrite newer ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        listeners: Collection[Callable[[WriteResult], None]] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = self.location.rpartition("/")[2]
        self._listeners = listeners
        self._files = FileStore(spark, self.location)
        self._own_folders: set[str] = set()
        current = self._current()
        self.partition_by = current.partition_by if current.number else partition_by
        self.period = current.period

    def exists(self) -> bool:
        return self._files.exists(_get_version_file_path(1))

    def is_blank(self, partitions: Collection[Partition] | None = None) -> bool:
        """Return whether there are no data folders in the table, or in the given partitions."""
        return not self._folders(partitions)

    def create(self, schema: StructType | str) -> StoredTable:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._switch_to(_Version(schema=parsed_schema.toNullable().jsonValue()))
        return self

    def create_as(self, rows: DataFrame) -> StoredTable:
        """Create the table from `rows` if it doesn't exist. An existing table is not refreshed."""
        if not self.exists():
            self.overwrite(rows)
        return self

    def read(
        self, partitions: Collection[Partition] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the current rows, optionally limited to `partitions` and to folders written after `after_version`."""
        folders = [
            folder
            for folder in self._folders(partitions)
            if _parse_folder_version(folder) > after_version
        ]
        return self._rows_in(folders)

    def schema(self) -> StructType:
        schema = self._current().schema
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.location}")
        return StructType.fromJson(schema)

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        widen: bool = False,
        rebalance: bool = True,
    ) -> WriteResult:
        """Append rows by column name. With `widen`, the table evolves to their schema, which may add fields."""
        return self._store(rows if widen else self._conform(rows), [], batch, rebalance)

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch: Batch | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, including its schema, or only the given partitions.

        A listed partition with no data in `rows` ends up empty.
        """
        self._store(
            rows if partitions is None else self._conform(rows),
            self._folders(partitions),
            batch,
            rebalance,
        )

    def rewrite(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the folders containing a row that matches `condition`, applying `transform` to all their rows.

        Every append has its own folder in each partition, so updating old rows leaves newer appends untouched.
        The input is already split by partition, so the write needs no shuffle.
        """
        folders = self._folders()
        if len(folders) > 1:
            matched_df = (
                self.scan(folders)
                .filter(condition)
                .select(self.place_columns())
                .distinct()
            )
            matched_metadata = set(map(tuple, matched_df.collect()))
            folders = [
                folder
                for folder in folders
                if parse_folder_metadata(folder) in matched_metadata
            ]
        transformed_df = self._conform(transform(self._rows_in(folders)))
        if folders:
            self.replace_folders(folders, transformed_df)

    def replace_folders(self, folders: Collection[str], rows: DataFrame) -> None:
        """Replace the given folders with `rows`, without rebalancing."""
        self._store(rows, folders, batch=None, rebalance=False)

    def truncate(self) -> None:
        """Delete all rows in a metadata-only commit."""
        self._switch_to(
            replace(self._current(), schema=self.schema().jsonValue(), folders=[])
        )

    def partitions(self) -> set[Partition]:
        return set(self.layers())

    def layers(self) -> Counter[Partition]:
        """Count the writes that make up each partition."""
        return Counter(
            partition
            for _, partition in {
                parse_folder_metadata(folder)[:2] for folder in self._folders()
            }
        )

    def is_one_write(self) -> bool:
        return (
            len({parse_folder_metadata(folder).write for folder in self._folders()})
            <= 1
        )

    def place_columns(self) -> list[Column]:
        """Return the columns that give the `FolderMetadata` of each row from `scan`."""
        period = F.col(PERIOD_COLUMN) if self.period else F.lit(None).cast("string")
        return [
            F.col(WRITE_COLUMN).alias("write"),
            self.partition_value().alias("partition"),
            period.alias("period"),
        ]

    def partition_value(self) -> Column:
        """Return each row's partition value. As in Spark's partition paths, an empty string is treated as null."""
        value = (F.col(self.partition_by) if self.partition_by else F.lit(None)).cast(
            "string"
        )
        return F.when(value != "", value)

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `rows`."""
        if self.partition_by is None:
            return {None}
        return {
            value
            for (value,) in rows.select(self.partition_value()).distinct().collect()
        }

    def version(self) -> int:
        """Return the current version: the number of commits, including table creation."""
        return self._current().number

    def last_batch(self, source: str) -> int:
        """Return the latest batch number committed from `source`, or -1 if there is none."""
        return self._current().batches.get(source, -1)

    def has_batch(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batch(batch.source)

    def mark_for_compaction(self) -> None:
        """Enable auto-compaction for all later appends, from any session. The table must exist."""
        if not self.compacts():
            self._switch_to(
                replace(
                    self._current(), schema=self.schema().jsonValue(), compacts=True
                )
            )

    def compacts(self) -> bool:
        return self._current().compacts

    def folder_sizes(self) -> dict[str, tuple[int, int]]:
        """Return row and file counts per folder. With auto-compaction, they are cached in the manifest."""
        return self._measured(self._current())

    def file_sizes(self, folders: Collection[str]) -> dict[str, dict[str, int]]:
        """Return the row count of each non-empty file, keyed by folder and then by a path that `scan` accepts."""
        sizes = {name: {} for name in folders}
        folder_by_metadata = {parse_folder_metadata(name): name for name in folders}
        if folders:
            counts_df = (
                self.scan(folders)
                .groupBy(*self.place_columns(), "_metadata.file_name")
                .count()
            )
            for *metadata, file_name, row_count in counts_df.collect():
                folder = folder_by_metadata[FolderMetadata(*metadata)]
                sizes[folder][f"{folder}/{file_name}"] = row_count
        return sizes

    def superseded_folders(self) -> list[str]:
        """List folders left by old versions and interrupted writes. Deleted rows persist until these are removed."""
        active_folders = set(self._folders())
        folders = (
            folder
            for write_folder in self._files.subfolders("data")
            for folder in self._folders_of(f"data/{write_folder}")
        )
        return [
            f"{self.location}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def purge(self) -> None:
        """Delete the superseded folders written by this instance. Folders from other runs are never deleted."""
        superseded = self._own_folders.difference(self._folders())
        for folder in superseded:
            FileStore(self.spark, f"{self.location}/{folder}").remove()
        self._own_folders -= superseded

    def scan(
        self, folders: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given folders or files, adding columns for the write ID and the period, if any."""
        metadata_columns = (
            [WRITE_COLUMN, PERIOD_COLUMN] if self.period else [WRITE_COLUMN]
        )
        schema = StructType(
            [
                *(schema or self.schema()),
                *(StructField(name, StringType()) for name in metadata_columns),
            ]
        )
        if not folders:
            return self.spark.range(0).limit(0).select().to(schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/data"
        )
        return conform_to_schema(
            reader.parquet(*(f"{self.location}/{path}" for path in folders)), schema
        )

    def _rows_in(self, folders: Collection[str]) -> DataFrame:
        return self.scan(folders).drop(WRITE_COLUMN, PERIOD_COLUMN)

    def _store(
        self,
        rows: DataFrame,
        replaced_folders: Collection[str],
        batch: Batch | None,
        rebalance: bool,
    ) -> WriteResult:
        if self.has_batch(batch):
            return WriteResult(self, rows, lambda: rows)
        version = self._current()
        added_folders = self._write_folder(
            rows,
            f"{WRITE_FOLDER}v{version.number + 1}-{uuid.uuid4().hex[:8]}",
            rebalance,
        )
        self._own_folders.update(added_folders)
        version = replace(
            version,
            schema=rows.schema.toNullable().jsonValue(),
            folders=sorted(set(version.folders).difference(replaced_folders))
            + added_folders,
            batches=(
                {**version.batches, batch.source: batch.number}
                if batch
                else version.batches
            ),
        )
        self._switch_to(
            replace(version, sizes=self._measured(version))
            if version.compacts
            else version
        )
        result = WriteResult(
            self,
            rows,
            lambda: self._rows_in(added_folders),
            is_append=not replaced_folders,
        )
        for listener in self._listeners:
            listener(result)
        return result

    def _write_folder(self, rows: DataFrame, folder: str, rebalance: bool) -> list[str]:
        if self.period:
            rows = rows.withColumn(PERIOD_COLUMN, F.expr(self.period))
        if self._levels() and rebalance:
            rows = rows.hint("rebalance", *self._levels())
        rows.write.parquet(
            f"{self.location}/{folder}", partitionBy=self._levels() or None
        )
        return self._folders_of(folder)

    def _levels(self) -> list[str]:
        """Return the partition columns used within each write folder."""
        return [
            name for name in (self.partition_by, self.period and PERIOD_COLUMN) if name
        ]

    def _folders_of(self, write_folder: str) -> list[str]:
        folders = [write_folder]
        for _ in self._levels():
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._files.subfolders(folder)
            ]
        return folders

    def _folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        folders = self._current().folders
        return [
            folder
            for folder in folders
            if partitions is None
            or parse_folder_metadata(folder).partition in partitions
        ]

    def _measured(self, version: _Version) -> dict[str, tuple[int, int]]:
        computed_sizes = {}
        if uncached_folders := [
            folder for folder in version.folders if folder not in version.sizes
        ]:
            df = self.scan(uncached_folders, StructType.fromJson(version.schema))
            sizes_df = df.groupBy(self.place_columns()).agg(
                F.count("*"), F.count_if(F.col("_metadata.row_index") == 0)
            )
            computed_sizes = {row[:3]: row[3:] for row in sizes_df.collect()}
        return {
            folder: version.sizes.get(folder)
            or computed_sizes.get(parse_folder_metadata(folder), (0, 1))
            for folder in version.folders
        }

    def _conform(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return rows
        schema = self.schema()
        if unknown_columns := sorted(set(rows.columns) - set(schema.names)):
            raise ValueError(
                f"Table {self.name} has no columns named {unknown_columns}"
            )
        return conform_to_schema(rows, schema)

    def _current(self) -> _Version:
        """Load the latest manifest. Version numbers are contiguous, so a binary search avoids listing them all."""

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(_get_version_file_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            _Version(
                **json.loads(self._files.read_text(_get_version_file_path(latest)))
            )
            if latest
            else _Version()
        )

    def _switch_to(self, pending: _Version) -> None:
        version = replace(
            pending,
            number=pending.number + 1,
            partition_by=self.partition_by,
            period=self.period,
        )
        self._files.publish(
            _get_version_file_path(version.number), json.dumps(asdict(version)).encode()
        )
        _log.info(
            "Table %s is at version %d, in %d folders",
            self.location,
            version.number,
            len(version.folders),
        )


def parse_folder_metadata(folder: str) -> FolderMetadata:
    values = {
        name: unquote(value)
        for name, _, value in (
            segment.partition("=") for segment in folder.split("/")[1:]
        )
    }
    values = {
        name: None if value == _NULL_PARTITION else value
        for name, value in values.items()
    }
    write_id = values.pop(WRITE_COLUMN)
    period = values.pop(PERIOD_COLUMN, None)
    return FolderMetadata(write_id, next(iter(values.values()), None), period)


def _get_version_file_path(version_number: int) -> str:
    return f"versions/{version_number}.json"


def _parse_folder_version(folder: str) -> int:
    return int(parse_folder_metadata(folder).write[1:].partition("-")[0])
