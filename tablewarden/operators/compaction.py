"""Compact the small files that frequent appends create in a stored table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.columns import column_at
from tablewarden.session import session_settings
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.stored_table import (
    PERIOD_COLUMN,
    WRITE_COLUMN,
    StoredTable,
    WriteResult,
    parse_folder_metadata,
)

TARGET_ROWS = 1_000_000
# Maximum number of small files (under half the target) per partition of a table with auto-compaction enabled.
MAX_SMALL_FILES = 3
# Below this row count, a shuffle is cheaper than planning a dedicated scan.
_DEDICATED_SCAN_ROWS = 25_000
# Caps dedicated scans per write to keep the query plan small. The remaining partitions are shuffled.
_MOST_SCANS = 512
# Whole files are bin-packed only if no output file exceeds the target by more than this factor.
_OVERSIZE_FACTOR = 1.5


class _CompactionGroup(NamedTuple):
    """The folders to compact for one partition and period, with their row count and required output file count."""

    folders: tuple[str, ...]
    rows: int
    needed: int


def opens_file(table: StoredTable) -> Column:
    """Return a boolean column that is true for the first row of each of the table's files."""
    return F.lit(False) if table.is_blank() else F.col("_metadata.row_index") == 0


def file_counts(table: StoredTable) -> DataFrame:
    """Scan storage to compute `row_count` and `files` per partition. An unpartitioned table yields one row."""
    partition_columns = [table.partition_by] if table.partition_by else []
    df = table.read().select(*partition_columns, opens_file(table).alias("opens_file"))
    return df.groupBy(*partition_columns).agg(
        F.count("*").alias("row_count"), F.count_if("opens_file").alias("files")
    )


def compact(
    table: StoredTable, target_rows: int = TARGET_ROWS, slack: float = 1.0
) -> None:
    """Rewrite partitions that have too many files for their row count into files of about `target_rows` rows.

    Each output file is written by its own task, so a large partition is rewritten in parallel. Partitions with at
    most `slack` times the required file count are skipped; frequent jobs should allow several times that count.
    """
    _compact_folders(
        table,
        table.folder_sizes(),
        target_rows,
        lambda num_files, target_files: num_files > target_files * slack,
    )


def compact_after_append(write: WriteResult) -> None:
    """Compact partitions with too many small files after an append, if the table has auto-compaction enabled.

    Folders averaging at least half the target rows per file are skipped, so cost scales with appends, not table size.
    """
    if write.is_append and write.table.compacts():
        sizes = write.table.folder_sizes().items()
        candidate_sizes = {
            name: (num_rows, num_files)
            for name, (num_rows, num_files) in sizes
            if 2 * num_rows < num_files * TARGET_ROWS
        }
        _compact_folders(
            write.table,
            candidate_sizes,
            TARGET_ROWS,
            lambda num_files, _: num_files > MAX_SMALL_FILES,
        )


def _compact_folders(
    table: StoredTable,
    sizes: Mapping[str, tuple[int, int]],
    target_rows: int,
    should_compact: Callable[[int, int], bool],
) -> None:
    """Group folders by partition and period, and rewrite each group if `should_compact(num_files, target_files)`."""
    folders_by_partition = defaultdict(list)
    for name in sizes:
        folders_by_partition[parse_folder_metadata(name)[1:]].append(name)
    groups = []
    for folders in folders_by_partition.values():
        num_rows, num_files = map(sum, zip(*map(sizes.get, folders), strict=True))
        if should_compact(
            num_files, target_files := max(1, -(-num_rows // target_rows))
        ):
            groups.append(_CompactionGroup(tuple(folders), num_rows, target_files))
    if not groups:
        return
    bins_by_group = _bin_pack_files(table, groups, target_rows)
    schema = table.schema()
    dfs = [
        table.scan(paths, schema).coalesce(1)
        for bins in bins_by_group.values()
        for paths in bins
    ]
    dfs = [df.drop(WRITE_COLUMN, PERIOD_COLUMN) for df in dfs]
    if groups_to_shuffle := [group for group in groups if group not in bins_by_group]:
        dfs.append(_repartition_groups(table, groups_to_shuffle))
    # By default, Spark would run a union of single-partition DataFrames as one task.
    with session_settings(table.spark, {"spark.sql.unionOutputPartitioning": "false"}):
        table.replace_folders(_folders_of(groups), reduce(DataFrame.union, dfs))


def _bin_pack_files(
    table: StoredTable, groups: Sequence[_CompactionGroup], target_rows: int
) -> dict[_CompactionGroup, list[list[str]]]:
    """Pack files or whole folders into one bin per output file, for the groups that need no shuffle.

    Shuffled rows take several times the space of stored rows, so each write task reads its own bin directly.
    """
    selected_groups, num_scans = [], 0
    for group in sorted(groups, key=lambda group: -group.rows):
        if (
            group.rows >= _DEDICATED_SCAN_ROWS * group.needed
            and num_scans + group.needed <= _MOST_SCANS
        ):
            selected_groups.append(group)
            num_scans += group.needed
    bins_by_group = {
        group: [list(group.folders)] for group in selected_groups if group.needed == 1
    }
    multi_bin_groups = [group for group in selected_groups if group.needed > 1]
    file_sizes = table.file_sizes(_folders_of(multi_bin_groups))
    for group in multi_bin_groups:
        files = [
            (num_rows, name)
            for folder in group.folders
            for name, num_rows in file_sizes[folder].items()
        ]
        bins = [[] for _ in range(group.needed)]
        bin_sizes = [0] * group.needed
        for num_rows, name in sorted(files, reverse=True):
            smallest_index = bin_sizes.index(min(bin_sizes))
            bins[smallest_index].append(name)
            bin_sizes[smallest_index] += num_rows
        if all(bins) and max(bin_sizes) <= _OVERSIZE_FACTOR * target_rows:
            bins_by_group[group] = bins
    return bins_by_group


def _repartition_groups(
    table: StoredTable, groups: Sequence[_CompactionGroup]
) -> DataFrame:
    """Shuffle the rows of `groups` into one Spark partition per output file."""
    # The lookup has one row per table partition, so it is bounded by the number of entries in the table's pointer file.
    task_offsets = zip(
        groups, accumulate(group.needed for group in groups), strict=True
    )
    task_ranges = create_literal_df(
        table.spark,
        [
            (*parse_folder_metadata(group.folders[0])[1:], group.needed, end_offset)
            for group, end_offset in task_offsets
        ],
        "home string, home_period string, files int, tasks_so_far int",
    )
    source_df = table.scan(_folders_of(groups))
    row_struct = F.struct(
        *map(column_at, source_df.drop(WRITE_COLUMN, PERIOD_COLUMN).columns)
    )
    position = F.hash("_metadata.file_path") + F.col("_metadata.row_index")
    packed_df = source_df.select(
        row_struct.alias("row"), position.alias("position"), *table.place_columns()
    )
    joined_df = packed_df.join(
        F.broadcast(task_ranges),
        F.expr("home <=> partition AND home_period <=> period"),
    )
    partition_id = F.expr("int(tasks_so_far - 1 - pmod(position, files))")
    return joined_df.repartitionById(
        sum(group.needed for group in groups), partition_id
    ).select("row.*")


def _folders_of(groups: Sequence[_CompactionGroup]) -> list[str]:
    return [name for group in groups for name in group.folders]
