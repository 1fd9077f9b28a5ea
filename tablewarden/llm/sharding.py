"""Size-balanced sharding using sample-based range partitioning.

Records are ordered by a key and split into ranges at the quantiles of a size-weighted sample of keys. Range sizes are
then computed exactly, and oversized ranges are resampled and split again. Consecutive ranges are grouped into shards.
Tasks sort individual ranges rather than whole shards, so shards can be arbitrarily large.

Only the split points and one row of totals per range are collected and broadcast. There are about
`num_shards * ranges_per_shard` ranges, or one per 512 MiB, whichever is greater.
"""

from __future__ import annotations

from collections import Counter
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tablewarden.functions.draws import DEFAULT_SEED
from tablewarden.llm.columns import uniform, unique_column_name, utf8
from tablewarden.scratch import materialize, materialize_unless_scan
from tablewarden.sources.literals import create_literal_df

_MAX_RANGE_BYTES = 512 * 2**20
_SAMPLES_PER_RANGE = 24
# Maximum splits per range in one round. This bounds the size of the sample that a single task sorts.
_MAX_SPLIT_POINTS = 2048
# A range that is still oversized after this many rounds most likely contains exact duplicate rows.
_ROUNDS_BY_VALUE = 3


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
    ranges_per_shard: int = 128,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `df` with `size`, a zero-based `shard`, and `slot`, a gapless zero-based position within the shard.

    A row's size is the UTF-8 length of its text plus one byte for a separator; null text is treated as empty. Shards
    and slots are ordered by `key` (a number or short string, nulls first), or by a seeded hash by default. A shard's
    size differs from the mean by at most `2 / ranges_per_shard` of the mean plus the largest row. Rows with equal keys
    are adjacent. They stay in one shard if they fit well within that tolerance; otherwise they are split at shard
    boundaries, even if they are exact duplicates. Small inputs may leave some shards empty.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range for each")
    row_hash = F.xxhash64(F.lit(seed), id_column, text_column)
    sort_key = F.struct(
        (row_hash if key is None else key).alias("key"),
        row_hash.alias("identity"),
        F.lit(0).cast("long").alias("copy"),
    )
    size = F.length(utf8(text_column)).cast("long") + 1
    records_df = materialize_unless_scan(df).select(
        F.struct("*").alias("row"), sort_key.alias("place"), size.alias("size")
    )
    records_df, range_stats = _partition_by_range(
        records_df, num_shards * ranges_per_shard, seed
    )

    assignments_df = create_literal_df(
        df.sparkSession,
        _assign_ranges_to_shards(range_stats, num_shards),
        "range int, shard int, first_slot bigint",
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("place"))
        - 1
    )
    columns = [
        F.col("row")[name].alias(name)
        for name in df.drop("size", "shard", "slot").columns
    ]
    return records_df.join(F.broadcast(assignments_df), "range").select(
        *columns, "size", "shard", slot.alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, one file per `shard=N/part=M`, sorted by slot."""
    part_column = unique_column_name(sharded_df, "part")
    parts_df = sharded_df.withColumn(
        part_column, F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", part_column)
    parts_df.sortWithinPartitions("shard", part_column, "slot").write.partitionBy(
        "shard", part_column
    ).parquet(path)


class _RangeBoundaries:
    """Sorted split points. Range `i` starts at the `i`-th split point; range 0 covers everything before the first."""

    def __init__(self, sort_key_type: DataType):
        self._type = ArrayType(sort_key_type)
        self._json, self._count = "[]", 0

    def add(self, splits_df: DataFrame) -> None:
        merged = F.sort_array(F.concat(self._array(), F.collect_list("place")))
        self._json, self._count = (
            splits_df.agg(merged.alias("all"))
            .select(F.to_json("all"), F.size("all"))
            .first()
        )

    def range_of(self, sort_key: Column) -> Column:
        """Return the number of split points less than or equal to `sort_key`, using binary search."""
        steps = F.array(
            *(F.lit(2**bit) for bit in range(self._count.bit_length(), -1, -1))
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self._array(), index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        return F.coalesce(F.aggregate(steps, F.lit(0), advance), F.lit(0))

    def _array(self) -> Column:
        return F.from_json(F.lit(self._json), self._type)


def _partition_by_range(
    records_df: DataFrame, target_ranges: int, seed: int
) -> tuple[DataFrame, list[Row]]:
    """Split until no range is oversized, then return `records_df` with a `range` column and the sorted range totals."""
    sizes_df = materialize(records_df.drop("row"))
    boundaries = _RangeBoundaries(records_df.schema["place"].dataType)
    aggs = (
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
    )
    for iteration in count():
        range_id = boundaries.range_of(F.col("place"))
        range_stats = sorted(
            sizes_df.groupBy(range_id.alias("range")).agg(*aggs).collect()
        )
        target_bytes = min(
            sum(stats.bytes for stats in range_stats) / target_ranges, _MAX_RANGE_BYTES
        )
        max_row_bytes = max((stats.largest for stats in range_stats), default=0)
        oversized = [
            stats
            for stats in range_stats
            if stats.bytes > 2 * target_bytes + max_row_bytes
        ]
        if not oversized:
            return records_df.withColumn("range", range_id), range_stats
        if iteration == _ROUNDS_BY_VALUE:
            # The ids that break ties between duplicates are only stable once materialized with the rows.
            unique_sort_key = F.col("place").withField(
                "copy", F.monotonically_increasing_id()
            )
            records_df = materialize(records_df.withColumn("place", unique_sort_key))
            sizes_df = records_df.drop("row")
        intervals = [
            (
                stats.range,
                max(target_bytes, stats.bytes / _MAX_SPLIT_POINTS) / _SAMPLES_PER_RANGE,
            )
            for stats in oversized
        ]
        intervals_df = F.broadcast(
            create_literal_df(
                records_df.sparkSession, intervals, "range int, bytes_per_sample double"
            )
        )
        oversized_df = sizes_df.withColumn("range", range_id).join(
            intervals_df, "range"
        )
        boundaries.add(
            _sample_split_points(
                oversized_df, target_bytes + max_row_bytes, seed + iteration
            )
        )


def _sample_split_points(
    sizes_df: DataFrame, hot_key_bytes: float, seed: int
) -> DataFrame:
    """Return split points that evenly divide a size-weighted sample of each range.

    Rows with the same key are split only if their estimated total size exceeds `hot_key_bytes`.
    """
    sort_key = F.col("place")
    expected_hits = F.col("size") / F.col("bytes_per_sample")
    sample_df = sizes_df.filter(uniform(seed, sort_key) < expected_hits).distinct()
    sample_df = sample_df.withColumn("hits", F.greatest(expected_hits, F.lit(1.0)))
    key_window = (
        Window.partitionBy("range")
        .orderBy(sort_key["key"])
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_hot_key = (
        F.sum("hits").over(key_window) * F.col("bytes_per_sample") > hot_key_bytes
    )
    key_lower_bound = sort_key.withField("identity", F.lit(-(2**63))).withField(
        "copy", F.lit(0).cast("long")
    )
    candidates_df = sample_df.withColumn(
        "place", F.when(is_hot_key, sort_key).otherwise(key_lower_bound)
    )
    weighted_df = candidates_df.groupBy("range", "place").agg(
        F.sum("hits").alias("hits")
    )
    range_window = Window.partitionBy("range").orderBy("place")
    bucket = F.floor(
        (F.sum("hits").over(range_window) - F.col("hits") / 2) / _SAMPLES_PER_RANGE
    )
    bucketed_df = weighted_df.withColumn("part", bucket).withColumn(
        "previous", F.lag("part").over(range_window)
    )
    return bucketed_df.filter(F.col("part") > F.col("previous")).select("place")


def _assign_ranges_to_shards(
    range_stats: list[Row], num_shards: int
) -> list[tuple[int, int, int]]:
    """Assign each range to the shard containing its byte midpoint and return (range, shard, first slot) tuples."""
    total_bytes = sum(stats.bytes for stats in range_stats)
    assignments = []
    byte_offset = 0
    shard_row_counts = Counter()
    for stats in range_stats:
        shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
        assignments.append((stats.range, shard, shard_row_counts[shard]))
        byte_offset += stats.bytes
        shard_row_counts[shard] += stats.rows
    return assignments
