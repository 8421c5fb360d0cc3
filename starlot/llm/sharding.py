"""Range-partition a corpus into equal-sized shards by histogram sort, without UDFs.

Split points are computed from keys and sizes only. Each pass counts the exact bytes between probe
keys across all partitions, and refines the ranges where a split point is still too far from its
target. The rows are then shuffled once. See Solomonik and Kale, "Highly Scalable Parallel Sorting"
(2010).
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from starlot.llm.common.columns import (
    optimization_barrier,
    array_literal,
    temp_column_name,
)
from starlot.sources.folders import read_folder
from starlot.sources.scratch import stage, staging_scope

# monotonically_increasing_id() stores the partition ID above a 33-bit row index.
_ROW_INDEX_BITS = 33
# Each range is probed at 256 keys, or at 16 if more than this many ranges are unresolved.
_FEW_RANGES = 1024
# Sorts after every hexadecimal digit.
_HIGH_SENTINEL = "~"


class _KeyRange(NamedTuple):
    """A histogram bin of keys from `low` to `high`, with prefix `probe` and `size` total bytes."""

    probe: str
    low: str
    high: str
    size: int
    below: int


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    order_by: Sequence[Column],
    size_col: Column,
    tolerance: float = 0.002,
    scatter: bool = False,
) -> DataFrame:
    """Write `df` to a new folder partitioned by `shard`, and read it back.

    Rows are sorted by the integer columns `order_by`, nulls first; hash a column for a pseudorandom
    order. Shards are balanced by `size_col`, with null or negative sizes treated as zero. Each
    boundary is within `tolerance` (a fraction of the mean shard size) of its target, or at the
    nearest row if rows are larger than that. Rows that tie on `order_by` stay together unless
    balancing requires a split and they come from different partitions. Small inputs may leave some
    shards empty.

    With `scatter`, `order_by` only determines shard assignment. Each task randomizes its output
    order to spread out duplicate rows. The order is deterministic for the same settings.

    The result adds `shard` and `slot`, the zero-based row index within a shard. In the files,
    `slot` has the same order but contains gaps, because several tasks write a large shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    partitions_per_shard = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    sort_key = concat(*map(_encode_sort_key, [*order_by, spark_partition_id()]))
    weight = greatest(size_col.cast("bigint"), lit(0))
    with staging_scope():
        keys_df = stage(df.select(sort_key.alias("key"), weight.alias("size")))
        split_points = find_split_points(keys_df, num_partitions, tolerance)

    key_col = temp_column_name("key")
    sorted_df = (
        df.withColumn(key_col, sort_key)
        .repartitionById(num_partitions, _bisect_right(split_points, col(key_col)))
        .sortWithinPartitions(key_col)
    )
    if scatter:
        random_key_df = sorted_df.withColumn(
            key_col, xxhash64(monotonically_increasing_id())
        )
        sorted_df = random_key_df.sortWithinPartitions(key_col)
    sharded_df = (
        sorted_df.withColumn(
            "shard", floor(spark_partition_id() / partitions_per_shard).cast("int")
        )
        .withColumn("slot", monotonically_increasing_id())
        .drop(key_col)
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )
    return _apply_part_offsets(
        read_folder(spark, folder, sharded_df.schema),
        num_partitions,
        partitions_per_shard,
    )


def find_split_points(
    keys_df: DataFrame, num_partitions: int, tolerance: float
) -> list[str]:
    """Return the sorted keys that split the rows into partitions of about equal total size.

    `keys_df` should be materialized, with a hexadecimal `key` column and a `size` column.
    """
    min_key, max_key, total_size = keys_df.agg(
        F.min("key"), F.max("key"), F.sum("size")
    ).first()
    if not total_size:
        return []
    max_error = tolerance * total_size / num_partitions
    split_points: list[str] = []
    pending = {
        total_size * i / num_partitions: _KeyRange("", min_key, max_key, total_size, 0)
        for i in range(1, num_partitions)
    }
    while pending:
        histogram = _refine_ranges(
            keys_df, sorted(set(pending.values()), key=lambda r: r.low)
        )
        targets, pending = list(pending), {}
        for target in targets:
            key_range = histogram[
                bisect_right(histogram, target, key=lambda r: r.below) - 1
            ]
            undershoot = target - key_range.below
            overshoot = key_range.below + key_range.size - target
            if (
                min(undershoot, overshoot) <= max_error
                or key_range.low == key_range.high
            ):
                split_points.append(
                    key_range.probe
                    if undershoot <= overshoot
                    else key_range.probe + _HIGH_SENTINEL
                )
            else:
                pending[target] = key_range
    return sorted(split_points)


def _refine_ranges(keys_df: DataFrame, ranges: list[_KeyRange]) -> list[_KeyRange]:
    """Split each range on the digits after its common prefix, and sum the bytes per subrange."""
    extra_digits = 2 if len(ranges) <= _FEW_RANGES else 1
    prefix_lengths = [len(commonprefix([r.low, r.high])) + extra_digits for r in ranges]
    upper_bounds = array_literal([r.high for r in ranges], "string")
    range_index = _bisect_right([r.low for r in ranges], col("key")) - 1
    probe = left("key", get(array_literal(prefix_lengths, "int"), "number"))
    histogram_df = (
        keys_df.withColumn("number", optimization_barrier(range_index))
        .filter(col("key") <= get(upper_bounds, "number"))
        .groupBy("number", probe)
        .agg(F.min("key"), F.max("key"), F.sum("size"))
    )
    histogram = []
    for index, subranges in groupby(
        sorted(histogram_df.collect()), key=lambda row: row.number
    ):
        cumulative_size = ranges[index].below
        for row in subranges:
            histogram.append(_KeyRange(*row[1:], cumulative_size))
            cumulative_size += histogram[-1].size
    return histogram


def _encode_sort_key(number: Column) -> Column:
    """Encode an integer as a fixed-width, order-preserving hex string, with nulls first."""
    digits = lpad(F.hex(number.cast("bigint").bitwiseXOR(-(1 << 63))), 16, "0")
    return coalesce(concat(lit("1"), digits), lit("0" * 17))


def _bisect_right(bounds: list[str], key: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `key`, using binary search."""
    bounds_array = array_literal(bounds, "string")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds_array, count + step - 1) <= key, count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def _apply_part_offsets(
    df: DataFrame, num_partitions: int, partitions_per_shard: int
) -> DataFrame:
    """Make `slot` contiguous within each shard by adding the row counts of earlier partitions."""
    partition_id = shiftright("slot", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(df.groupBy(partition_id).count().collect())
    offsets = [0] * num_partitions
    for i in range(num_partitions):
        if i % partitions_per_shard:
            offsets[i] = offsets[i - 1] + row_counts.get(i - 1, 0)
    row_index = col("slot").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return df.withColumn(
        "slot", get(array_literal(offsets, "bigint"), partition_id) + row_index
    )
