"""Gaps and islands: find runs of consecutive equal values per key, for histories of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starlot.operators.joins import lookup_join
from starlot.operators.ordering import (
    with_row_number,
    compute_running_total,
    with_adjacent_value,
)
from starlot.sources.scratch import stage

# Approximate number of rows sorted per task, regardless of the total history size.
ROWS_PER_TASK = 250_000


def compute_value_runs(
    rows: DataFrame, key: str, value: str, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per run: key, `version_no`, value, `valid_from`, `valid_to` and `row_count`.

    `order_by` must be unique within a key, and its first column supplies the validity timestamps.
    Neither that column nor the key may be null. A window partitioned by key would send all rows
    of a hot key to one task. Instead, each task collapses its own range of the history into
    partial runs, and only those are numbered globally and compared with their neighbours.
    """
    partial_runs, total_rows = compute_running_total(
        _compute_partial_runs(rows, key, value, order_by),
        ["_start"],
        "_rows",
        "_rows_so_far",
        "_piece_no",
    )
    key_value = struct(key, value)
    run_starts = (
        with_adjacent_value(partial_runs, "_piece_no", -1, key_value, "_previous")
        .filter(~key_value.eqNullSafe(col("_previous")))
        .select(
            key,
            value,
            "valid_from",
            (col("_rows_so_far") - col("_rows")).alias("_offset"),
        )
    )
    runs = with_row_number(run_starts, ["_offset"], "_run_no")
    first_runs = runs.groupBy(key).agg(F.min("_run_no").alias("_first_run_no"))
    runs_with_next = with_adjacent_value(
        runs, "_run_no", 1, struct(key, "valid_from", "_offset"), "_next"
    )
    end_offset = coalesce("_next._offset", lit(total_rows))
    return lookup_join(runs_with_next, first_runs, key, skewed_like=runs).select(
        key,
        (col("_run_no") - col("_first_run_no") + 1).alias("version_no"),
        value,
        "valid_from",
        when(col(f"_next.{key}") == col(key), col("_next.valid_from")).alias(
            "valid_to"
        ),
        (end_offset - col("_offset")).alias("row_count"),
    )


def _compute_partial_runs(
    rows: DataFrame, key: str, value: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the runs split at partition boundaries, with `_start` as their sort key.

    When a partition in history order is re-sorted by value, the rows of a run stay contiguous.
    They all shift by the same offset, which distinguishes them from other runs of that value.
    """
    # Keys only need to be clustered, not ordered, and a leading hash speeds up both sorts.
    sort_cols = [F.hash(key), key, *order_by]
    # Stage the rows so they are computed once for the count, the range bounds and the sort.
    rows = stage(rows.select(*dict.fromkeys([key, value, *order_by])))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartitionByRange(
            max(math.ceil(rows.count() / ROWS_PER_TASK), parallelism), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select(key, value, order_by[0], monotonically_increasing_id().alias("_place"))
        .sortWithinPartitions(F.hash(key, value), key, value, "_place")
        .withColumn("_moved_by", monotonically_increasing_id() - col("_place"))
        .groupBy(key, value, spark_partition_id(), "_moved_by")
        .agg(
            F.min("_place").alias("_start"),
            F.min(order_by[0]).alias("valid_from"),
            count("*").alias("_rows"),
        )
        .select(key, value, "valid_from", "_start", "_rows")
    )
