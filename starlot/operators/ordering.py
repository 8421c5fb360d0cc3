"""Global row numbers, running totals and lead/lag values without a single-partition window.

Rows are range-partitioned, sorted and staged. Staging fixes the partition boundaries, which are
sampled and would change on recomputation. One total per partition is then enough to compute each
partition's offset for the count or sum.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starlot.sources.scratch import stage

ROWS_PER_CHUNK = 1 << 14

_BLOCK, _PLACE = "_block", "_place"
# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    row_number_column: str,
    after: int = 0,
) -> DataFrame:
    """Add a global bigint row number, starting at `after` + 1 and following `order_by`.

    Tied rows are sorted by a single task and numbered in arbitrary order, so end `order_by` with
    a tie-breaker. The result is staged, so reusing it costs only a scan and always gives the same
    row numbers.
    """
    partitioned = _sort_into_partitions(df, order_by)
    return partitioned.select(
        *df.columns, (_global_row_number(partitioned) + after).alias(row_number_column)
    )


def compute_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount_column: str,
    total_column: str,
    row_number_column: str,
) -> tuple[DataFrame, int]:
    """Add a row number and an inclusive running total of the integer `amount_column`.

    Returns the resulting DataFrame and the grand total.
    """
    partitioned = _sort_into_partitions(df, order_by)
    amount_sum = F.sum(coalesce(amount_column, lit(0)))
    running_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(_PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_totals = _aggregate_per_partition(partitioned, amount_sum)
    with_totals = partitioned.select(
        *df.columns,
        _global_row_number(partitioned).alias(row_number_column),
        (_partition_offset(partition_totals) + amount_sum.over(running_window)).alias(
            total_column
        ),
    )
    return with_totals, sum(partition_totals)


def with_adjacent_value(
    df: DataFrame,
    row_number_column: str,
    offset: int,
    value: Column,
    output_column: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add `output_column`: `value` from the next (offset 1) or previous (offset -1) row, or null.

    `row_number_column` must have no gaps. Rows are split into fixed-size chunks, and boundary
    rows are replicated into the adjacent chunk.
    """

    def get_chunk_id(row_number: Column) -> Column:
        return floor(row_number / rows_per_chunk)

    chunk_id = get_chunk_id(col(row_number_column))
    target_chunks = array_distinct(
        array(chunk_id, get_chunk_id(col(row_number_column) - offset))
    )
    chunk_window = Window.partitionBy("_chunk").orderBy(row_number_column)
    return (
        df.withColumn("_chunk", explode(target_chunks))
        .withColumn(output_column, lead(value, offset).over(chunk_window))
        .filter(col("_chunk") == chunk_id)
        .drop("_chunk")
    )


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1
    return stage(
        ordered.withColumns({_BLOCK: spark_partition_id(), _PLACE: local_row_number})
    )


def _global_row_number(partitioned: DataFrame) -> Column:
    if len(partitioned.inputFiles()) == 1:
        # Small inputs, such as most increments, end up in one partition and need no offsets.
        return col(_PLACE)
    return _partition_offset(_aggregate_per_partition(partitioned, count("*"))) + col(
        _PLACE
    )


def _aggregate_per_partition(partitioned: DataFrame, aggregate: Column) -> list[int]:
    """Collect each partition's aggregate in order, at most one value per shuffle partition."""
    totals = dict(partitioned.groupBy(_BLOCK).agg(aggregate).collect())
    return [
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=-1) + 1)
    ]


def _partition_offset(partition_totals: list[int]) -> Column:
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(partition_totals, initial=0)
    )
    return get(expr(f"array({offsets})"), col(_BLOCK))
