"""Exact medians of groups that are too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log1p, signum

from starlot.operators.joins import lookup_join
from starlot.operators.ordering import with_row_number
from starlot.sources.scratch import stage

# Bins are 0.4% wide, so fewer than 400,000 of them cover the full range of doubles.
BINS_PER_LOG_UNIT = 256


def with_group_median(
    df: DataFrame, group_column: str, value_column: str, id_column: str
) -> DataFrame:
    """Add `group_size` and `group_median`, averaging the two middle values of even-sized groups.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This uses
    a histogram to find the bins that contain the median, runs a distributed sort on only those
    rows, and selects the middle ones by row number.
    `id_column` breaks ties between equal values. The group, value and id must all be non-null.
    """
    staged = stage(df)
    log_value = signum(value_column) * log1p(F.abs(value_column))
    binned = staged.withColumn("_bin", floor(log_value * BINS_PER_LOG_UNIT))
    candidates = (
        lookup_join(
            binned,
            stage(_find_median_bins(binned, group_column)),
            group_column,
            "inner",
            skewed_like=staged,
        )
        .filter(col("_bin").between(col("_low_bin"), col("_high_bin")))
        .select(group_column, value_column, id_column, "group_size", "_below")
    )
    ranked = with_row_number(
        candidates, [group_column, value_column, id_column], "_rank"
    )
    min_ranks = ranked.groupBy(group_column).agg(F.min("_rank").alias("_first"))
    rows_before = col("_below") + col("_rank") - col("_first")
    rows_after = col("group_size") - 1 - rows_before
    medians = (
        lookup_join(ranked, min_ranks, group_column, skewed_like=ranked)
        .filter(F.abs(rows_before - rows_after) <= 1)
        .groupBy(group_column, "group_size")
        .agg(avg(value_column).alias("group_median"))
    )
    return lookup_join(staged, stage(medians), group_column, skewed_like=staged)


def _find_median_bins(binned: DataFrame, group_column: str) -> DataFrame:
    """Return the bins of each group's two middle rows, and the row count below those bins."""
    group_window = Window.partitionBy(group_column)
    rows_below = col("_below")
    group_size = col("group_size")
    return (
        binned.groupBy(group_column, "_bin")
        .agg(count("*").alias("_rows"))
        .withColumn("group_size", F.sum("_rows").over(group_window))
        .withColumn(
            "_below", F.sum("_rows").over(group_window.orderBy("_bin")) - col("_rows")
        )
        .filter(
            (2 * rows_below <= group_size)
            & (group_size <= 2 * (rows_below + col("_rows")))
        )
        .groupBy(group_column, "group_size")
        .agg(
            F.min("_bin").alias("_low_bin"),
            F.max("_bin").alias("_high_bin"),
            F.min("_below").alias("_below"),
        )
    )
