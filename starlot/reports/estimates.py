"""Approximate aggregates that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from starlot.functions.sales import (
    has_valid_price,
    model_category,
    explode_dimensions,
    unit_price,
)
from starlot.operators.dedupe import current_sales
from starlot.star import MEASURES, Dimension

# 2^15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15
PRICE_QUANTILES = {
    "price_p10": 0.1,
    "price_p50": 0.5,
    "price_p90": 0.9,
    "price_p99": 0.99,
}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def build_distinct_sketches(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the non-null values for each batch and column."""
    sketch_aggs = [
        # Hash values first, because the sketch ignores empty strings.
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), REGISTER_BITS).alias(name)
        for name in columns
    ]
    batch_sketches = sales.groupBy("batch_no").agg(
        count("*").alias("row_count"), *sketch_aggs
    )
    return batch_sketches.unpivot(
        ["batch_no", "row_count"], list(columns), "column_name", "sketch"
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts using only the sketches."""
    cumulative_window = Window.partitionBy("column_name").orderBy("batch_no")
    merged_sketches = sketches.withColumn(
        "merged", hll_union_agg("sketch").over(cumulative_window)
    )
    return merged_sketches.select(
        "batch_no",
        "column_name",
        "row_count",
        # An unmerged sketch's estimate depends on insertion order. A self-union keeps only
        # the registers, which are unaffected by input order and duplicates.
        hll_sketch_estimate(hll_union("sketch", "sketch")).alias("batch_distinct"),
        hll_sketch_estimate(hll_union("merged", "merged")).alias("cumulative_distinct"),
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate `PRICE_QUANTILES` of unit price for current sales, by model category and year."""
    quantiles = percentile_approx(
        unit_price(), list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        current_sales(sales, "model_id", "sale_year", *MEASURES)
        .filter(has_valid_price())
        .groupBy(model_category().alias("model_category"), "sale_year")
        .agg(count("*").alias("sale_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: get("quantiles", index)
                for index, name in enumerate(PRICE_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def find_heavy_hitters(
    sales: DataFrame, dimensions: Sequence[Dimension], min_percent: float = 1
) -> DataFrame:
    """Find natural keys that appear in at least `min_percent` percent of rows, with row counts.

    The first pass finds candidates using a fixed number of counters per column, with no false
    negatives. The second pass counts only those candidates. Neither pass shuffles the other keys.
    """
    id_columns = [dim.natural_id for dim in dimensions]
    frequent_items = dict(
        zip(
            id_columns,
            sales.stat.freqItems(id_columns, support=min_percent / 100).first(),
        )
    )
    candidate_columns = {
        column: when(col(column).isin(candidates), col(column))
        for column, candidates in frequent_items.items()
    }
    return (
        sales.withColumns(candidate_columns)
        .select(explode_dimensions(dimensions))
        .filter(isnotnull("natural_id"))
        .groupBy("dimension", "natural_id")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") * 100 >= sales.count() * min_percent)
    )
