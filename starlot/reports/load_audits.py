"""Load audits: late-arriving rows, restatements, reconciliation and join coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from starlot.functions.numbers import sum_or_zero
from starlot.functions.sales import measure_sums
from starlot.operators.dedupe import current_sales, latest_per_key
from starlot.operators.joins import lookup_join, union_all
from starlot.operators.star_join import get_keyed_current_sales
from starlot.sources.scratch import stage
from starlot.star import DATE, MEASURES, NATURAL_IDS, VERSION_ORDER, Dimension, Star

_DELIVERY_KEYS = ["source_name", "batch_no"]


def late_rows(sales: DataFrame) -> DataFrame:
    """Count rows at or before the high-water mark of earlier batches, per source and batch.

    `lost_versions` counts late versions that appear in no earlier batch. `max_lag_seconds` is
    their maximum lag behind the high-water mark, which is the lookback needed to capture them.
    """
    source_window = Window.partitionBy("source_name").orderBy("batch_no")
    batch_stats = stage(
        sales.groupBy(*_DELIVERY_KEYS)
        .agg(count("*").alias("row_count"), F.max("modified_at").alias("mark"))
        .withColumn(
            "prior_mark",
            F.max("mark").over(
                source_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )

    def filter_late_rows(df: DataFrame) -> DataFrame:
        with_prior_mark = lookup_join(
            df,
            batch_stats.select(*_DELIVERY_KEYS, "prior_mark"),
            _DELIVERY_KEYS,
            "inner",
        )
        return with_prior_mark.filter(col("modified_at") <= col("prior_mark"))

    first_arrivals = sales.groupBy("source_name", "sale_ref", "modified_at").agg(
        F.min("batch_no").alias("batch_no")
    )
    late_row_counts = (
        filter_late_rows(sales.select(*_DELIVERY_KEYS, "modified_at"))
        .groupBy(*_DELIVERY_KEYS)
        .agg(count("*").alias("late_rows"))
    )
    # Casting the interval to bigint yields whole seconds.
    lag_seconds = (col("prior_mark") - col("modified_at")).cast("bigint")
    lost_version_stats = (
        filter_late_rows(first_arrivals)
        .groupBy(*_DELIVERY_KEYS)
        .agg(
            count("*").alias("lost_versions"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )
    return (
        batch_stats.drop("mark")
        .join(late_row_counts, _DELIVERY_KEYS, "left")
        .join(lost_version_stats, _DELIVERY_KEYS, "left")
        .fillna(0, ["late_rows", "lost_versions"])
    )


def summarize_delivery_changes(sales: DataFrame) -> DataFrame:
    """Count added, corrected and repeated sales per batch, with their revenue impact.

    `moved_sales` counts corrections that change any of the four natural keys. Across all batches,
    `added_revenue` and `restated_revenue` sum to the total revenue of current sales.
    """
    versions = sales.select(
        "sale_ref", *VERSION_ORDER, struct(*NATURAL_IDS).alias("ids"), "revenue"
    )
    latest_per_batch = latest_per_key(
        versions.fillna(0, "revenue"), ["sale_ref", "batch_no"], ["modified_at"]
    )
    sale_window = Window.partitionBy("sale_ref").orderBy("batch_no")
    prior_version = F.max(struct(*VERSION_ORDER, "ids", "revenue")).over(
        sale_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = isnull("held")
    supersedes_prior = col("modified_at") >= col("held.modified_at")
    is_corrected = col("modified_at") > col("held.modified_at")
    revenue_delta = col("revenue").cast("bigint") - col("held.revenue")
    return (
        latest_per_batch.withColumn("held", prior_version)
        .groupBy("batch_no")
        .agg(
            count_if(is_new).alias("added_sales"),
            count_if(is_corrected).alias("corrected_sales"),
            count_if(is_corrected & (col("ids") != col("held.ids"))).alias(
                "moved_sales"
            ),
            count_if(~is_corrected).alias("repeated_sales"),
            sum_or_zero(when(is_new, col("revenue"))).alias("added_revenue"),
            sum_or_zero(when(supersedes_prior, revenue_delta)).alias(
                "restated_revenue"
            ),
        )
    )


def reconcile_daily_totals(sales: DataFrame, star: Star) -> DataFrame:
    """Compare current sales and fact table totals per `date_id`, with the result in `outcome`."""
    source_totals = (
        current_sales(sales, "date_id", *MEASURES)
        .groupBy("date_id")
        .agg(count("*"), *measure_sums())
        .toDF("date_id", "source_rows", "source_revenue", "source_units")
    )
    fact_totals = (
        star.fact.groupBy(DATE.key)
        .agg(count("*"), *measure_sums())
        .toDF(DATE.key, "fact_rows", "fact_revenue", "fact_units")
        .join(star.dimensions[DATE].select(DATE.key, "date_id"), DATE.key, "left")
    )
    metrics = ("rows", "revenue", "units")
    columns = [f"{side}_{metric}" for metric in metrics for side in ("source", "fact")]
    source_metrics, fact_metrics = (
        array(*(f"{side}_{metric}" for metric in metrics))
        for side in ("source", "fact")
    )
    outcome = (
        when(col("fact_rows") == 0, "source_only")
        .when(col("source_rows") == 0, "fact_only")
        .when(source_metrics == fact_metrics, "equal")
        .otherwise("differs")
    )
    return (
        union_all([source_totals, fact_totals])
        .groupBy("date_id")
        .agg(*(sum_or_zero(column).alias(column) for column in columns))
        .withColumn("outcome", outcome)
    )


def compute_join_coverage(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Aggregate current sales by dimension match flags. An inner join keeps the all-true group."""
    match_flags = [isnotnull(dim.key).alias(f"has_{dim.name}") for dim in dimensions]
    coverage = stage(
        get_keyed_current_sales(sales, dimensions)
        .groupBy(*match_flags)
        .agg(count("*").alias("sale_count"), *measure_sums())
    )
    (total_sale_count,) = coverage.agg(F.sum("sale_count")).first()
    return coverage.withColumn(
        "sale_share", try_divide("sale_count", lit(total_sale_count))
    )
