"""Revenue and unit KPIs computed directly from the sales data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
)

from starlot.functions.numbers import sum_or_zero
from starlot.functions.sales import has_valid_price, measure_sums, unit_price
from starlot.operators.cleansing import with_standard_names
from starlot.operators.dedupe import current_sales
from starlot.operators.joins import lookup_join, union_all
from starlot.operators.medians import with_group_median
from starlot.operators.ordering import compute_running_total
from starlot.star import MEASURES


def yearly_units_by_branch_name(sales: DataFrame) -> DataFrame:
    """Sum units sold by year and branch name, highest first in each year, without deduplicating."""
    return (
        sales.groupBy("sale_year", "branch_name")
        .agg(F.sum("units_sold").alias("total_units_sold"))
        .orderBy("sale_year", desc_nulls_last("total_units_sold"), "branch_name")
    )


def enrich_with_master_data(
    sales: DataFrame, branch_details: DataFrame, dealer_details: DataFrame
) -> DataFrame:
    """Join current sales to branch and dealer master data, with a match flag for each."""
    latest_sales = current_sales(sales, "sale_ref", "branch_id", "dealer_id", *MEASURES)
    branches = branch_details.withColumn("branch_found", lit(True))
    dealers = dealer_details.withColumn("dealer_found", lit(True))
    enriched_sales = lookup_join(latest_sales, branches, "branch_id", skewed_like=sales)
    enriched_sales = lookup_join(
        enriched_sales, dealers, "dealer_id", skewed_like=sales
    )
    match_flags = ["branch_found", "dealer_found"]
    columns = dict.fromkeys(
        [*latest_sales.columns, *branch_details.columns, *dealer_details.columns]
    )
    return enriched_sales.select(*columns, *match_flags).fillna(False, match_flags)


def kpis_by_make(sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate current sales by make and year, using standardized make names where available."""
    totals_by_raw_name = (
        current_sales(sales, "product_name", "sale_year", *MEASURES)
        .groupBy("product_name", "sale_year")
        .agg(count("*").alias("sale_count"), *measure_sums())
    )
    return (
        with_standard_names(totals_by_raw_name, "product_name", aliases)
        .groupBy(col("standard_name").alias("make"), "sale_year")
        .agg(F.sum("sale_count").alias("sale_count"), *measure_sums())
    )


def compute_location_rollup(sales: DataFrame, branch_details: DataFrame) -> DataFrame:
    """Roll up current sales and distinct dealer counts to 'city', 'region' and 'total' levels."""
    branch_dealer_totals = (
        current_sales(sales, "branch_id", "dealer_id", *MEASURES)
        .groupBy("branch_id", "dealer_id")
        .agg(count("*").alias("sale_count"), *measure_sums())
    )
    branch_locations = branch_details.select("branch_id", "sales_region", "city")
    breakdown = (
        when(grouping("sales_region") == 1, "total")
        .when(grouping("city") == 1, "region")
        .otherwise("city")
    )
    rolled_up = (
        lookup_join(branch_dealer_totals, branch_locations, "branch_id")
        .rollup("sales_region", "city")
        .agg(
            breakdown.alias("breakdown"),
            F.sum("sale_count").alias("sale_count"),
            *measure_sums(),
            count_distinct("dealer_id").alias("dealer_count"),
        )
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    placeholder_total = sales.sparkSession.range(1).select(
        lit("total").alias("breakdown")
    )
    return (
        union_all([rolled_up, placeholder_total])
        .groupBy("breakdown", "sales_region", "city")
        .agg(
            sum_or_zero("sale_count").alias("sale_count"),
            *measure_sums(),
            sum_or_zero("dealer_count").alias("dealer_count"),
        )
    )


def compute_branch_pareto(sales: DataFrame) -> DataFrame:
    """Rank branches with positive revenue, highest first, and add cumulative revenue share."""
    branch_revenue = (
        current_sales(sales, "branch_id", "revenue")
        .filter(isnotnull("branch_id"))
        .groupBy("branch_id")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    running_totals, total_revenue = compute_running_total(
        branch_revenue,
        [desc("revenue"), "branch_id"],
        "revenue",
        "cumulative_revenue",
        "branch_rank",
    )
    return running_totals.withColumn(
        "cumulative_share", try_divide("cumulative_revenue", lit(total_revenue))
    )


def find_price_outliers(
    sales: DataFrame, factor: float = 3, min_sales: int = 5
) -> DataFrame:
    """Find current sales priced above their model's median * `factor` or below median / `factor`.

    Models with fewer than `min_sales` priced sales are excluded because their median is unreliable.
    """
    prices = (
        current_sales(sales, "sale_ref", "model_id", *MEASURES)
        .filter(isnotnull("model_id") & has_valid_price())
        .select("sale_ref", "model_id", unit_price().alias("revenue_per_unit_sold"))
    )
    price = col("revenue_per_unit_sold")
    median = col("group_median")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        with_group_median(prices, "model_id", "revenue_per_unit_sold", "sale_ref")
        .filter((col("group_size") >= min_sales) & direction.isNotNull())
        .select(
            *prices.columns, median.alias("model_median"), direction.alias("direction")
        )
    )
