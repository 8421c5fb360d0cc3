"""Dealer reports: sales trends, name history, entity resolution and ownership rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
)

from starlot.functions.dates import FIRST_YEAR, LAST_YEAR
from starlot.functions.numbers import growth_rate, sum_or_zero
from starlot.functions.sales import measure_sums_or_zero, sale_date
from starlot.functions.text import clean_id, is_blank, name_key
from starlot.operators.dedupe import current_sales
from starlot.operators.graphs import find_hierarchy_roots, find_connected_components
from starlot.operators.joins import lookup_join
from starlot.operators.runs import compute_value_runs
from starlot.sources.scratch import stage
from starlot.star import DATE, MEASURES, ROW_ORDER


def compute_yearly_growth(sales: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per dealer, up to the latest year with sales.

    `activity` is 'started', 'continuing' or, in the year after a dealer's sales end, 'stopped'.
    """
    yearly_revenue = stage(
        current_sales(sales, "dealer_id", "sale_year", "revenue")
        .filter(
            isnotnull("dealer_id") & col("sale_year").between(FIRST_YEAR, LAST_YEAR)
        )
        .groupBy("dealer_id", "sale_year")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    (max_year,) = yearly_revenue.agg(F.max("sale_year")).first()
    prior_year_revenue = yearly_revenue.filter(col("sale_year") < lit(max_year)).select(
        "dealer_id",
        (col("sale_year") + 1).alias("sale_year"),
        col("revenue").alias("prior_revenue"),
    )
    activity = (
        when(isnull("prior_revenue"), "started")
        .when(isnull("revenue"), "stopped")
        .otherwise("continuing")
    )
    return (
        yearly_revenue.join(prior_year_revenue, ["dealer_id", "sale_year"], "full")
        .withColumn("activity", activity)
        .fillna(0, ["revenue", "prior_revenue"])
        .withColumn("revenue_growth", growth_rate("revenue", "prior_revenue"))
        .select(
            "dealer_id",
            "sale_year",
            "revenue",
            "prior_revenue",
            "revenue_growth",
            "activity",
        )
    )


def compute_rolling_totals(sales: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily dealer sales with rolling totals over the current and previous `days` - 1 days.

    Sales are pre-aggregated by day, so window partitions stay small even for the largest dealer.
    """
    daily_totals = (
        current_sales(sales, "dealer_id", *DATE.attributes, *MEASURES)
        .groupBy("dealer_id", sale_date().alias("sale_date"))
        .agg(*measure_sums_or_zero())
        .dropna(subset=["dealer_id", "sale_date"])
    )
    rolling_window = (
        Window.partitionBy("dealer_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals.withColumns(
        {
            f"revenue_{days}d": F.sum("revenue").over(rolling_window),
            f"units_{days}d": F.sum("units_sold").over(rolling_window),
        }
    )


def build_name_history(sales: DataFrame) -> DataFrame:
    """Build each dealer's name history; reverting to an earlier name starts a new period."""
    named_sales = sales.filter(isnotnull("dealer_id") & ~is_blank("dealer_name"))
    dealer_names = named_sales.select("dealer_id", "dealer_name", *ROW_ORDER).distinct()
    return compute_value_runs(dealer_names, "dealer_id", "dealer_name", ROW_ORDER)


def resolve_identity_groups(sales: DataFrame) -> DataFrame:
    """Group normalized dealer IDs into connected components based on shared names.

    `group_id` is the minimum ID in the component. Each ID is linked only to the minimum ID with
    the same name, so the edge count per name is linear rather than quadratic.
    """
    dealer_names = stage(
        sales.select("dealer_id", "dealer_name")
        .distinct()
        .select(
            clean_id("dealer_id").alias("dealer_id"),
            name_key("dealer_name").alias("name"),
        )
        .distinct()
    ).dropna(subset="dealer_id")
    min_id_by_name = dealer_names.groupBy("name").agg(
        F.min("dealer_id").alias("first_user")
    )
    edges = lookup_join(
        dealer_names, min_id_by_name, "name", "inner", skewed_like=dealer_names
    ).drop("name")
    members = (
        dealer_names.select("dealer_id")
        .distinct()
        .join(
            find_connected_components(edges).toDF("dealer_id", "root"),
            "dealer_id",
            "left",
        )
        .select("dealer_id", coalesce("root", "dealer_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, "group_id").select(
        "dealer_id", "group_id", "group_size"
    )


def compute_ownership_rollup(sales: DataFrame, dealer_details: DataFrame) -> DataFrame:
    """Return each dealer in `dealer_details` with its root owner, own revenue and group revenue.

    The root owner and group revenue are null if the dealer's ownership chain contains a cycle.
    """
    roots = find_hierarchy_roots(dealer_details.select("dealer_id", "parent_dealer_id"))
    dealer_revenue = (
        current_sales(sales, "dealer_id", "revenue")
        .groupBy("dealer_id")
        .agg(F.sum("revenue").alias("own_revenue"))
    )
    dealers = stage(
        roots.toDF("dealer_id", "top_dealer_id", "owner_depth")
        .withColumn("owner_depth", col("owner_depth").cast("int"))
        .join(dealer_revenue, "dealer_id", "left")
        .fillna(0, "own_revenue")
    )
    group_revenue = dealers.groupBy("top_dealer_id").agg(
        F.sum("own_revenue").alias("group_revenue")
    )
    enriched_dealers = lookup_join(
        dealers, group_revenue, "top_dealer_id", skewed_like=dealers
    )
    return enriched_dealers.select(*dealers.columns, "group_revenue")
