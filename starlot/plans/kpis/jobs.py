"""Business reports: revenue and units by branch, dealer, model, location and period."""

from pyspark.sql import DataFrame, SparkSession

from starlot.reports import dealers, sales_kpis, star_kpis
from starlot.sources.folders import overwrite_folder
from starlot.sources.inputs import (
    read_deliveries,
    read_input,
    read_sales,
    read_stored_star,
)
from starlot.sources.scratch import create_workspace
from starlot.star import MEASURES
from starlot.warehouse.live import monthly_dealer_summary
from starlot.warehouse.merged_silver import MergedSilver


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold by year and branch name, best sellers first.

    Reads raw silver data, so every ingested row is counted, including duplicates.
    """
    return sales_kpis.yearly_units_by_branch_name(read_sales(spark, data_dir))


def kpi_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's revenue, units, average price and dealer count.

    Facts with no matching branch are grouped into one row, so totals reconcile with the fact table.
    """
    return star_kpis.kpis_by_branch(read_stored_star(spark, data_dir))


def kpi_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all dealers by revenue, including those with no sales.

    Ties get the same rank. Facts with no matching dealer are excluded from revenue shares.
    """
    return star_kpis.rank_dealers(read_stored_star(spark, data_dir))


def kpi_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's revenue, units, average price and share of its category."""
    return star_kpis.kpis_by_model(read_stored_star(spark, data_dir))


def kpi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and units, with year-to-date and year-over-year figures.

    Months come from the date dimension; those with no fact rows are omitted.
    """
    return star_kpis.kpis_by_month(read_stored_star(spark, data_dir))


def kpi_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's revenue, units, average price and counts of active dimension members."""
    return star_kpis.kpis_by_year(read_stored_star(spark, data_dir))


def kpi_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and units by make and year, grouping all aliases of a make together."""
    aliases = read_input(spark, data_dir, "product_aliases")
    return sales_kpis.kpis_by_make(read_sales(spark, data_dir), aliases)


def kpi_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one reporting table with totals by branch, dealer, model and year, and a grand total.

    `breakdown` identifies the five grouping sets, each of which sums to the same total.
    """
    overview = star_kpis.kpi_overview(read_stored_star(spark, data_dir))
    return overwrite_folder(overview, create_workspace(spark) / "gold/kpi_overview")


def kpi_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by city, with subtotals by region and a grand total.

    `dealer_count` is a distinct count, so unlike the other measures it is non-additive.
    """
    branches = read_input(spark, data_dir, "branch_details")
    return sales_kpis.compute_location_rollup(read_sales(spark, data_dir), branches)


def kpi_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly dealer summary incrementally instead of rebuilding it.

    Builds the summary from the initial load, then applies the increment twice to show idempotency.
    """
    initial_sales, incremental_sales = read_deliveries(spark, data_dir)
    workspace = create_workspace(spark)
    summary = monthly_dealer_summary(spark, workspace / "gold/monthly_dealer_summary")
    silver = MergedSilver(spark, workspace / "silver", [*summary.groups, *MEASURES])
    for batch in (initial_sales, incremental_sales, incremental_sales):
        silver.merge(batch)
        summary.catch_up(silver)
    return summary.read()


def top_models_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three best-selling models per region and year.

    Ranks by units, then revenue. Facts with an unknown region, year or model are excluded.
    """
    branches = read_input(spark, data_dir, "branch_details")
    return star_kpis.find_top_models(read_stored_star(spark, data_dir), branches)


def branch_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by revenue for a Pareto analysis of revenue concentration.

    Only branches with positive revenue are included, so `cumulative_share` increases to 1.
    """
    return sales_kpis.compute_branch_pareto(read_sales(spark, data_dir))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with branch and dealer master data, keeping unmatched sales."""
    return sales_kpis.enrich_with_master_data(
        read_sales(spark, data_dir),
        read_input(spark, data_dir, "branch_details"),
        read_input(spark, data_dir, "dealer_details"),
    )


def dealer_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year revenue per dealer, flagging those that started or stopped selling.

    A dealer has a row for each year with sales and for the following year, if the data covers it.
    """
    return dealers.compute_yearly_growth(read_sales(spark, data_dir))


def dealer_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dealer's daily sales with trailing 30-day totals.

    The window is in calendar days, though only days with sales get a row.
    """
    return dealers.compute_rolling_totals(read_sales(spark, data_dir))


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer ids connected by shared names, to match id-keyed and name-keyed dealers.

    Links are transitive. Returns one row per id, with the minimum id in its group as `group_id`.
    """
    return dealers.resolve_identity_groups(read_sales(spark, data_dir))


def dealer_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the ownership hierarchy, and report each dealer's revenue with its group's total.

    Returns one row per listed dealer. An ownership cycle has no root and therefore no group.
    """
    dealer_details = read_input(spark, data_dir, "dealer_details")
    return dealers.compute_ownership_rollup(read_sales(spark, data_dir), dealer_details)
