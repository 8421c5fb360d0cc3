"""Revenue and unit KPIs from the star schema. Facts are aggregated by key before joining names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from starlot.functions.numbers import growth_rate
from starlot.functions.sales import measure_sums, measure_sums_or_zero, unit_price
from starlot.operators.joins import lookup_join, union_all
from starlot.operators.ordering import with_row_number
from starlot.sources.scratch import stage
from starlot.star import BRANCH, DATE, DEALER, GRAIN, MEASURES, MODEL, SELLERS, Star

# Maps each overview breakdown to its dimension and grouping column.
BREAKDOWNS = {
    "branch": (BRANCH, "branch_id"),
    "dealer": (DEALER, "dealer_id"),
    "model": (MODEL, "model_id"),
    "year": (DATE, "sale_year"),
}

_TOTAL_COLUMNS = ["fact_rows", *MEASURES]


def kpis_by_branch(star: Star) -> DataFrame:
    """Return totals, average price and dealer count for each branch with fact rows.

    Facts with a null or orphan branch key are grouped into one extra row, so the totals reconcile
    with the fact table.
    """
    branch_dealer_totals = _aggregate_fact(star, BRANCH.key, DEALER.key)
    member_key = when(isnotnull("branch_id"), col(BRANCH.key)).alias("member")
    return (
        lookup_join(branch_dealer_totals, star.dimensions[BRANCH], BRANCH.key)
        .groupBy(member_key, "branch_id", "branch_name")
        .agg(*_rollup_aggregates(), count_distinct(DEALER.key).alias("dealer_count"))
        .select(
            "branch_id",
            "branch_name",
            "fact_rows",
            *MEASURES,
            _average_price(),
            "dealer_count",
        )
    )


def rank_dealers(star: Star) -> DataFrame:
    """Return the revenue share and rank of every dealer, including those with no fact rows.

    Dealers with equal revenue share a rank and leave a gap after it, as with SQL `RANK`.
    """
    dealer_totals = (
        star.dimensions[DEALER]
        .join(_aggregate_fact(star, DEALER.key), DEALER.key, "left")
        .fillna(0, _TOTAL_COLUMNS)
    )
    numbered_df = with_row_number(dealer_totals, [desc("revenue"), DEALER.key], "place")
    ranks = numbered_df.groupBy("revenue").agg(F.min("place").alias("revenue_rank"))
    (total_revenue,) = numbered_df.agg(F.sum("revenue")).first()
    share = try_divide("revenue", lit(total_revenue)).alias("revenue_share")
    return lookup_join(numbered_df, ranks, "revenue", skewed_like=numbered_df).select(
        "dealer_id", "dealer_name", *_TOTAL_COLUMNS, share, "revenue_rank"
    )


def kpis_by_model(star: Star) -> DataFrame:
    """Return totals, average price and share of category revenue for each model with fact rows."""
    models = stage(
        _aggregate_fact(star, MODEL.key).join(star.dimensions[MODEL], MODEL.key)
    )
    categories = models.groupBy("model_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    share = try_divide("revenue", "category_revenue").alias("category_revenue_share")
    return lookup_join(models, categories, "model_category", null_safe=True).select(
        "model_id", *MODEL.attributes, *MEASURES, _average_price(), share
    )


def kpis_by_month(star: Star) -> DataFrame:
    """Return totals, year-to-date totals and year-over-year growth for each month with facts."""
    monthly_totals = (
        _aggregate_fact(star, DATE.key)
        .join(
            star.dimensions[DATE].dropna(subset=["sale_year", "sale_month"]), DATE.key
        )
        .groupBy("sale_year", "sale_month")
        .agg(*measure_sums_or_zero())
    )
    ytd_window = Window.partitionBy("sale_year").orderBy("sale_month")
    prior_year_window = (
        Window.partitionBy("sale_month")
        .orderBy(col("sale_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return monthly_totals.withColumns(
        {
            "ytd_revenue": F.sum("revenue").over(ytd_window),
            "ytd_units": F.sum("units_sold").over(ytd_window),
            "prior_year_revenue": F.max("revenue").over(prior_year_window),
        }
    ).withColumn("revenue_growth", growth_rate("revenue", "prior_year_revenue"))


def kpis_by_year(star: Star) -> DataFrame:
    """Return totals, average price and active branch and dealer counts for each year.

    Null and orphan keys are included in the totals but not in the active counts. Facts whose date
    key has no year are grouped into one extra row, so the totals reconcile with the fact table.
    """
    seller_keys = [BRANCH.key, DEALER.key]
    seller_totals = (
        lookup_join(
            star.fact, star.dimensions[DATE].select(DATE.key, "sale_year"), DATE.key
        )
        .groupingSets(
            [["sale_year", key] for key in seller_keys], "sale_year", *seller_keys
        )
        .agg((grouping(BRANCH.key) == 0).alias("is_branch"), *_total_aggregates())
        .withColumn("member", coalesce(*seller_keys))
    )
    members = union_all(
        star.dimensions[dim]
        .select(lit(dim == BRANCH), dim.key, dim.natural_id)
        .toDF("is_branch", "member", dim.natural_id)
        for dim in SELLERS
    )
    totals = [
        F.sum(when(col("is_branch"), col(name))).alias(name) for name in _TOTAL_COLUMNS
    ]
    active_counts = [
        count_distinct(dim.natural_id).alias(f"{dim.name}_count") for dim in SELLERS
    ]
    joined_df = seller_totals.join(members, ["is_branch", "member"], "left")
    return (
        joined_df.groupBy("sale_year")
        .agg(*totals, *active_counts)
        .select("*", _average_price())
    )


def kpi_overview(star: Star) -> DataFrame:
    """Return totals for each of `BREAKDOWNS` from one grouping-sets pass, plus a 'total' row.

    Null and orphan keys are grouped under a null label, so each breakdown sums to the grand total.
    """
    breakdown = coalesce(
        *(when(grouping(dim.key) == 0, name) for name, (dim, _) in BREAKDOWNS.items())
    )
    key_totals = (
        star.fact.groupingSets([[key] for key in GRAIN], *GRAIN)
        .agg(breakdown.alias("breakdown"), *_total_aggregates())
        .withColumn("member", coalesce(*GRAIN))
    )
    labels = union_all(
        star.dimensions[dim].select(
            lit(name).alias("breakdown"), col(dim.key).alias("member"), label
        )
        for name, (dim, label) in BREAKDOWNS.items()
    )
    label_totals = (
        key_totals.join(labels, ["breakdown", "member"], "left")
        .groupBy("breakdown", *(label for _, label in BREAKDOWNS.values()))
        .agg(*_rollup_aggregates())
    )
    grand_total = star.fact.agg(*_total_aggregates()).withColumn(
        "breakdown", lit("total")
    )
    return union_all([label_totals, grand_total]).select("*", _average_price())


def find_top_models(
    star: Star, branch_details: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top models by units sold per region and year, with ties broken by revenue, id."""
    regions = (
        star.dimensions[BRANCH]
        .join(branch_details.dropna(subset="sales_region"), "branch_id")
        .select(BRANCH.key, "sales_region")
    )
    years = star.dimensions[DATE].select(DATE.key, "sale_year").dropna()
    models = star.dimensions[MODEL].select(MODEL.key, "model_id")
    facts = star.fact.drop(DEALER.key)
    for key, lookup_df in {
        DATE.key: years,
        MODEL.key: models,
        BRANCH.key: stage(regions),
    }.items():
        facts = lookup_join(facts, lookup_df, key, "inner", skewed_like=star.fact).drop(
            key
        )
    rank_window = Window.partitionBy("sales_region", "sale_year").orderBy(
        desc("units_sold"), desc("revenue"), "model_id"
    )
    return (
        facts.groupBy("sales_region", "sale_year", "model_id")
        .agg(*measure_sums_or_zero())
        .withColumn("model_rank", row_number().over(rank_window))
        .filter(col("model_rank") <= places)
        .select("sales_region", "sale_year", "model_rank", "model_id", *MEASURES)
    )


def _aggregate_fact(star: Star, *keys: str) -> DataFrame:
    return star.fact.groupBy(*keys).agg(*_total_aggregates())


def _total_aggregates() -> list[Column]:
    return [count("*").alias("fact_rows"), *measure_sums()]


def _rollup_aggregates() -> list[Column]:
    return [F.sum("fact_rows").alias("fact_rows"), *measure_sums()]


def _average_price() -> Column:
    return unit_price().alias("revenue_per_unit_sold")
