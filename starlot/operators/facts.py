"""Merge keyed sales into a fact table on its four surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, when

from starlot.functions.sales import measure_sums
from starlot.operators.joins import lookup_join, sparse_lookup_join, union_all
from starlot.operators.ordering import with_row_number
from starlot.star import BRANCH, DATE, DEALER, GRAIN, MEASURES, MODEL

IDENTITY_ORDER = (DATE.key, BRANCH.key, DEALER.key, MODEL.key, *MEASURES)

_CHANGE_MEASURES = ("old_revenue", "new_revenue", "old_units", "new_units")


def aggregate_by_grain(df: DataFrame) -> DataFrame:
    """Aggregate to one row per grain, summing revenue and units."""
    return df.groupBy(*GRAIN).agg(*measure_sums())


def join_on_grain(stored: DataFrame, grains: DataFrame, how: str) -> DataFrame:
    """Join a stored fact table, which may be heavily skewed by grain, to distinct grains."""
    return lookup_join(stored, grains, GRAIN, how, skewed_like=stored, null_safe=True)


def compare_grains(
    stored: DataFrame, sales: DataFrame, previous_grains: DataFrame | None = None
) -> DataFrame:
    """Compare stored (`old_`) and expected (`new_`) row counts and measures for each sales grain.

    `change_kind` is 'insert' for a new grain, 'update' for one stored with different totals or in
    multiple rows, and 'unchanged' otherwise. A stored grain with no sales is a 'delete' if it is in
    `previous_grains`, the former grains of corrected sales, and is omitted otherwise.

    Uses a union and one aggregation instead of a join, which needs a single shuffle, treats null
    keys as equal, and pre-aggregates hot grains on the map side.
    """
    inputs = [_prefix_measures(stored, "old"), _prefix_measures(sales, "new")]
    if previous_grains is not None:
        inputs.append(previous_grains.select(*GRAIN, lit(0).alias("new_rows")))
    is_unchanged = (
        (col("old_rows") == 1)
        & equal_null("old_revenue", "new_revenue")
        & equal_null("old_units", "new_units")
    )
    change_kind = (
        when(col("new_rows") == 0, "delete")
        .when(isnull("old_rows"), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )
    return (
        union_all(inputs)
        .groupBy(*GRAIN)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("old_rows", "new_rows", *_CHANGE_MEASURES)
            )
        )
        .filter(
            (col("new_rows") > 0) | ((col("new_rows") == 0) & isnotnull("old_rows"))
        )
        .withColumn("change_kind", change_kind)
    )


def filter_changed_grains(comparison: DataFrame) -> DataFrame:
    """Filter the output of `compare_grains` to changed grains, with their old and new measures."""
    changed = comparison.filter(col("change_kind") != "unchanged")
    return changed.select(*GRAIN, "change_kind", *_CHANGE_MEASURES)


def apply_grain_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `filter_changed_grains` to the fact table.

    Rows of other grains are left unchanged, including duplicates.
    """
    change_kind = col("change_kind")
    upserts = changes.filter(change_kind != "delete").select(
        *GRAIN,
        col("new_revenue").alias("revenue"),
        col("new_units").alias("units_sold"),
    )
    stale_grains = changes.filter(change_kind != "insert").select(*GRAIN)
    unchanged = sparse_lookup_join(
        stored, stale_grains, GRAIN, "left_anti", skewed_like=stored, null_safe=True
    )
    return unchanged.unionByName(upserts)


def assign_sale_ids(fact: DataFrame, tie_breaker: Column) -> DataFrame:
    """Prepend a sequential `sale_id` column, starting at 1 and following `IDENTITY_ORDER`.

    Identical rows are interchangeable, so `tie_breaker` does not affect the result. It spreads the
    sort of heavily duplicated rows across tasks, and must be deterministic across task retries.
    """
    with_tie_breaker = fact.withColumn("_tie", tie_breaker)
    numbered = with_row_number(with_tie_breaker, [*IDENTITY_ORDER, "_tie"], "sale_id")
    return numbered.select("sale_id", *fact.columns)


def _prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        *GRAIN,
        lit(1).alias(f"{prefix}_rows"),
        col("revenue").alias(f"{prefix}_revenue"),
        col("units_sold").alias(f"{prefix}_units"),
    )
