"""Data quality jobs: rule violations, key constraints, profiling, reconciliation and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, struct

from starlot.functions.rules import sales_rules
from starlot.functions.sales import measure_sums
from starlot.operators import quality
from starlot.reports import dimension_audits, load_audits, sales_kpis
from starlot.schemas import SALE_FIELDS_SCHEMA
from starlot.sources.inputs import (
    read_input,
    read_sales,
    read_stored_dimensions,
    read_stored_star,
)
from starlot.star import GRAIN, MEASURES


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and rate for each sales rule and batch.

    Every ingested row is checked, and one row can violate several rules.
    """
    return quality.count_violations_per_rule(
        read_sales(spark, data_dir), sales_rules(), ["batch_no"]
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys with conflicting attributes, which a plain DISTINCT would not deduplicate.

    Returns one row per key, with the number of rows that differ from its most frequent value.
    """
    return dimension_audits.find_attribute_conflicts(read_sales(spark, data_dir))


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the stored fact table.

    `distinct_rows` is 1 for exact duplicates and greater when the rows have conflicting measures.
    """
    distinct_rows = count_distinct(struct(*MEASURES)).alias("distinct_rows")
    fact = read_input(spark, data_dir, "stored_fact")
    return quality.find_duplicate_keys(fact, GRAIN, distinct_rows, *measure_sums())


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and orphaned foreign keys in the stored fact table, with the affected totals.

    Returns one row per dimension and invalid key, or no rows if referential integrity holds.
    """
    return quality.find_foreign_key_violations(read_stored_star(spark, data_dir))


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored dimension's key range, gaps, next key and unreferenced members."""
    return dimension_audits.audit_surrogate_keys(read_stored_star(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twelve business columns per batch to help detect data drift.

    Counts are exact. Size statistics use the length of strings and the value of numbers.
    """
    return quality.profile_columns(
        read_sales(spark, data_dir), SALE_FIELDS_SCHEMA.names, ["batch_no"]
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows that a high-water mark would skip, to size a lookback window.

    Returns one row per source and batch. `max_lag_seconds` is the largest lag of any missed row.
    """
    return load_audits.late_rows(read_sales(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new and restated sales per batch to explain changes in reported totals."""
    return load_audits.summarize_delivery_changes(read_sales(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily sales against the stored fact table to find missing or incorrect gold data.

    The `outcome` for each `date_id` is 'equal', 'differs', 'source_only' or 'fact_only'.
    """
    star = read_stored_star(spark, data_dir)
    return load_audits.reconcile_daily_totals(read_sales(spark, data_dir), star)


def star_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sales an inner star join would drop, and which dimensions fail to match.

    Returns one row per combination of match flags. An inner join keeps only the all-true group.
    """
    stored_dimensions = read_stored_dimensions(spark, data_dir)
    return load_audits.compute_join_coverage(
        read_sales(spark, data_dir), stored_dimensions
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales priced above three times, or below a third of, their model's exact median.

    These are usually data entry errors. Models with fewer than five priced sales are excluded.
    """
    return sales_kpis.find_price_outliers(read_sales(spark, data_dir))
