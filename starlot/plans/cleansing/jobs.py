"""Cleansing: duplicates, missing values, formats, categories, types and business rules."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from starlot.functions.dates import date_status, parse_date, parse_utc_time
from starlot.functions.numbers import parse_amount, parse_count
from starlot.functions.rules import Rule, violated_rule_names, sales_rules
from starlot.functions.sales import date_parts
from starlot.functions.text import is_blank, lower
from starlot.operators.cleansing import (
    fill_with_means,
    normalize_text_columns,
    recovered_ids,
    find_unmapped_spellings,
    with_standard_names,
    drop_incomplete_rows,
)
from starlot.operators.dedupe import current_sales, deduplicate_records, count_versions
from starlot.operators.joins import union_all
from starlot.sources.folders import overwrite_folder, write_with_quarantine
from starlot.sources.inputs import read_input, read_sales
from starlot.sources.scratch import create_workspace
from starlot.star import MEASURES, NAME_COLUMNS, NATURAL_IDS

log = logging.getLogger(__name__)

UNKNOWN_NAME = "Unknown"


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates within and across batches, and count the copies of each record.

    Rows are duplicates if all columns except `batch_no` match; a correction is a separate record.
    """
    return deduplicate_records(read_sales(spark, data_dir))


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each sale, with its version count.

    The whole row is kept, including nulls. A late-arriving older version never replaces it.
    """
    sales = read_sales(spark, data_dir)
    return current_sales(sales).join(count_versions(sales), "sale_ref")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows that are missing any of the four ids or either measure.

    Blank ids count as missing; zero or negative measures do not. Duplicates are kept.
    """
    return drop_incomplete_rows(read_sales(spark, data_dir), [*NATURAL_IDS, *MEASURES])


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the per-model mean, and fill missing names with 'Unknown'.

    Falls back to the mean of all current sales if the model has none. Imputed measures are flagged.
    """
    sales = read_sales(spark, data_dir)
    flag_cols = {"revenue": "revenue_imputed", "units_sold": "units_imputed"}
    imputed = fill_with_means(
        current_sales(sales, "sale_ref", "model_id", *MEASURES, *NAME_COLUMNS),
        observed=current_sales(sales, "model_id", *MEASURES),
        group="model_id",
        flags=flag_cols,
    )
    return imputed.fillna(UNKNOWN_NAME, list(NAME_COLUMNS)).select(
        "sale_ref", "model_id", *MEASURES, *flag_cols.values(), *NAME_COLUMNS
    )


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing branch and dealer ids where the name maps to exactly one id.

    Returns one row per missing id in the current sales, with the number of candidate ids.
    """
    return recovered_ids(read_sales(spark, data_dir))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's four date formats, and report which format each message used.

    Messages without a valid date get nulls and a `date_status` of 'missing' or 'invalid'.
    """
    parsed = _read_distinct_messages(spark, data_dir, "sale_date_text").withColumn(
        "sale_date", parse_date("sale_date_text")
    )
    status = date_status("sale_date_text", col("sale_date"))
    return parsed.withColumns({**date_parts("sale_date"), "date_status": status}).drop(
        "sale_date_text"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and case in the feed, so that variants of a value compare equal.

    Seller ids are upper-cased. Names keep their case; use `dealer_name_key` as the join key.
    """
    id_cols = ["branch_id", "dealer_id"]
    free_text_cols = ["model_id", "dealer_name", "remark"]
    messages = _read_distinct_messages(spark, data_dir, *id_cols, *free_text_cols)
    return normalize_text_columns(
        messages, keep_case=free_text_cols, upper_case=id_cols
    ).select(
        "feed_id",
        *id_cols,
        "model_id",
        "dealer_name",
        lower("dealer_name").alias("dealer_name_key"),
        "remark",
    )


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sale's make to its standard name, and log the number of unmapped sales.

    A make missing from the alias table is only trimmed, and gets a `match_status` of 'unmapped'.
    """
    sales = current_sales(read_sales(spark, data_dir), "sale_ref", "product_name")
    aliases = read_input(spark, data_dir, "product_aliases")
    standardized = overwrite_folder(
        with_standard_names(sales, "product_name", aliases),
        create_workspace(spark) / "makes",
    )
    unmapped_count = standardized.filter(col("match_status") == "unmapped").count()
    log.info("%d sales have a make that the alias list lacks", unmapped_count)
    return standardized


def suggest_product_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spellings missing from the alias table, each with the closest standard name.

    Use `row_count` to prioritize them. Suggestions are limited to an edit distance of two.
    """
    aliases = read_input(spark, data_dir, "product_aliases")
    return find_unmapped_spellings(read_sales(spark, data_dir), "product_name", aliases)


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's revenue, units and send time; unparseable values fail, missing ones do not.

    Failed messages are quarantined with their raw text. Returns both valid and failed messages.
    """
    casts = {
        "revenue": ("revenue_text", parse_amount),
        "units_sold": ("units_text", parse_count),
        "sent_at": ("sent_at_text", parse_utc_time),
    }
    parsed = _read_distinct_messages(
        spark, data_dir, *(raw_col for raw_col, _ in casts.values())
    ).withColumns(
        {column: parse(raw_col) for column, (raw_col, parse) in casts.items()}
    )
    cast_rules = [
        Rule(name, isnull(name) & ~is_blank(raw_col))
        for name, (raw_col, _) in casts.items()
    ]
    validated = parsed.withColumn("failed_columns", violated_rule_names(cast_rules))
    outputs = write_with_quarantine(
        validated, "failed_columns", create_workspace(spark) / "typed"
    )
    return union_all(outputs).select("feed_id", *casts, "failed_columns")


def business_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Validate sales against business rules, and quarantine failures with all their violations.

    `rules` defaults to `sales_rules`. Returns one row per current sale, accepted or rejected.
    """
    sales = current_sales(read_sales(spark, data_dir))
    validated = sales.withColumn(
        "broken_rules", violated_rule_names(rules or sales_rules())
    )
    outputs = write_with_quarantine(
        validated, "broken_rules", create_workspace(spark) / "sales"
    )
    is_accepted = (col("broken_rules") == "").alias("accepted")
    return union_all(outputs).select("sale_ref", "broken_rules", is_accepted)


def _read_distinct_messages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read `feed_id` and the given columns from the partner feed, deduplicating resent messages."""
    return (
        read_input(spark, data_dir, "partner_feed")
        .select("feed_id", *columns)
        .distinct()
    )
