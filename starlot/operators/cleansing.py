"""Data cleansing: missing values, text normalization, category mapping and CSV validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from starlot.functions import csv_lines
from starlot.functions.rules import any_of
from starlot.functions.sales import explode_dimensions
from starlot.functions.text import (
    clean_id,
    is_blank,
    lower,
    name_key,
    squeezed,
    trimmed,
    upper,
)
from starlot.operators.dedupe import current_sales
from starlot.operators.joins import lookup_join
from starlot.operators.spelling import find_fuzzy_matches
from starlot.schemas import SALE_FIELDS_SCHEMA, TEXT
from starlot.sources.folders import QuarantineSplit
from starlot.sources.scratch import stage
from starlot.star import SELLERS


def split_valid_lines(lines: DataFrame) -> QuarantineSplit:
    """Split CSV lines (`line_text`) into parsed sales and malformed lines with a `reason`.

    Headers and empty lines are dropped. Other columns pass through. Supports streaming input.
    """
    line = col("line_text")
    passthrough_columns = [column for column in lines.columns if column != "line_text"]
    sales = (
        lines.filter(csv_lines.is_valid_line(line, SALE_FIELDS_SCHEMA))
        .withColumn("_sale", csv_lines.parse_line(line, SALE_FIELDS_SCHEMA))
        .select(
            *passthrough_columns,
            *(f"_sale.{name}" for name in SALE_FIELDS_SCHEMA.names),
        )
    )
    malformed = lines.filter(csv_lines.is_malformed_line(line, SALE_FIELDS_SCHEMA))
    return QuarantineSplit(
        sales,
        malformed.withColumn(
            "reason", csv_lines.rejection_reason(line, SALE_FIELDS_SCHEMA)
        ),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate CSV lines in one pass, returning both outputs of `split_valid_lines` together.

    Valid lines have parsed sale fields and an empty `reason`. Only invalid lines keep `line_text`.
    """
    line = col("line_text")
    is_valid = col("reason") == ""
    reason = when(
        csv_lines.is_malformed_line(line, SALE_FIELDS_SCHEMA),
        csv_lines.rejection_reason(line, SALE_FIELDS_SCHEMA),
    )
    return (
        lines.filter(~csv_lines.is_skipped(line))
        .withColumn("reason", reason.otherwise(""))
        .withColumn(
            "_sale", csv_lines.parse_line(when(is_valid, line), SALE_FIELDS_SCHEMA)
        )
        .withColumn("line_text", when(~is_valid, line))
        .select(
            *lines.columns,
            *(f"_sale.{name}" for name in SALE_FIELDS_SCHEMA.names),
            "reason",
        )
    )


def drop_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any required column is null or blank. Zero is a valid value."""
    return df.filter(
        ~any_of(
            is_blank(column) if df.schema[column].dataType == TEXT else isnull(column)
            for column in required_columns
        )
    )


def normalize_text_columns(
    df: DataFrame, keep_case: Sequence[str], upper_case: Sequence[str]
) -> DataFrame:
    """Normalize whitespace in the given columns and convert blank values to null."""
    return df.withColumns(
        {column: squeezed(column) for column in keep_case}
        | {column: upper(squeezed(column)) for column in upper_case}
    )


def fill_with_means(
    df: DataFrame, observed: DataFrame, group: str, flags: Mapping[str, str]
) -> DataFrame:
    """Impute null measures with the group mean in `observed`, falling back to the overall mean.

    `observed` is usually `df` projected to the group and measure columns.
    `flags` maps each measure to a new boolean column that marks imputed values.
    """
    group_stats = stage(
        observed.groupBy(group).agg(
            *(F.sum(measure).alias(f"_sum_{measure}") for measure in flags),
            *(count(measure).alias(f"_count_{measure}") for measure in flags),
        )
    )
    overall_means = group_stats.agg(
        *(try_divide(F.sum(f"_sum_{m}"), F.sum(f"_count_{m}")).alias(m) for m in flags)
    ).first()
    imputed_columns = {}
    for measure, flag in flags.items():
        mean = coalesce(
            try_divide(f"_sum_{measure}", f"_count_{measure}"),
            lit(overall_means[measure]),
        )
        imputed_columns[measure] = coalesce(measure, mean)
        imputed_columns[flag] = isnull(measure) & mean.isNotNull()
    with_stats = lookup_join(df, group_stats, group, skewed_like=observed)
    return with_stats.withColumns(imputed_columns).select(*df.columns, *flags.values())


def build_alias_map(aliases: DataFrame) -> DataFrame:
    """Map each trimmed, lowercase `spelling` to one `standard_name`, the minimum on conflict."""
    return (
        aliases.dropna(subset=["spelling", "standard_name"])
        .groupBy(lower(trim("spelling")).alias("spelling"))
        .agg(F.min("standard_name").alias("standard_name"))
    )


def with_standard_names(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Add `standard_name` and `match_status` by looking up `column` in the aliases.

    The status is 'mapped', 'unmapped' (the name falls back to the trimmed value) or 'missing'.
    """
    value = trimmed(column)
    joined = lookup_join(
        df.withColumn("spelling", lower(value)), build_alias_map(aliases), "spelling"
    )
    status = (
        when(value.isNull(), "missing")
        .when(isnull("standard_name"), "unmapped")
        .otherwise("mapped")
    )
    return joined.select(
        *df.columns,
        coalesce("standard_name", value).alias("standard_name"),
        status.alias("match_status"),
    )


def find_unmapped_spellings(
    df: DataFrame, column: str, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each `spelling` in `column` that has no alias, with its `row_count` and `suggestion`.

    The suggestion is the standard name with the smallest `edit_distance` up to `max_edits`, if any.
    """
    spelling_counts = stage(
        df.groupBy(column)
        .agg(count("*").alias("row_count"))
        .groupBy(lower(trim(column)).alias("spelling"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    unmapped = spelling_counts.filter(col("spelling") != "").join(
        build_alias_map(aliases), "spelling", "left_anti"
    )
    standard_names = aliases.select(
        "standard_name", lower(trim("standard_name")).alias("form")
    ).distinct()
    best_matches = (
        find_fuzzy_matches(
            unmapped.select("spelling"), "spelling", standard_names, "form", max_edits
        )
        .groupBy("spelling")
        .agg(F.min(struct("edit_distance", "standard_name")).alias("nearest"))
    )
    return unmapped.join(best_matches, "spelling", "left").select(
        "spelling",
        "row_count",
        col("nearest.standard_name").alias("suggestion"),
        "nearest.edit_distance",
    )


def recovered_ids(sales: DataFrame) -> DataFrame:
    """Recover missing branch and dealer ids of current sales by matching on the seller name.

    `candidate_count` is the number of distinct ids seen with the name across all rows.
    `recovered_id` is null unless there is exactly one candidate.
    """
    seller_columns = [dim.name for dim in SELLERS]
    # Shuffle the name only for rows with a missing id. A null name becomes an empty string.
    with_lookup_names = sales.withColumns(
        {
            dim.name: when(is_blank(dim.natural_id), coalesce(dim.name_column, lit("")))
            for dim in SELLERS
        }
    )
    missing_ids = (
        current_sales(with_lookup_names, "sale_ref", *seller_columns)
        .unpivot("sale_ref", seller_columns, "dimension", "name")
        .filter(isnotnull("name"))
        .withColumn("name", name_key("name"))
    )
    candidates = stage(
        # Normalization is expensive, so deduplicate the raw (id, name) pairs first.
        sales.select(explode_dimensions(SELLERS, name=lambda dim: col(dim.name_column)))
        .distinct()
        .select(
            "dimension",
            name_key("name").alias("name"),
            clean_id("natural_id").alias("id"),
        )
        .groupBy("dimension", "name")
        .agg(count_distinct("id").alias("ids"), F.min("id").alias("id"))
    )
    return lookup_join(missing_ids, candidates, ["dimension", "name"]).select(
        "dimension",
        "sale_ref",
        coalesce("ids", lit(0)).alias("candidate_count"),
        when(col("ids") == 1, col("id")).alias("recovered_id"),
    )
