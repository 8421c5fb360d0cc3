"""Column profiling and data quality checks for constraints that Parquet tables cannot enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from starlot.errors import ReconciliationError
from starlot.functions.numbers import sum_or_zero
from starlot.functions.rules import Rule
from starlot.functions.sales import measure_sums
from starlot.operators.joins import union_all
from starlot.schemas import TEXT
from starlot.star import Star


def require_row_counts_match(
    label: str, source: DataFrame, *outputs: DataFrame
) -> None:
    """Raise `ReconciliationError` unless the output row counts sum to the source row count."""
    counts = [source.agg(count("*").alias("whole"))]
    counts += [output.agg(count("*").alias("parts")) for output in outputs]
    expected, actual = union_all(counts).agg(F.sum("whole"), F.sum("parts")).first()
    if actual != expected:
        raise ReconciliationError(
            f"{expected} {label} went in, but {actual} are accounted for"
        )


def require_no_violations(message: str, violations: DataFrame) -> None:
    """Raise `ReconciliationError` with an example row if there are any violations."""
    example = violations.first()
    if example is not None:
        raise ReconciliationError(f"{message}, for example {example.asDict()}")


def compute_control_totals(
    sales: DataFrame, group_by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute the counts, sums and high-water mark that reconcile landed data with its source."""
    return sales.groupBy(*group_by).agg(
        count("*").alias("row_count"),
        count_distinct("sale_ref").alias("sale_count"),
        *measure_sums(),
        *extra_aggregates,
        F.max("modified_at").alias("high_mark"),
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return duplicate key combinations with their `row_count`, treating nulls as equal."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggregates)
    return key_counts.filter(col("row_count") > 1)


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return the fact table's null and orphaned foreign keys, with row counts and measure sums."""
    violation_type = when(isnull("fact_key"), "null_key").otherwise("orphan")
    violations = union_all(
        star.fact.groupBy(col(dimension.key).alias("fact_key"))
        .agg(count("*").alias("row_count"), *measure_sums())
        .join(
            members.select(col(dimension.key).alias("fact_key")),
            "fact_key",
            "left_anti",
        )
        .withColumns({"dimension": lit(dimension.name), "problem": violation_type})
        for dimension, members in star.dimensions.items()
    )
    return violations.select(
        "dimension", "fact_key", "problem", "row_count", "revenue", "units_sold"
    )


def count_violations_per_rule(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]
) -> DataFrame:
    """Count the violations of each rule per group in a single pass."""
    violation_counts = df.groupBy(*group_by).agg(
        count("*").alias("checked_rows"),
        *(count_if(rule.broken).alias(rule.name) for rule in rules),
    )
    rule_names = [rule.name for rule in rules]
    return violation_counts.unpivot(
        [*group_by, "checked_rows"], rule_names, "rule_name", "violations"
    ).select(
        *group_by,
        "rule_name",
        "checked_rows",
        "violations",
        try_divide("violations", "checked_rows").alias("violation_rate"),
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Profile string and integer columns: null, blank and exact distinct counts, and size range.

    Size is the length of a string or the value of a number.
    """

    def build_value_struct(column: str) -> Column:
        is_text = df.schema[column].dataType == TEXT
        text, number = (col(column), lit(None)) if is_text else (lit(None), col(column))
        return struct(
            lit(column).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("bigint").alias("number"),
        )

    value_counts = (
        df.select(*group_by, inline(array(*map(build_value_struct, columns))))
        .groupBy(*group_by, "column_name", "text", "number")
        .agg(count("*").alias("copies"))
    )
    size = coalesce("number", length("text"))
    return value_counts.groupBy(*group_by, "column_name").agg(
        F.sum("copies").alias("row_count"),
        sum_or_zero(when(size.isNull(), col("copies"))).alias("null_count"),
        sum_or_zero(when(trim("text") == "", col("copies"))).alias("blank_count"),
        count(size).alias("distinct_count"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    )
