"""Derived sales columns and the aggregations shared by most jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    day,
    inline,
    lit,
    month,
    struct,
    substring_index,
    try_divide,
    when,
    year,
)

from starlot.functions.dates import try_make_date
from starlot.functions.numbers import sum_or_zero
from starlot.star import MEASURES, Dimension


def model_category() -> Column:
    """Return the model id up to its first hyphen, or the whole id if it has no hyphen."""
    return substring_index("model_id", "-", 1)


def model_name() -> Column:
    """Return the second hyphen-delimited part of the model id; null if it has no hyphen."""
    first_two_parts = substring_index("model_id", "-", 2)
    return when(
        col("model_id").contains("-"), substring_index(first_two_parts, "-", -1)
    )


def model_parts() -> dict[str, Column]:
    """Return the model category and name expressions for `withColumns`."""
    return {"model_category": model_category(), "model_name": model_name()}


def unit_price() -> Column:
    """Return revenue per unit sold; null if either input is null or `units_sold` is zero."""
    return try_divide("revenue", "units_sold")


def with_unit_price(df: DataFrame) -> DataFrame:
    """Append a `revenue_per_unit_sold` column to row-level or aggregated sales."""
    return df.withColumn("revenue_per_unit_sold", unit_price())


def silver_columns() -> dict[str, Column]:
    """Return the silver layer's three derived columns for `withColumns`."""
    return {**model_parts(), "revenue_per_unit_sold": unit_price()}


def has_valid_price() -> Column:
    """Return true if revenue and units sold are both positive."""
    return (col("revenue") > 0) & (col("units_sold") > 0)


def sale_date() -> Column:
    """Return the sale date; null unless its year, month and day form a valid date."""
    return try_make_date(col("sale_year"), col("sale_month"), col("sale_day"))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Split a date into day, month and year expressions for `withColumns`."""
    return {"sale_day": day(date), "sale_month": month(date), "sale_year": year(date)}


def measure_sums() -> list[Column]:
    """Return revenue and unit sums that ignore nulls and are null if there are no values."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def measure_sums_or_zero() -> list[Column]:
    """Return revenue and unit sums that treat nulls as 0."""
    return [sum_or_zero(measure).alias(measure) for measure in MEASURES]


def explode_dimensions(
    dimensions: Iterable[Dimension], **column_builders: Callable[[Dimension], Column]
) -> Column:
    """Explode a sale into one row per dimension, so a single scan covers all dimensions.

    Each row contains `dimension`, `natural_id` and one column per entry in `column_builders`,
    built by calling that entry with the dimension.
    """
    return inline(
        array(
            *(
                struct(
                    lit(dimension.name).alias("dimension"),
                    col(dimension.natural_id).alias("natural_id"),
                    *(
                        builder(dimension).alias(name)
                        for name, builder in column_builders.items()
                    ),
                )
                for dimension in dimensions
            )
        )
    )
