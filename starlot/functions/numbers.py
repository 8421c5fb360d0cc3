"""Strict number parsing and safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, trim, try_divide, when

from starlot.functions.text import full_match
from starlot.schemas import MONEY

# Spark's casts also accept exponents, padding and a plus sign, so validate the format first.
AMOUNT_PATTERN = r"-?(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]++)?"
INTEGER_PATTERN = r"-?[0-9]++"


def parse_amount(text: Column | str) -> Column:
    """Money from text such as `1803838.29` or `-1,803,838.295`; null if unreadable or too large.

    Halves of a cent go away from zero.
    """
    text = trim(text)
    return when(
        full_match(text, AMOUNT_PATTERN),
        replace(text, lit(","), lit("")).try_cast(MONEY),
    )


def parse_count(text: Column | str) -> Column:
    """Parse digits with an optional minus sign as an int; null if malformed or on overflow."""
    text = trim(text)
    return when(full_match(text, INTEGER_PATTERN), text.try_cast("int"))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def growth_rate(current_col: str, prior_col: str) -> Column:
    """Return the relative change from `prior_col` to `current_col`; null unless `prior_col` > 0."""
    baseline = when(col(prior_col) > 0, col(prior_col))
    return try_divide(col(current_col) - baseline, baseline)
