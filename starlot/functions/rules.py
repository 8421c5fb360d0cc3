"""Named row-level data quality rules."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from starlot.functions.sales import sale_date
from starlot.functions.text import is_blank, full_match
from starlot.star import NATURAL_IDS


class Rule(NamedTuple):
    """A validation rule that a row violates when `broken` is true; null is not a violation."""

    name: str
    broken: Column


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if at least one condition is true."""
    return reduce(or_, conditions, lit(False))


def violated_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates; empty if there are none."""
    return concat_ws(",", *(when(rule.broken, rule.name) for rule in rules))


def not_null_rules(*columns: str) -> list[Rule]:
    """Build a not-null rule for each column, named after that column."""
    return [Rule(column, isnull(column)) for column in columns]


def sales_rules() -> list[Rule]:
    """Return the business rules that a sale must satisfy."""
    return [
        Rule("missing_id", any_of(is_blank(column) for column in NATURAL_IDS)),
        Rule("bad_units", isnull("units_sold") | (col("units_sold") <= 0)),
        Rule("bad_revenue", isnull("revenue") | (col("revenue") <= 0)),
        Rule("bad_model", ~full_match("model_id", "[^-]++-[^-]++")),
        Rule("bad_date", sale_date().isNull()),
        Rule("future_date", sale_date() > col("modified_at").cast("date")),
    ]
