"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    split,
    transform,
)

from starlot.llm.common.words import WHITESPACE_TOKEN_PATTERN


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    """Count the words in the `text` column, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WHITESPACE_TOKEN_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def optimization_barrier(value: Column) -> Column:
    """Stop the optimizer from inlining and recomputing `value` in later filters and projections."""
    return explode(array(value))


def array_literal(values: Iterable[int | str], element_type: str) -> Column:
    """Build an array literal that stays a single plan node. Values must not contain commas."""
    joined = ",".join(map(str, values))
    return (split(lit(joined), ",") if joined else array()).cast(
        f"array<{element_type}>"
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{prefix}_{uuid4().hex[:12]}"
