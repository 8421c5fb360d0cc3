"""Whitespace and case normalization."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    contains,
    isnull,
    lit,
    nullif,
    regexp_replace,
    rlike,
    trim,
    when,
)

# Whitespace other than the plain space: tab, CR, LF and no-break space.
OTHER_WHITESPACE = "\t\r\n\xa0"


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces; null if the result is empty."""
    return nullif(trim(text), lit(""))


def squeezed(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim; null if the result is empty."""
    # A substring pre-check lets most values skip the regex, at a quarter of the cost.
    needs_collapsing = reduce(
        or_, (contains(text, lit(substr)) for substr in ("  ", *OTHER_WHITESPACE))
    )
    collapsed = when(
        needs_collapsing, regexp_replace(text, f"[ {OTHER_WHITESPACE}]+", " ")
    )
    return trimmed(coalesce(collapsed, text))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return isnull(text) | (trim(text) == "")


def full_match(text: Column | str, pattern: str) -> Column:
    """Return true if the whole text matches. Unlike `$`, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def upper(text: Column | str) -> Column:
    """Convert to uppercase using Unicode default rules, regardless of the executor's locale."""
    return _change_case_in_root_locale(F.upper, text)


def lower(text: Column | str) -> Column:
    """Convert to lowercase using Unicode default rules, regardless of the executor's locale."""
    return _change_case_in_root_locale(F.lower, text)


def clean_id(text: Column | str) -> Column:
    """Normalize an id by trimming and uppercasing it; null if blank."""
    return upper(trimmed(text))


def name_key(text: Column | str) -> Column:
    """Build a match key by normalizing a name's whitespace and case; null if blank."""
    return lower(squeezed(text))


def _change_case_in_root_locale(
    change_case: Callable[[Column], Column], text: Column | str
) -> Column:
    # The default collation uses the JVM locale, and a Turkish locale uppercases "i" to U+0130.
    converted = change_case(collate(text, "UNICODE"))
    return collate(converted, "UTF8_BINARY").cast("string")
