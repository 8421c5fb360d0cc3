"""Build and parse dates, timestamps and date codes, independent of the session time zone."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    date_add,
    last_day,
    lit,
    lower,
    make_date,
    make_dt_interval,
    substring,
    trim,
    try_make_timestamp_ntz,
    when,
)

from starlot.functions.text import is_blank, full_match
from starlot.schemas import UTC_TIME

FIRST_YEAR, LAST_YEAR = 1900, 2100
MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


class DateLayout(NamedTuple):
    """A fixed-width date format with the 1-based position of each date part."""

    pattern: str
    year_at: int
    month_at: int
    day_at: int
    named_month: bool = False


DATE_LAYOUTS = {
    "iso": DateLayout("[0-9]{4}-[0-9]{2}-[0-9]{2}", year_at=1, month_at=6, day_at=9),
    "slash": DateLayout("[0-9]{2}/[0-9]{2}/[0-9]{4}", year_at=7, month_at=4, day_at=1),
    "compact": DateLayout("[0-9]{8}", year_at=1, month_at=5, day_at=7),
    "month_name": DateLayout(
        "[0-9]{2}-[A-Za-z]{3}-[0-9]{4}",
        year_at=8,
        month_at=4,
        day_at=1,
        named_month=True,
    ),
}

_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
TIMESTAMP_PATTERN = f"{DATE_LAYOUTS['iso'].pattern}(?: {_TIME_PATTERN}|T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN})"

DATE_CODE_PATTERN = "DT[0-9]{1,9}"


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts; null if invalid or outside the supported year range."""
    # Validate the parts first, because `try_` functions incur an exception for each invalid value.
    month_start = make_date(
        _null_if_out_of_range(year, FIRST_YEAR, LAST_YEAR),
        _null_if_out_of_range(month, 1, 12),
        lit(1),
    )
    return date_add(
        month_start, _null_if_out_of_range(day, 1, F.day(last_day(month_start))) - 1
    )


def parse_date(text: Column | str) -> Column:
    """Parse a date in any of `DATE_LAYOUTS`. Invalid dates become null and never roll over."""
    text = trim(text)
    return coalesce(
        *(
            when(
                full_match(text, layout.pattern), _parse_date_with_layout(text, layout)
            )
            for layout in DATE_LAYOUTS.values()
        )
    )


def date_status(text: Column | str, parsed_date: Column) -> Column:
    """Return the name of the layout `parsed_date` was parsed from, or 'missing' or 'invalid'."""
    status = when(is_blank(text), "missing").when(parsed_date.isNull(), "invalid")
    for name, layout in DATE_LAYOUTS.items():
        status = status.when(full_match(trim(text), layout.pattern), name)
    return status


def parse_utc_time(text: Column | str) -> Column:
    """Parse `2024-03-19 10:35:50`, `2024-03-19T10:35:50Z` or `...T10:35:50+05:30` to UTC."""
    text = trim(text)
    year = _null_if_out_of_range(_extract_int(text, 1, 4), FIRST_YEAR, LAST_YEAR)
    local_time = try_make_timestamp_ntz(
        year, *(_extract_int(text, pos) for pos in (6, 9, 12, 15, 18))
    )
    offset_minutes = coalesce(
        _extract_int(text, 21) * 60 + _extract_int(text, 24), lit(0)
    )
    utc_offset = when(substring(text, 20, 1) == "-", -offset_minutes).otherwise(
        offset_minutes
    )
    return when(
        full_match(text, TIMESTAMP_PATTERN),
        local_time - make_dt_interval(mins=utc_offset),
    )


def date_code_number(code: Column | str) -> Column:
    """Extract the number from a code such as `DT02816`; null for any other format."""
    return when(full_match(code, DATE_CODE_PATTERN), _extract_int(code, 3, 9))


def utc_literal(timestamp: str | None) -> Column:
    """Build a timestamp literal from a string, avoiding a Python datetime's local time zone shift."""
    return lit(timestamp).cast(UTC_TIME)


def _null_if_out_of_range(
    value: Column, min_value: int, max_value: Column | int
) -> Column:
    return when(value.between(min_value, max_value), value)


def _parse_date_with_layout(text: Column, layout: DateLayout) -> Column:
    if layout.named_month:
        month_name = lower(substring(text, layout.month_at, 3))
        month = array_position(lit(MONTH_NAMES), month_name).cast("int")
    else:
        month = _extract_int(text, layout.month_at)
    return try_make_date(
        _extract_int(text, layout.year_at, 4), month, _extract_int(text, layout.day_at)
    )


def _extract_int(text: Column | str, position: int, width: int = 2) -> Column:
    return substring(text, position, width).try_cast("int")
