"""Strict RFC 4180 validation and parsing of individual CSV lines.

Spark's CSV reader silently repairs stray quotes and missing fields. Each line is therefore
validated against a regex built from the declared schema, and only matching lines are parsed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_csv, lit, when
from pyspark.sql.types import StructType

from starlot.functions.text import full_match
from starlot.schemas import INT, SALE_HEADER, TEXT, struct_of

# Identifies the header line of a sales file.
HEADER_PREFIX = f"{SALE_HEADER[0]},"


def _int_range_pattern(max_value: int) -> str:
    """Build a regex matching integers from 0 to `max_value`, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_ANY_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_OPTIONAL_INT_PATTERN = (
    rf"(?:\+?{_int_range_pattern(2**31 - 1)}|-{_int_range_pattern(2**31)})?"
)
_FIELD_PATTERN_BY_TYPE = {
    TEXT: _ANY_FIELD_PATTERN,
    INT: f'(?>(?:{_OPTIONAL_INT_PATTERN}|"{_OPTIONAL_INT_PATTERN}")(?![^,]))',
}


def is_skipped(line: Column) -> Column:
    """Return true for empty lines and header lines anywhere in a file."""
    return (line == "") | line.startswith(HEADER_PREFIX)


def is_valid_line(line: Column, schema: StructType) -> Column:
    """Return true for a data line with one parseable field per schema column."""
    return ~is_skipped(line) & _matches_schema(line, schema)


def is_malformed_line(line: Column, schema: StructType) -> Column:
    """Return true for a line that is neither valid nor skipped."""
    return ~is_skipped(line) & ~_matches_schema(line, schema)


def rejection_reason(malformed_line: Column, schema: StructType) -> Column:
    """Return the first check that a malformed line fails: 'quoting', 'field_count' or 'number'."""
    has_valid_quoting = full_match(
        malformed_line, f"{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+"
    )
    has_valid_field_count = full_match(
        malformed_line, ",".join([_ANY_FIELD_PATTERN] * len(schema))
    )
    return (
        when(~has_valid_quoting, "quoting")
        .when(~has_valid_field_count, "field_count")
        .otherwise("number")
    )


def parse_line(valid_line: Column, schema: StructType) -> Column:
    """Parse a valid line into a struct. Fields are unquoted, null if empty, and never trimmed."""
    # The parser strips a byte order mark from the first line of each task. Prepending an empty
    # field makes every line parse the same way, regardless of partitioning.
    padded_schema = struct_of(struct_of(_padding=TEXT), schema).simpleString()
    return from_csv(concat(lit(","), valid_line), padded_schema, {"escape": '"'})


def _matches_schema(line: Column, schema: StructType) -> Column:
    return full_match(
        line, ",".join(_FIELD_PATTERN_BY_TYPE[field.dataType] for field in schema)
    )
