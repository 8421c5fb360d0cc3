"""Tests for strict CSV parsing, using synthetic, deliberately corrupted lines."""

import re
from random import Random

from starlot.operators.cleansing import split_valid_lines
from starlot.schemas import FILE_LINES_SCHEMA
from starlot.sources.csv_files import restore_files
from tests.awkward_tables import generate_edge_case_tables, generate_csv_line
from tests.support import collect_multiset, create_df

NUMERIC_FIELD_INDICES = (3, 4, 6, 7, 8)
VALID_LINE = 'B1,D1,Van-M1,100,2,DT1,1,1,2024,North,"Acme, ""Best"" Cars",Vanto'


def parse_csv_line_strict(line: str) -> list[str] | None:
    """Parse a line into fields character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char in "\r\n" or (state, char) == ("plain", '"'):
            return None
        if state == "quoted" and char != '"':
            fields[-1] += char
        elif char == '"':
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def judged(line: str) -> tuple | str:
    """Return the parsed values of a valid line, or the rejection reason for an invalid one."""
    fields = parse_csv_line_strict(line)
    if fields is None:
        return "quoting"
    if len(fields) != 12:
        return "field_count"
    values = [field or None for field in fields]
    for index in (index for index in NUMERIC_FIELD_INDICES if fields[index]):
        if not re.fullmatch("[+-]?[0-9]+", fields[index]):
            return "number"
        values[index] = int(fields[index])
        if not -(2**31) <= values[index] < 2**31:
            return "number"
    return tuple(values)


def test_line_validation_matches_reference_parser(spark):
    rng = Random(3)
    boundary_values = [
        2**31 + sign * 10**power for sign in (-1, 0, 1) for power in range(10)
    ]
    boundary_values += [-number for number in boundary_values]
    lines = [generate_csv_line(rng) for _ in range(3000)]
    lines += [VALID_LINE.replace("100", str(number)) for number in boundary_values]
    lines += [
        char + VALID_LINE + char
        for char in ("\N{BYTE ORDER MARK}", "\0", "#", "\t", "\x85")
    ]
    lines = [line for line in lines if line]
    expected = [(line, judged(line)) for line in lines]

    result = split_valid_lines(
        create_df(spark, "line_text string", [(line,) for line in lines])
    )

    assert collect_multiset(result.accepted) == collect_multiset(
        v for _, v in expected if isinstance(v, tuple)
    )
    assert collect_multiset(result.rejected) == collect_multiset(
        pair for pair in expected if isinstance(pair[1], str)
    )


def test_long_field_is_not_truncated(spark):
    name = 'a "b", ' * 100_000
    line = VALID_LINE.replace("North", '"' + name.replace('"', '""') + '"')
    result = split_valid_lines(
        create_df(spark, "line_text string", [(line,), ("," * 100_000,)])
    )
    assert result.accepted.first()["branch_name"] == name
    assert result.rejected.first()["reason"] == "field_count"


def test_lines_round_trip_through_files(spark, tmp_path):
    lines_df = create_df(
        spark, FILE_LINES_SCHEMA, generate_edge_case_tables(seed=2)["sales_file_lines"]
    )
    assert collect_multiset(
        restore_files(lines_df, f"{tmp_path}/files")
    ) == collect_multiset(lines_df, "file_name", "line_text")
    contents = [file.read_bytes() for file in tmp_path.rglob("*.txt")]
    assert contents and all(
        text.count(b"\n") == text.count(b"\r\n") for text in contents
    )
