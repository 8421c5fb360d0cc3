"""Fuzzy string matching by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
    transform,
)

from starlot.operators.joins import lookup_join

_SEGMENT_JOIN_KEYS = ["_length", "_piece_no", "_piece"]


def find_fuzzy_matches(
    df: DataFrame,
    text_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Return all pairs of input and reference strings within `max_edits`, with `edit_distance`.

    Each reference string is split into `max_edits` + 1 segments. The edits cannot affect them all,
    so any match contains at least one segment unchanged, shifted by at most `max_edits` positions
    (Li et al., "Pass-Join", 2011). An equi-join on the segments therefore finds every match.
    """
    segment_count = max_edits + 1
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    offsets = sequence(lit(-max_edits), lit(max_edits))
    reference_segments = (
        reference_df.withColumn("_length", length(reference_col))
        .withColumn("_piece_no", segment_indices)
        .withColumn("_piece", _piece(reference_col, segment_count, lit(0)))
    )
    shifted_segments = transform(
        offsets, lambda shift: _piece(text_col, segment_count, shift)
    )
    probe_segments = (
        df.withColumn(
            "_length",
            explode(transform(offsets, lambda delta: length(text_col) + delta)),
        )
        .withColumn("_piece_no", segment_indices)
        .withColumn("_piece", explode(array_distinct(shifted_segments)))
    )
    distance = levenshtein(text_col, reference_col, max_edits).alias("edit_distance")
    return (
        lookup_join(probe_segments, reference_segments, _SEGMENT_JOIN_KEYS, "inner")
        .select(*df.columns, *reference_df.columns, distance)
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def _piece(text_col: str, segment_count: int, shift: Column) -> Column:
    """Extract segment `_piece_no`, using the bounds for a string of `_length` offset by `shift`."""
    start, end = (
        floor((col("_piece_no") + boundary) * col("_length") / segment_count).cast(
            "int"
        )
        for boundary in (0, 1)
    )
    return substring(text_col, start + shift + 1, end - start)
