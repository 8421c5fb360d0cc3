"""Split a corpus into groups of passages so that identical windows are always in the same group.

A window whose anchor occurs only once cannot be a duplicate and is dropped. Every other window is
grouped by the first location of its anchor. This keeps a long duplicated span contiguous and
co-locates it with the original and all other copies.

A passage is a row of `doc`, `variant`, `start` and `text`: a byte range of the document keyed by
`doc` and `variant`. It represents all windows it fully contains, and no window is in two passages.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, spark_partition_id

from starlot.llm.common.arrays import (
    find_in_sorted,
    to_list_array,
    lengths_to_offsets,
    find_run_bounds,
    expand_spans,
)
from starlot.llm.common.columns import text_bytes
from starlot.llm.common.tables import settle
from starlot.llm.common.tasks import (
    group_batches_by,
    flat_map_texts,
    iter_chunks,
    ship_library,
)
from starlot.llm.substrings.anchors import find_anchors

POSITION_COLUMNS = ["doc", "variant", "start"]
MAX_PASSAGE_WINDOWS = 512
# Approximate maximum number of anchors per passage block and per fingerprint bucket.
BLOCK_ANCHORS = 1 << 19
BLOCKS_PER_TASK = 4

_POSITION_SCHEMA = "doc long, variant long, start long"


def find_candidate_passages(
    passages_df: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return the sub-passages whose anchors of `ngram_size` bytes repeat, each with a `group`.

    There are too many anchors to shuffle as individual rows, so they are batched into arrays. Each
    block of passages sends its fingerprints to their buckets and receives the groups of those that
    repeat. Fingerprints are deduplicated per block first, so common phrases do not skew a bucket.
    """
    anchors_df = settle(_compute_anchors(passages_df, window, ngram_size))
    num_blocks = (anchors_df.agg(F.sum("anchors")).first()[0] or 0) / BLOCK_ANCHORS
    parallelism = passages_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(math.ceil(num_blocks / BLOCKS_PER_TASK), parallelism)

    repeated_df = (
        _summarize_by_bucket(anchors_df, num_tasks * BLOCKS_PER_TASK)
        .repartition(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _find_repeated_anchors,
            "block long, fingerprints array<long>, groups array<long>",
        )
    )
    schema = (
        f"{_POSITION_SCHEMA}, runs array<struct<first: long, end: long, group: long>>"
    )
    candidates_df = (
        anchors_df.select("block", *POSITION_COLUMNS, "fingerprints", "windows")
        .repartition(num_tasks, "block")
        .groupBy("block")
        .cogroup(repeated_df.repartition(num_tasks, "block").groupBy("block"))
        .applyInArrow(_find_candidate_runs, schema)
    )
    candidates_df = settle(candidates_df.dropDuplicates(POSITION_COLUMNS))
    return _extract_runs(
        passages_df.select(*POSITION_COLUMNS, "text").join(
            candidates_df, POSITION_COLUMNS
        ),
        window,
    )


def _compute_anchors(passages_df: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Compute each passage's anchors and `block`. Stage the result: blocks depend on row order."""
    ship_library(passages_df.sparkSession)
    anchors_per_block = BLOCK_ANCHORS

    def compute_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        anchor_count = 0
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                anchors = find_anchors(texts, window, ngram_size)
                offsets = anchors.text.searchsorted(np.arange(len(texts) + 1))
                columns = {
                    **{name: batch[name][rows] for name in POSITION_COLUMNS},
                    "block": (anchor_count + offsets[:-1]) // anchors_per_block,
                    "anchors": np.diff(offsets),
                    "fingerprints": to_list_array(offsets, anchors.fingerprint),
                    "windows": to_list_array(
                        offsets, (anchors.end - anchors.start).astype(np.int32)
                    ),
                    "repeats": to_list_array(offsets, anchors.uses > 1),
                }
                yield pa.record_batch(columns)
                anchor_count += offsets[-1]

    schema = (
        f"{_POSITION_SCHEMA}, block long, anchors long,"
        " fingerprints array<long>, windows array<int>, repeats array<boolean>"
    )
    anchors_df = passages_df.select(
        *POSITION_COLUMNS, text_bytes().alias("text")
    ).mapInArrow(compute_partition_anchors, schema)
    block_offset = shiftleft(spark_partition_id().cast("bigint"), 32)
    return anchors_df.withColumn("block", block_offset + col("block"))


def _summarize_by_bucket(anchors: DataFrame, num_buckets: int) -> DataFrame:
    """Apply `_summarize_fingerprints` to each block and emit one row per non-empty bucket."""

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block_batches in group_batches_by(batches, "block"):
            block = pa.Table.from_batches(block_batches)
            rows, starts, _ = _anchor_window_ranges(block)
            # Each value in `places` packs the document ID and the anchor's approximate offset.
            segments = (block["start"].to_numpy()[rows] + starts) // MAX_PASSAGE_WINDOWS
            places = (block["doc"].to_numpy()[rows] << 20) + segments % (1 << 20)
            summary = _summarize_fingerprints(
                _flatten_to_numpy(block["fingerprints"]),
                places,
                _flatten_to_numpy(block["repeats"]),
            )
            bucket_ids = (summary["fingerprints"] >> 32) * num_buckets >> 32
            bounds = find_run_bounds(bucket_ids)
            keys = {
                "block": np.full(len(bounds) - 1, block_id),
                "bucket": bucket_ids[bounds[:-1]],
            }
            yield pa.record_batch(
                keys | {name: to_list_array(bounds, summary[name]) for name in summary}
            )

    schema = (
        "block long, bucket long,"
        " fingerprints array<long>, places array<long>, repeats array<boolean>"
    )
    return anchors.mapInArrow(summarize_blocks, schema)


def _summarize_fingerprints(
    fingerprints: np.ndarray, places: np.ndarray, repeats: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the sorted distinct fingerprints, each with its first location and a repeat flag."""
    order = fingerprints.argsort()
    sorted_fingerprints = fingerprints[order]
    bounds = find_run_bounds(sorted_fingerprints)
    first_indices = bounds[:-1]
    return {
        "fingerprints": sorted_fingerprints[first_indices],
        "places": np.minimum.reduceat(places[order], first_indices),
        "repeats": repeats[order[first_indices]] | (np.diff(bounds) > 1),
    }


def _find_repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's fingerprints that repeat in the corpus, with their groups."""
    fingerprints = _flatten_to_numpy(bucket["fingerprints"])
    summary = _summarize_fingerprints(
        fingerprints,
        _flatten_to_numpy(bucket["places"]),
        _flatten_to_numpy(bucket["repeats"]),
    )
    repeated, groups = (
        summary[name][summary["repeats"]] for name in ("fingerprints", "places")
    )
    lookup_indices = find_in_sorted(repeated, fingerprints)
    matches = np.flatnonzero(lookup_indices >= 0)
    offsets = matches.searchsorted(_list_offsets(bucket["fingerprints"]))
    columns = {
        "block": bucket["block"],
        "fingerprints": to_list_array(offsets, fingerprints[matches]),
        "groups": to_list_array(offsets, groups[lookup_indices[matches]]),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _find_candidate_runs(block: pa.Table, repeated: pa.Table) -> pa.Table:
    """Return a block's passages that have repeated anchors, with the `runs` of matching windows."""
    fingerprints = _flatten_to_numpy(repeated["fingerprints"])
    order = fingerprints.argsort()
    lookup_indices = find_in_sorted(
        fingerprints[order], _flatten_to_numpy(block["fingerprints"])
    )
    matches = np.flatnonzero(lookup_indices >= 0)
    groups = _flatten_to_numpy(repeated["groups"])[order[lookup_indices[matches]]]
    rows, *runs = _merge_adjacent_runs(
        *(values[matches] for values in _anchor_window_ranges(block)), groups
    )
    bounds = find_run_bounds(rows)
    runs = to_list_array(
        bounds, pa.StructArray.from_arrays(runs, ["first", "end", "group"])
    )
    return (
        block.select(POSITION_COLUMNS)
        .take(rows[bounds[:-1]])
        .append_column("runs", runs)
    )


def _anchor_window_ranges(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's row index and its [start, end) window range within the passage."""
    list_offsets = _list_offsets(block["windows"])
    window_offsets = lengths_to_offsets(_flatten_to_numpy(block["windows"]))
    rows = np.repeat(np.arange(len(block)), np.diff(list_offsets))
    shifts = window_offsets[list_offsets[:-1]][rows]
    return rows, window_offsets[:-1] - shifts, window_offsets[1:] - shifts


def _merge_adjacent_runs(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent runs with the same row and group, up to `MAX_PASSAGE_WINDOWS` windows each.

    Return the row index, start, end and group of each resulting run.
    """
    cumulative_gaps = ends - np.cumsum(ends - starts)
    bounds = find_run_bounds(rows, groups, cumulative_gaps)
    first_indices = bounds[:-1]
    ends = ends[bounds[1:] - 1]
    chunk_counts = (ends - starts[first_indices] - 1) // MAX_PASSAGE_WINDOWS + 1
    first_indices = first_indices.repeat(chunk_counts)
    ends = ends.repeat(chunk_counts)
    chunk_starts = (
        starts[first_indices] + expand_spans(0, chunk_counts) * MAX_PASSAGE_WINDOWS
    )
    return (
        rows[first_indices],
        chunk_starts,
        np.minimum(chunk_starts + MAX_PASSAGE_WINDOWS, ends),
        groups[first_indices],
    )


def _extract_runs(passages_df: DataFrame, window: int) -> DataFrame:
    """Extract the bytes covered by each of a passage's `runs` as a new passage."""

    def slice_passages(rows: pa.RecordBatch, texts: list[bytes]) -> dict[str, pa.Array]:
        row_indices = np.repeat(
            np.arange(len(rows)), rows["runs"].value_lengths().to_numpy()
        )
        starts, ends, groups = (
            field.to_numpy() for field in rows["runs"].flatten().flatten()
        )
        slices = zip(
            row_indices.tolist(), starts.tolist(), (ends + window - 1).tolist()
        )
        return {
            "doc": rows["doc"].take(row_indices),
            "variant": rows["variant"].take(row_indices),
            "start": rows["start"].to_numpy()[row_indices] + starts,
            "group": groups,
            "text": pa.array(
                [texts[i][start:end] for i, start, end in slices], pa.binary()
            ),
        }

    return flat_map_texts(
        passages_df, slice_passages, f"{_POSITION_SCHEMA}, group long, text binary"
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _list_offsets(lists: pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())
