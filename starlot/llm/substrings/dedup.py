"""Deduplicate long byte substrings across a corpus, keeping the first occurrence of each.

The result matches that of a single suffix array over the whole corpus (Lee et al., "Deduplicating
Training Data Makes Language Models Better", 2022), but each task only needs its own text:
`passages` co-locates identical windows, and each part of a shard gets its own suffix array.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starlot.llm.common.arrays import to_list_array, merge_spans, lengths_to_offsets
from starlot.llm.common.columns import text_bytes
from starlot.llm.common.tables import filter_by_keys, settle
from starlot.llm.common.tasks import flat_map_texts
from starlot.llm.substrings.induced_sort import MAX_DEPTH
from starlot.llm.substrings.passages import POSITION_COLUMNS, find_candidate_passages
from starlot.llm.substrings.shards import repeated_spans_by_part
from starlot.llm.substrings.spill import SpillDirectory
from starlot.operators.joins import lookup_join, union_all
from starlot.sources.scratch import create_workspace

SHARD_BYTES = 8 << 20
# A task sorts its groups in parts of about this size, so only larger groups spill to disk.
PART_BYTES = 1 << 19
# Maximum number of suffix tuples that each of a task's queues or spill buffers holds in memory.
MAX_IN_MEMORY_TUPLES = 1 << 20

_DOCUMENT_KEYS = ["doc", "variant"]
_MAX_DOC_ID = (1 << 63) - 1


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window: int = 100,
    shard_bytes: int = SHARD_BYTES,
    memory_tuples: int = MAX_IN_MEMORY_TUPLES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes for each input row.

    A byte of UTF-8 text is removed if it is in a substring of `window` bytes that also occurs
    earlier: in a document with a lower ID, or at a lower offset in the same document. Spans are
    half-open [`start`, `end`) and never overlap or touch. `kept` is binary because a span may end
    inside a character. Nothing is removed from null or empty texts, or any shorter than the window.

    Null IDs sort last. Rows with the same ID and text count as one document and get the same
    result. Different texts with the same ID are separate documents, ordered by hash.
    `docs_df` is scanned several times, so materialize it first if it is expensive to compute.
    """
    if not 1 <= window <= MAX_DEPTH:
        raise ValueError(f"the window must have 1 to {MAX_DEPTH} bytes")
    doc_id = col("doc_id").cast("bigint")
    # Few texts share a non-null ID, so a short hash is enough; any number may have a null ID.
    variant = when(doc_id.isNull(), xxhash64(text_bytes())).otherwise(
        crc32(text_bytes())
    )
    texts_df = docs_df.select(
        doc_id,
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("doc"),
        variant.alias("variant"),
        lit(0).cast("bigint").alias("start"),
        text_bytes().alias("text"),
    )
    eligible_df = texts_df.filter(length("text") >= window)
    passages_df, duplicate_spans_df = _deduplicate_passages(
        find_candidate_passages(eligible_df, window, (window + 1) // 2)
    )
    span_dfs = [duplicate_spans_df]

    # A phrase that occurs in many different contexts creates a skewed group. Regrouping with
    # window-sized anchors leaves only true repeats, which can then be deduplicated.
    group_sizes_df = passages_df.groupBy("group").agg(
        F.sum(length("text")).alias("size")
    )
    skewed_groups_df = settle(
        group_sizes_df.filter(col("size") > shard_bytes).select("group")
    )
    if not skewed_groups_df.isEmpty():
        regrouped_df = find_candidate_passages(
            filter_by_keys(passages_df, skewed_groups_df), window, window
        )
        deduplicated_df, duplicate_spans_df = _deduplicate_passages(regrouped_df)
        passages_df = filter_by_keys(
            passages_df, skewed_groups_df, "left_anti"
        ).unionByName(deduplicated_df)
        span_dfs.append(duplicate_spans_df)

    span_dfs.append(_sort_shards(passages_df, window, shard_bytes, memory_tuples))
    spans_agg = collect_set(struct("start", "end")).alias("spans")
    doc_spans_df = settle(union_all(span_dfs).groupBy(*_DOCUMENT_KEYS).agg(spans_agg))
    joined_df = lookup_join(
        texts_df, doc_spans_df, _DOCUMENT_KEYS, skewed_like=texts_df
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return flat_map_texts(
        joined_df.select("doc_id", "text", "spans"), _cut_spans, schema
    )


def _deduplicate_passages(passages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each passage, and the spans of the duplicates to remove.

    Identical passages are combined before the shuffle, so a text with millions of copies is sorted
    only once.
    """
    passages_df = settle(passages_df)
    first_position = F.min(struct(*POSITION_COLUMNS)).alias("first")
    unique_df = settle(
        passages_df.groupBy("group", "text")
        .agg(first_position)
        .select("first.*", "group", "text")
    )
    spans_df = passages_df.select(
        *POSITION_COLUMNS, (col("start") + length("text")).alias("end")
    )
    return unique_df, spans_df.join(
        unique_df.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti"
    )


def _sort_shards(
    passages_df: DataFrame, window: int, shard_bytes: int, memory_tuples: int
) -> DataFrame:
    spill_path = create_workspace(passages_df.sparkSession) / "suffixes"
    total_bytes = passages_df.agg(F.sum(length("text"))).first()[0] or 1
    parallelism = passages_df.sparkSession.sparkContext.defaultParallelism

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with SpillDirectory(spill_path, memory_tuples) as spill:
            yield from repeated_spans_by_part(batches, window, spill)

    num_tasks = max(math.ceil(total_bytes / shard_bytes), parallelism)
    part_id = pmod(xxhash64("group"), math.ceil(total_bytes / num_tasks / PART_BYTES))
    sharded_df = passages_df.repartition(num_tasks, "group").withColumn("part", part_id)
    schema = "doc long, variant long, start long, end long"
    return sharded_df.sortWithinPartitions("part", *POSITION_COLUMNS).mapInArrow(
        sort_shard, schema
    )


def _cut_spans(rows: pa.RecordBatch, texts: list[bytes]) -> dict[str, pa.Array]:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    sizes = np.array([len(text) for text in texts])
    # A one-byte gap between texts prevents spans from merging across texts.
    text_offsets = lengths_to_offsets(sizes + 1)
    shifts = np.repeat(
        text_offsets[:-1], rows["spans"].value_lengths().fill_null(0).to_numpy()
    )
    global_spans = (
        field.to_numpy() + shifts for field in rows["spans"].flatten().flatten()
    )
    starts, ends = merge_spans(*global_spans)
    span_offsets = starts.searchsorted(text_offsets)
    shifts = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    starts, ends = starts - shifts, ends - shifts
    deduplicated_texts = [
        b"".join(text[a:b] for a, b in zip([0, *ends[lo:hi]], [*starts[lo:hi], None]))
        for text, lo, hi in zip(texts, span_offsets, span_offsets[1:])
    ]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": sizes,
        "removed": to_list_array(span_offsets, spans),
        "kept": pa.array(deduplicated_texts, pa.binary()),
    }
