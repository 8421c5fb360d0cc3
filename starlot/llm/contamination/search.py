"""Find benchmark passages in a corpus in a single scan, without shuffling the documents."""

from collections import defaultdict
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    flatten,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from starlot.llm.common.array_files import map_object, write_object
from starlot.llm.common.arrays import (
    distinct,
    to_list_array,
    find_run_bounds,
    expand_spans,
)
from starlot.llm.common.columns import (
    optimization_barrier,
    text_bytes,
    temp_column_name,
)
from starlot.llm.common.tasks import map_text_column, iter_chunks, ship_library
from starlot.llm.common.words import ALPHANUMERIC_TOKEN_PATTERN, TokenizedTexts
from starlot.llm.contamination.wu_manber import WuManber
from starlot.operators.ordering import compute_running_total
from starlot.sources.scratch import create_workspace

# This much benchmark text produces about 100 MB of search tables.
MAX_BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = "struct<n_words: long, hit_words: array<long>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `hit_words`, `item_ids` and `contaminated` columns to the documents.

    `benchmark` has columns `item_id` and `text`. Matching ignores ASCII punctuation and case. Every
    sequence of `window` consecutive words in an item is a search pattern; shorter items are matched
    whole. `hit_words` holds the 0-based positions of the document's words covered by a match, and
    `item_ids` holds the ids of the matched items as sorted strings.

    Search tables are broadcast for benchmarks of up to `max_block_bytes`. Larger benchmarks are
    split into blocks whose tables are written to shared storage, and each task searches its texts
    against one block at a time. In both cases the documents are read once.

    Null texts and texts without words match nothing. Rows that share an item id count as one item.
    Items with a null id produce hits but are omitted from `item_ids`. Each document row is searched
    independently.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    match_col = temp_column_name("found")
    items = _non_empty_items_with_size(benchmark)
    if (items.agg(F.sum("size")).first()[0] or 0) <= max_block_bytes:
        with_matches = docs.withColumn(
            match_col, optimization_barrier(_search(items, window))
        )
    else:
        block_matches = optimization_barrier(
            _search_blocks(items, window, max_block_bytes)
        )
        with_matches = docs.withColumn(match_col, block_matches).withColumn(
            match_col, _merge_block_matches(col(match_col))
        )
    columns = {
        name: col(match_col)[name] for name in ("n_words", "hit_words", "item_ids")
    }
    columns["contaminated"] = F.size(columns["hit_words"]) > 0
    return with_matches.withColumns(columns).drop(match_col)


class BenchmarkWindows:
    """A search index over the word windows of benchmark items.

    Uses one matcher per pattern length, so that short patterns do not slow down longer ones.
    """

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        self._item_ids = item_ids
        self._searches = []
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_PATTERN)
        lengths = np.minimum(words.counts, window)
        for length in distinct(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            starts = expand_spans(words.bounds[items], words.counts[items] - length + 1)
            matcher = WuManber(words, starts, length)
            pattern_order = np.argsort(matcher.pattern_of)
            pattern_bounds = find_run_bounds(matcher.pattern_of[pattern_order])
            self._searches.append(
                (matcher, words.text_of(starts[pattern_order]), pattern_bounds)
            )

    def search(self, texts: list[bytes]) -> pa.StructArray:
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_PATTERN)
        hashes = words.hashes()
        is_hit = np.zeros(len(words), bool)
        items_by_text: dict[int, set[int]] = defaultdict(set)
        for matcher, items, bounds in self._searches:
            starts, patterns = matcher.find(words, hashes)
            for offset in range(matcher.length):
                is_hit[starts + offset] = True
            for text_idx, pattern in set(
                zip(words.text_of(starts).tolist(), patterns.tolist())
            ):
                items_by_text[text_idx].update(
                    items[bounds[pattern] : bounds[pattern + 1]].tolist()
                )
        hits = np.flatnonzero(is_hit)
        positions = hits - words.bounds[words.text_of(hits)]
        item_ids = [
            sorted(
                {self._item_ids[item] for item in items_by_text.get(text_idx, ())}
                - {None}
            )
            for text_idx in range(len(texts))
        ]
        columns = {
            "n_words": pa.array(words.counts),
            "hit_words": to_list_array(hits.searchsorted(words.bounds), positions),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }
        return pa.record_batch(columns).to_struct_array()


def _non_empty_items_with_size(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    size = F.length("text") + coalesce(octet_length("item_id"), lit(0))
    return items.filter(F.length("text") > 0).withColumn("size", size)


def _build_benchmark_windows(items: pa.Table, window: int) -> BenchmarkWindows:
    return BenchmarkWindows(
        items["item_id"].to_pylist(), items["text"].to_pylist(), window
    )


def _search(items: DataFrame, window: int) -> Column:
    """Return each row's matches against a benchmark that is small enough to broadcast."""
    spark = items.sparkSession
    windows_bc = spark.sparkContext.broadcast(
        _build_benchmark_windows(items.toArrow(), window)
    )
    return map_text_column(
        spark, lambda texts: windows_bc.value.search(texts), _MATCH_SCHEMA
    )


def _search_blocks(items: DataFrame, window: int, max_bytes: int) -> Column:
    """Return each row's matches as an array with one element per benchmark block."""
    paths = _write_blocks(items, window, max_bytes)

    def search_blocks(texts: pa.Array) -> pa.Array:
        tables = map(map_object, paths)
        matches = [
            windows.search(chunk)
            for windows in tables
            for _, chunk in iter_chunks(texts)
        ]
        text_order = (
            np.arange(len(paths) * len(texts)).reshape(len(paths), -1).T.ravel()
        )
        offsets = np.arange(len(texts) + 1) * len(paths)
        return to_list_array(offsets, pa.concat_arrays(matches).take(text_order))

    return arrow_udf(search_blocks, f"array<{_MATCH_SCHEMA}>")(text_bytes())


def _write_blocks(items: DataFrame, window: int, max_bytes: int) -> list[str]:
    """Write the search tables for each block of items and return the file paths.

    A block holds at most `max_bytes`, excluding its last item.
    """
    ship_library(items.sparkSession)
    output_dir = create_workspace(items.sparkSession) / "benchmark"

    def write_block(block: pa.Table) -> pa.Table:
        # A failed task attempt leaves an orphaned file that is never read.
        location = f"{output_dir}/{uuid4().hex}.windows"
        write_object(location, _build_benchmark_windows(block, window))
        return pa.table({"location": [location]})

    with_totals, _ = compute_running_total(
        items.distinct(), ["item_id", "text"], "size", "end", "number"
    )
    blocks = with_totals.withColumn(
        "block", floor((col("end") - col("size")) / max_bytes)
    )
    locations = blocks.groupBy("block").applyInArrow(write_block, "location string")
    return [row.location for row in locations.collect()]


def _merge_block_matches(block_matches: Column) -> Column:
    def union_field(name: str) -> Column:
        return sort_array(array_distinct(flatten(block_matches[name]))).alias(name)

    n_words = block_matches[0]["n_words"].alias("n_words")
    return struct(n_words, union_field("hit_words"), union_field("item_ids"))
