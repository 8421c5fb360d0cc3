"""Exact Jaccard similarity self-join on the word shingle sets of documents.

1. Documents with identical sets are deduplicated to one representative.
2. Representatives that share a prefix shingle are grouped into candidate blocks (tiles), one per
   size band. A tile is keyed by its anchor, the minimum id containing the shingle, so all shingles
   shared by the same documents map to a single tile.
3. Each tile is filtered using only bitmap signatures; see `tiles`. Texts are then fetched for the
   remaining candidates only, and verified exactly.
4. A tile that is too large for one task is hash-partitioned into cells by two independent hashes,
   which connects a large cluster of near duplicates in linear time. Only members still outside the
   tile's largest component are then compared with all the others, in a grid of cells, again
   applying the signature filter first.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_union,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starlot.llm.common.arrays import to_list_array, lengths_to_offsets
from starlot.llm.common.columns import text_bytes
from starlot.llm.common.tables import filter_by_keys, settle
from starlot.llm.common.tasks import flat_map_texts, iter_chunks
from starlot.llm.jaccard.shingles import (
    ShingleOrder,
    index_prefix_length,
    probe_prefix_length,
    shingle_sets,
)
from starlot.llm.jaccard.tiles import (
    COARSE_BITS_PER_SHINGLE,
    SignatureTile,
    Tile,
    signature,
)
from starlot.operators.graphs import find_connected_components
from starlot.operators.joins import lookup_join

# Maximum number of frequent shingles moved to the end of the ordering. Never affects results.
MAX_COMMON_SHINGLES = 1 << 17
# Target number of shingles per cell. Each set counts as at least `MIN_WEIGHT` shingles.
SHINGLES_PER_CELL = 1 << 20
MIN_WEIGHT = 256
# The signatures of this many cells use less memory than the full sets of two cells.
SCREENED_CELLS = 32

_TILE_KEYS = ["anchor", "band"]
_CELL_KEYS = [*_TILE_KEYS, "row", "column"]
_POSTING_COLUMNS = ["doc_id", "n_shingles", "host"]


class JaccardJoin:
    """Match documents whose `words`-word shingle sets have Jaccard similarity >= `threshold`.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by length and
    a 56-bit hash. A text with fewer than `words` words forms one shingle. A null text or one with
    no words matches nothing. A row with a null id matches only its exact duplicates. Rows that
    share an id are each matched on their own text, and components containing that id are merged.

    `docs` is scanned three times, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        shingles_per_cell: int = SHINGLES_PER_CELL,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        self._words = words
        self._cell_shingles = shingles_per_cell
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
        texts = texts.withColumn("checksum", xxhash64("text"))
        self._sets = settle(self._describe_sets(texts))
        candidates = self._in_tiles(self._seat(self._meetings()))
        self._seats = self._in_tiles(self._regrouped(candidates))
        candidate_docs = self._representatives().join(
            self._seats, "doc_id", "left_semi"
        )
        candidate_keys = settle(candidate_docs.select("doc_id", "checksum"))
        self._texts = settle(
            filter_by_keys(texts, candidate_keys).select("doc_id", "text").distinct()
        )

    def members(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `representative_id` (minimum id per set)."""
        return self._for_each_row(self._set_names()).drop("digest")

    def pairs(self) -> DataFrame:
        """Return all matching representatives: `left_id` < `right_id`, `intersection` and `union`.

        A cluster of n distinct near duplicates has up to n * n / 2 pairs; `components` avoids
        enumerating them.
        """
        postings = self._seats.withColumns(
            {"label": col("doc_id"), "outside": lit(True)}
        )
        cells = _assign_grid_cells(postings.withColumn("rows", col("cells")))
        output_columns = ["left_id", "right_id", "intersection", "union"]
        return self._in_cells(cells, Tile.links, output_columns).distinct()

    def components(self) -> DataFrame:
        """Return `members` with `component_id`, the minimum id in the row's connected component."""
        roots = self._roots().toDF("representative_id", "root")
        rows = self._for_each_row(
            self._set_names().join(roots, "representative_id", "left")
        )
        component = coalesce("root", "representative_id").alias("component_id")
        return rows.select("doc_id", "n_shingles", "representative_id", component)

    def _describe_sets(self, texts: DataFrame) -> DataFrame:
        """Compute the size, digest, bitmap signature and prefix of each row's shingle set."""
        words, threshold = self._words, self._threshold
        order = texts.sparkSession.sparkContext.broadcast(
            _build_shingle_order(texts, words)
        )

        def summarize_sets(
            batch: pa.RecordBatch, chunk: list[bytes]
        ) -> dict[str, pa.Array]:
            sets = shingle_sets(chunk, words)
            prefixes = [
                order.value.first(s, probe_prefix_length(len(s), threshold))
                for s in sets
            ]
            digests = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
            signatures = [signature(s, COARSE_BITS_PER_SHINGLE).tobytes() for s in sets]
            return {
                "doc_id": batch["doc_id"],
                "checksum": batch["checksum"],
                "n_shingles": pa.array(map(len, sets)),
                "digest": pa.array(digests, pa.binary()),
                "signature": pa.array(signatures),
                "hosting": pa.array(
                    index_prefix_length(len(s), threshold) for s in sets
                ),
                "first": to_list_array(
                    lengths_to_offsets([*map(len, prefixes)]), np.concatenate(prefixes)
                ),
            }

        schema = (
            "doc_id long, checksum long, n_shingles long, digest binary, signature binary,"
            " hosting long, first array<long>"
        )
        return flat_map_texts(texts, summarize_sets, schema)

    def _representatives(self) -> DataFrame:
        set_columns = ("n_shingles", "signature", "hosting", "first")
        return (
            self._sets.dropna(subset=["doc_id", "digest"])
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                min_by("checksum", "doc_id").alias("checksum"),
                *(any_value(name).alias(name) for name in set_columns),
            )
        )

    def _set_names(self) -> DataFrame:
        return self._representatives().select(
            "digest", col("doc_id").alias("representative_id")
        )

    def _for_each_row(self, by_digest: DataFrame) -> DataFrame:
        rows = self._sets.select("doc_id", "n_shingles", "digest")
        joined = lookup_join(rows, by_digest, "digest", skewed_like=rows)
        return joined.withColumn(
            "representative_id", coalesce("representative_id", "doc_id")
        )

    def _meetings(self) -> DataFrame:
        """Pair each representative with the `anchor` of every prefix shingle it shares."""
        postings = (
            self._representatives()
            .select("*", posexplode("first").alias("place", "shingle"))
            .withColumn("host", col("place") < col("hosting"))
            .select("shingle", "doc_id", "n_shingles", "host")
        )
        # Only common shingles can be hot keys, and there are at most `MAX_COMMON_SHINGLES` of them.
        common = postings.filter("shingle < 0")
        rare = postings.filter("shingle >= 0")
        aggregates = {"anchor": F.min("doc_id"), "sharers": count("*")}
        common_stats = common.groupBy("shingle").agg(
            *(v.alias(k) for k, v in aggregates.items())
        )
        shingle_window = Window.partitionBy("shingle")
        return (
            rare.withColumns(
                {name: agg.over(shingle_window) for name, agg in aggregates.items()}
            )
            .unionByName(common.join(broadcast(common_stats), "shingle"))
            .filter(col("sharers") > 1)
            .groupBy("anchor", "doc_id", "n_shingles")
            .agg(bool_or("host").alias("host"))
        )

    def _seat(self, postings: DataFrame) -> DataFrame:
        """Assign each set to the tile of its size band, and as a probe only to the band below."""
        band_width = math.log(1 / self._threshold) + 1e-6
        return postings.withColumn("below", explode(lit([0, 1]))).select(
            "anchor",
            (floor(log("n_shingles") / band_width) - col("below")).alias("band"),
            "doc_id",
            "n_shingles",
            (col("host") & (col("below") == 0)).alias("host"),
        )

    def _in_tiles(self, postings: DataFrame) -> DataFrame:
        """Keep the postings of tiles with a candidate pair, adding each tile's size in `cells`."""
        postings = settle(postings)
        tiles = postings.groupBy(*_TILE_KEYS).agg(
            ceil(F.sum(_doc_weight()) / self._cell_shingles).alias("cells"),
            count("*").alias("seats"),
            bool_or("host").alias("has_host"),
        )
        candidate_tiles = tiles.filter(col("has_host") & (col("seats") > 1)).drop(
            "has_host"
        )
        return settle(
            lookup_join(
                postings, candidate_tiles, _TILE_KEYS, "inner", skewed_like=postings
            )
        )

    def _regrouped(self, postings: DataFrame) -> DataFrame:
        """Split tiles into candidate groups by signature, leaving oversized tiles unsplit."""
        max_postings = self._cell_shingles / MIN_WEIGHT
        fits_in_task = (col("cells") <= SCREENED_CELLS) & (col("seats") <= max_postings)
        filtered = self._screened(
            postings.filter(fits_in_task).withColumn("label", col("doc_id")), _TILE_KEYS
        )
        return (
            postings.filter(~fits_in_task)
            .select(*_TILE_KEYS, *_POSTING_COLUMNS)
            .union(filtered.select("group", "band", *_POSTING_COLUMNS))
            .groupBy(*_TILE_KEYS, "doc_id", "n_shingles")
            .agg(bool_or("host").alias("host"))
        )

    def _screened(self, postings: DataFrame, partition_keys: list[str]) -> DataFrame:
        """Keep postings whose signature may match another label in their partition; add `group`."""
        threshold = self._threshold

        def filter_by_signature(tile: pa.Table) -> pa.Table:
            signatures = [
                np.frombuffer(raw, np.uint64) for raw in tile["signature"].to_pylist()
            ]
            sizes, labels, is_host = (
                tile[c].to_numpy() for c in ("n_shingles", "label", "host")
            )
            groups = SignatureTile(
                sizes, signatures, labels, is_host, threshold
            ).groups()
            grouped = tile.drop_columns("signature").append_column(
                "group", pa.array(groups)
            )
            return grouped.filter(np.isin(groups, groups[groups != labels]))

        signatures = self._representatives().select("doc_id", "n_shingles", "signature")
        joined = postings.select(*partition_keys, *_POSTING_COLUMNS, "label").join(
            signatures, ["doc_id", "n_shingles"]
        )
        schema = (
            joined.drop("signature")
            .withColumn("group", col("label"))
            .schema.toNullable()
        )
        return joined.groupBy(*partition_keys).applyInArrow(filter_by_signature, schema)

    def _roots(self) -> DataFrame:
        """Map each matched, non-root representative to its component's root (minimum id)."""
        seeds = F.slice(lit([0, 1]), 1, least("cells", lit(2)).cast("int"))
        cells = transform(
            seeds, lambda seed: _cell_struct(seed, _hash_bucket(seed, col("cells")))
        )
        bucketed = self._seats.select("*", col("doc_id").alias("label"), inline(cells))
        roots = find_connected_components(settle(self._merges(bucketed)))
        oversized = self._seats.filter(col("cells") > 1)
        if oversized.isEmpty():
            return roots
        grid = settle(
            self._screened(
                _assign_grid_cells(self._with_outsiders(oversized, roots)), _CELL_KEYS
            )
        )
        new_edges = settle(self._merges(grid))
        return (
            roots
            if new_edges.isEmpty()
            else find_connected_components(roots.union(new_edges))
        )

    def _with_outsiders(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Keep the postings of multi-component tiles, flagging those `outside` the largest one."""
        with_roots = postings.join(roots.toDF("doc_id", "label"), "doc_id", "left")
        labelled = settle(with_roots.withColumn("label", coalesce("label", "doc_id")))
        groups = labelled.groupBy(*_TILE_KEYS, "label").agg(
            F.sum(_doc_weight()).alias("weight")
        )
        outside_weight = F.sum("weight") - F.max("weight")
        tiles = groups.groupBy(*_TILE_KEYS).agg(
            max_by("label", struct("weight", "label")).alias("main"),
            ceil(outside_weight / self._cell_shingles).alias("rows"),
        )
        unresolved = lookup_join(
            labelled,
            tiles.filter("rows > 0"),
            _TILE_KEYS,
            "inner",
            skewed_like=labelled,
        )
        return unresolved.withColumn("outside", col("label") != col("main"))

    def _merges(self, cells: DataFrame) -> DataFrame:
        return self._in_cells(cells, Tile.merged_labels, ["label", "least"])

    def _in_cells(
        self,
        cells: DataFrame,
        compare: Callable[[Tile], Iterator[tuple]],
        output_columns: list[str],
    ) -> DataFrame:
        """Join texts to cells and run `compare` on each cell, returning bigint `output_columns`."""
        words, threshold = self._words, self._threshold

        def compare_cell(cell: pa.Table) -> pa.Table:
            sets = [
                s
                for _, texts in iter_chunks(cell["text"])
                for s in shingle_sets(texts, words)
            ]
            tile = Tile(
                sets, cell["label"].to_numpy(), cell["host"].to_numpy(), threshold
            )
            matches = np.fromiter(compare(tile), (np.int64, len(output_columns)))
            return pa.table(list(matches.T), output_columns)

        with_texts = cells.join(self._texts, "doc_id").select(
            *_CELL_KEYS, "label", "host", "text"
        )
        schema = ", ".join(f"`{name}` long" for name in output_columns)
        return with_texts.groupBy(*_CELL_KEYS).applyInArrow(compare_cell, schema)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each `JaccardJoin` component.

    Texts with no words and rows with a null id are all kept. Rows with the same id and text are
    deduplicated.
    """
    components = (
        JaccardJoin(docs, words, threshold).components().dropna(subset="doc_id")
    )
    is_root = bool_or(col("doc_id") == col("component_id")).alias("leads")
    by_id = components.groupBy("doc_id").agg(is_root, count("*").alias("rows"))
    duplicates = settle(by_id.filter(~col("leads") | (col("rows") > 1)))
    unique_docs = filter_by_keys(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.filter("leads").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _build_shingle_order(texts: DataFrame, words: int) -> ShingleOrder:
    """Build the ordering from the shingles that repeat most across documents within a chunk."""

    def count_repeated_shingles(
        _: pa.RecordBatch, chunk: list[bytes]
    ) -> dict[str, np.ndarray]:
        sets = shingle_sets(list(set(chunk)), words)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        return {"shingle": shingles[counts > 1], "sets": counts[counts > 1]}

    most_common = (
        flat_map_texts(
            texts.select("text"), count_repeated_shingles, "shingle long, sets long"
        )
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
        .orderBy(desc("sets"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    return ShingleOrder(most_common.toArrow()["shingle"].to_numpy()[::-1])


def _assign_grid_cells(postings: DataFrame) -> DataFrame:
    """Replicate each posting along one column of its tile's grid, plus one row if `outside`."""
    own_row = _hash_bucket(lit(0), col("rows"))
    own_column = _hash_bucket(lit(1), col("cells"))
    all_rows, all_columns = (
        sequence(lit(0), col(name) - 1) for name in ("rows", "cells")
    )
    column_cells = transform(all_rows, lambda row: _cell_struct(row, own_column))
    row_cells = transform(all_columns, lambda column: _cell_struct(own_row, column))
    cells = when(col("outside"), array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    return postings.select("*", inline(cells))


def _doc_weight() -> Column:
    return greatest("n_shingles", lit(MIN_WEIGHT))


def _hash_bucket(seed: Column, num_buckets: Column) -> Column:
    return pmod(xxhash64(seed, "doc_id"), num_buckets)


def _cell_struct(row: Column, column: Column) -> Column:
    return struct(row.alias("row"), column.alias("column"))
