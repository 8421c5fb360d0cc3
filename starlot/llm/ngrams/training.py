"""Count all n-grams in a corpus and write them to shared storage as bounded-size trie shards."""

import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit

from starlot.llm.common.array_files import write_arrays
from starlot.llm.common.arrays import pack, unpack
from starlot.llm.common.tables import settle
from starlot.llm.common.tasks import iter_chunks
from starlot.llm.ngrams.encoding import encode_blocks, unpack_block_tokens
from starlot.llm.ngrams.model import LanguageModel
from starlot.llm.ngrams.routing import MERGE_BYTES, Routing, distinct_ngrams
from starlot.llm.ngrams.trie import Smoothing, Trie, build_trie
from starlot.llm.ngrams.vocabulary import IdRuns, Vocabulary, count_words
from starlot.sources.files import StoragePath
from starlot.sources.scratch import create_workspace, staging_scope

MAX_WORDS = 1 << 19
SHARD_TOKENS = 1 << 20
# Approximate cap on the fraction of `SHARD_TOKENS` that one first word contributes to a shard.
_WORD_SHARE = 1 / 16


@staging_scope()
def train_language_model(
    docs: DataFrame,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    max_words: int = MAX_WORDS,
    shard_tokens: int = SHARD_TOKENS,
    folder: str | None = None,
) -> LanguageModel:
    """Train an unpruned n-gram model of the given `order` on all documents.

    Each text is tokenized into words, with A-Z lowercased, plus an end token, so a null or empty
    text is just the end token. Duplicate rows are all counted, and ids may be null. At most
    `max_words` words are broadcast and the rest are joined; this does not affect scores.
    The model is written to a new `folder`, by default one that lasts until the application ends.
    """
    if (
        not 2 <= order <= 8
        or not 0 <= smoothing.discount < 1
        or smoothing.strength <= 0
    ):
        raise ValueError(
            "need an order of 2 to 8, a discount in [0, 1) and a positive strength"
        )
    spark = docs.sparkSession
    folder = StoragePath.of(spark, folder or create_workspace(spark) / "model").location
    vocabulary, rare_words = count_words(docs, max_words)
    n_shards = max(math.ceil(vocabulary.tokens / shard_tokens), 1)
    fanouts = np.ceil(vocabulary.counts.values / (shard_tokens * _WORD_SHARE)).clip(
        1, n_shards
    )
    routing = Routing(
        order, n_shards, IdRuns(vocabulary.counts.bounds, fanouts.astype(np.uint32))
    )
    vocabulary_bc, routing_bc = map(spark.sparkContext.broadcast, (vocabulary, routing))

    blocks = encode_blocks(docs, vocabulary_bc, rare_words.select("word", "id"))
    partial_counts = _count_ngrams(blocks, routing_bc)
    shards = settle(
        _build_shards(partial_counts, vocabulary_bc, routing_bc, smoothing, folder)
    )
    weights, rare_words = _compute_backoff_weights(
        shards, vocabulary, rare_words, smoothing
    )
    backoff_bc = spark.sparkContext.broadcast(weights)
    files = shards.select("shard", "file")
    return LanguageModel(folder, vocabulary_bc, routing_bc, backoff_bc).completed(
        rare_words, files
    )


def _count_ngrams(blocks: DataFrame, routing_bc: Broadcast) -> DataFrame:
    """Return each document block's distinct n-grams and their counts, packed by shard."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routing = routing_bc.value
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths = unpack_block_tokens(batch, row, routing.id_type)
                ngrams, inverse = distinct_ngrams(routing.ngrams(ids, lengths))
                counts = np.bincount(inverse).astype(np.uint32)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": shard,
                            "ngrams": routing.pack(ngrams.take(indices, axis=1)),
                            "counts": pack(counts[indices]),
                        }
                        for shard, indices in routing.deal(ngrams)
                    ]
                )

    schema = "shard long, ngrams binary, counts binary"
    return blocks.select("ids", "lengths").mapInArrow(count_ngrams, schema)


def _build_shards(
    partial_counts: DataFrame,
    vocabulary_bc: Broadcast,
    routing_bc: Broadcast,
    smoothing: Smoothing,
    folder: str,
) -> DataFrame:
    """Build and write each shard's trie. A failed task attempt leaves an orphaned file."""

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _merge_counts(batches, routing_bc.value)
        arrays = build_trie(ngrams, counts, vocabulary_bc.value.counts.at, smoothing)
        file = f"tries/{key[0]}-{uuid4().hex}.trie"
        write_arrays(f"{folder}/{file}", arrays)
        words, n_successors = Trie(arrays).first_words()
        record = {
            "shard": key[0].as_py(),
            "file": file,
            "word": words,
            "successors": n_successors,
        }
        yield pa.RecordBatch.from_pylist([record])

    schema = "shard long, file string, word array<long>, successors array<long>"
    return partial_counts.groupBy("shard").applyInArrow(build_shard, schema)


def _merge_counts(
    batches: Iterator[pa.RecordBatch], routing: Routing
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-block counts incrementally, keeping about one copy of each n-gram in memory."""
    ngrams = routing.no_ngrams()
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for rows, packed in iter_chunks(batch["ngrams"], MERGE_BYTES):
            ngrams, inverse = distinct_ngrams(
                np.hstack([ngrams, *map(routing.unpack, packed)])
            )
            new_counts = (
                unpack(blob, np.uint32) for blob in batch["counts"][rows].to_pylist()
            )
            partial_counts = np.concatenate([counts, *new_counts])
            counts = np.zeros(ngrams.shape[1], np.int64)
            np.add.at(counts, inverse, partial_counts)
    return ngrams, counts


def _compute_backoff_weights(
    shards: DataFrame,
    vocabulary: Vocabulary,
    rare_words: DataFrame,
    smoothing: Smoothing,
) -> tuple[np.ndarray, DataFrame]:
    """Return backoff weights, indexed by id for frequent words and as `leftover` for rare words."""
    per_shard = shards.select(inline(arrays_zip("word", "successors")))
    totals = per_shard.groupBy(col("word").alias("id")).agg(
        F.sum("successors").alias("total")
    )
    is_frequent = col("id") < vocabulary.first_rare
    ids, n_successors = (
        column.to_numpy() for column in totals.filter(is_frequent).toArrow()
    )
    counts = vocabulary.counts.at(np.arange(vocabulary.first_rare))
    weights = smoothing.leftover(np.bincount(ids, n_successors, len(counts)), counts)
    # The end token has no successors and may be a rare word, so its total can be null.
    backoff_weight = smoothing.leftover(coalesce("total", lit(0)), col("count"))
    rare_words = rare_words.join(totals.filter(~is_frequent), "id", "left")
    return weights, rare_words.select(
        "word", "id", "count", backoff_weight.alias("leftover")
    )
