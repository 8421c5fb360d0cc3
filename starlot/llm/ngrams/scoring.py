"""Score documents with a sharded language model that is too large for a single machine.

Each document block's n-grams are deduplicated and shuffled to their shards. The lookup task for
each shard memory-maps it and returns a few bytes per n-gram.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from starlot.llm.common.array_files import mmap_arrays
from starlot.llm.common.arrays import lengths_to_offsets, pack, unpack
from starlot.llm.common.tables import settle
from starlot.llm.common.tasks import iter_chunks
from starlot.llm.ngrams.encoding import encode_blocks, unpack_block_tokens
from starlot.llm.ngrams.model import LanguageModel
from starlot.llm.ngrams.routing import MERGE_BYTES, Routing, distinct_ngrams, lag_tokens
from starlot.llm.ngrams.trie import PROBABILITY_BY_CODE, Smoothing, Trie, build_trie
from starlot.llm.ngrams.vocabulary import START, UNSEEN, Vocabulary

# Above this many tokens per shard, each shard's lookups are split across multiple tasks.
QUESTIONS_PER_TASK = 1 << 24
# N-grams per trie lookup batch, sized so the working arrays fit in the CPU cache.
SEARCH_NGRAMS = 1 << 16


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the text's log10 probability under the model; `base_score` uses only add-one smoothed
    unigrams. `n_known` counts the tokens seen in training. A null or empty text is a single end
    token. Ids are only passed through, so they may be duplicated or null. A model trained on an
    empty corpus scores every text 0.
    """
    rare_words = model.rare_words(docs.sparkSession).select("word", "id", "leftover")
    blocks = encode_blocks(docs, model.vocabulary, rare_words)
    return _score_blocks(blocks, settle(_query_shards(blocks, model)), model)


def _query_shards(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up the trie codes for each block's distinct n-grams, one row per block and shard."""
    routing_bc, folder = model.routing, model.folder

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routing = routing_bc.value
        for batch in batches:
            for row, block in enumerate(batch["block"].to_pylist()):
                ids, lengths = unpack_block_tokens(batch, row, routing.id_type)
                ngrams, _ = distinct_ngrams(routing.ngrams(ids, lengths))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "block": block,
                            "shard": shard,
                            "ngrams": routing.pack(ngrams.take(indices, 1)),
                        }
                        for shard, indices in routing.deal(ngrams)
                    ]
                )

    def query_shard(shard_queries: pa.Table, files: pa.Table) -> pa.Table:
        routing, codes = routing_bc.value, []
        trie = (
            Trie(mmap_arrays(f"{folder}/{files['file'][0]}"))
            if files
            else _empty_trie(routing)
        )
        for _, packed in iter_chunks(shard_queries["ngrams"], MERGE_BYTES):
            block_ngrams = [routing.unpack(blob) for blob in packed]
            ends = lengths_to_offsets([ngrams.shape[1] for ngrams in block_ngrams])[
                1:-1
            ]
            codes += map(
                pack,
                np.split(_lookup_codes(trie, np.hstack(block_ngrams)), ends, axis=1),
            )
        keys = shard_queries.select(["block", "shard"])
        return keys.append_column("codes", pa.array(codes, pa.binary()))

    n_tokens = blocks.agg(F.sum("tokens")).first()[0] or 1
    n_salts = math.ceil(n_tokens / routing_bc.value.shards / QUESTIONS_PER_TASK)
    queries = (
        blocks.select("block", "ids", "lengths")
        .mapInArrow(build_queries, "block long, shard long, ngrams binary")
        .withColumn("lane", pmod(F.hash("block"), n_salts))
    )
    all_salts = explode(sequence(lit(0), lit(n_salts - 1)))
    files = model.shard_files(blocks.sparkSession).withColumn("lane", all_salts)
    by_shard = queries.groupBy("shard", "lane").cogroup(files.groupBy("shard", "lane"))
    return by_shard.applyInArrow(query_shard, "block long, shard long, codes binary")


def _lookup_codes(trie: Trie, ngrams: np.ndarray) -> np.ndarray:
    """Return `Trie.codes` for the n-grams, looking up each distinct one once, in trie order."""
    unique_ngrams, inverse = distinct_ngrams(ngrams)
    chunks = np.array_split(
        unique_ngrams, unique_ngrams.shape[1] // SEARCH_NGRAMS + 1, axis=1
    )
    return np.hstack([trie.codes(chunk) for chunk in chunks]).take(inverse, axis=1)


def _score_blocks(
    blocks: DataFrame, lookup_results: DataFrame, model: LanguageModel
) -> DataFrame:
    """Aggregate token counts and log probabilities per document."""
    vocabulary_bc = model.vocabulary
    routing_bc = model.routing
    backoff_bc = model.leftovers

    def score_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
        vocabulary = vocabulary_bc.value
        ids, lengths = unpack_block_tokens(block, 0, vocabulary.id_type)
        codes = _codes_by_token(routing_bc.value, ids, lengths, block_results)
        weights = backoff_bc.value[np.where(ids < vocabulary.first_rare, ids, UNSEEN)]
        weights[ids >= vocabulary.first_rare] = block["leftover"][0].values.to_numpy()
        context_weights = lag_tokens(weights, lengths, backoff_bc.value[START])
        unigram, smoothed = _token_probabilities(
            vocabulary, ids, context_weights, codes
        )
        starts = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(ids != UNSEEN, starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(unigram), starts),
                "score": np.add.reduceat(np.log10(smoothed), starts),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    by_block = blocks.drop("tokens").groupBy("block")
    return by_block.cogroup(lookup_results.groupBy("block")).applyInArrow(
        score_block, schema
    )


def _codes_by_token(
    routing: Routing, ids: np.ndarray, lengths: np.ndarray, block_results: pa.Table
) -> np.ndarray:
    """Map a block's lookup results back to its tokens, reversing sharding and deduplication."""
    ngrams, inverse = distinct_ngrams(routing.ngrams(ids, lengths))
    packed = block_results.sort_by("shard")["codes"].to_pylist()
    codes = np.empty((2 * routing.order - 3, ngrams.shape[1]), np.uint8)
    for (_, indices), blob in zip(routing.deal(ngrams), packed, strict=True):
        codes[:, indices] = unpack(blob, np.uint8).reshape(len(codes), -1)
    return codes.take(inverse, axis=1)


def _token_probabilities(
    words: Vocabulary, ids: np.ndarray, context_weights: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram probability and its interpolated n-gram probability."""
    unigram = (words.counts.at(ids) + 1) / words.smoothed_tokens
    smoothed = PROBABILITY_BY_CODE[codes[0]] + context_weights * unigram
    # A token's higher-order codes come from earlier tokens' lookups. Codes that run past the end
    # of a text mean "unseen", so they do not affect the first tokens of the next text.
    for lag, (backoff_codes, probability_codes) in enumerate(
        zip(codes[1::2], codes[2::2]), 1
    ):
        smoothed[lag:] *= PROBABILITY_BY_CODE[backoff_codes[:-lag]]
        smoothed[lag:] += PROBABILITY_BY_CODE[probability_codes[:-lag]]
    return unigram, smoothed


def _empty_trie(routing: Routing) -> Trie:
    return Trie(
        build_trie(
            routing.no_ngrams(), np.zeros(0, np.int64), np.zeros_like, Smoothing()
        )
    )
