"""Encode documents as blocks of word ids, using a broadcast for frequent words and a join for the rest."""

from collections.abc import Iterator
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode

from starlot.llm.common.arrays import to_list_array, pack, unpack
from starlot.llm.common.tables import settle
from starlot.llm.ngrams.vocabulary import (
    UNSEEN,
    select_ids_and_texts,
    iter_token_blocks,
)
from starlot.operators.joins import lookup_join
from starlot.sources.scratch import staging_scope

_BLOCK_SCHEMA = "tokens long, doc_ids array<long>, lengths array<long>, ids binary"


def encode_blocks(
    docs: DataFrame, vocabulary: Broadcast, rare_words: DataFrame
) -> DataFrame:
    """Return one staged row per `block`, with `tokens`, `doc_ids`, `lengths` and packed word `ids`.

    `rare_words` maps each non-broadcast `word` to its `id`. Each additional column in it becomes an
    array column, with one value per token in the block that matched a rare word.
    """
    # Intermediate blocks are freed on return, while the result belongs to the caller's staging scope.
    caller_context = copy_context()
    with staging_scope():
        unresolved_blocks = settle(_encode_with_local_ids(docs, vocabulary))
        return caller_context.run(
            settle, _resolve_rare_ids(unresolved_blocks, vocabulary, rare_words)
        )


def unpack_block_tokens(
    blocks: pa.Table | pa.RecordBatch, row: int, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word ids and the token count of each of its documents."""
    return (
        unpack(blocks["ids"][row].as_py(), id_type),
        blocks["lengths"][row].values.to_numpy(),
    )


def _encode_with_local_ids(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Encode blocks in which ids past the frequent-word range index the block-local `words`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_token_blocks(batches):
            ids, words = vocabulary.value.draft_ids(block.hashes)
            yield pa.record_batch(
                {
                    "tokens": [len(ids)],
                    "doc_ids": _single_row_list_array(block.doc_ids),
                    "lengths": _single_row_list_array(block.lengths),
                    "ids": [pack(ids)],
                    "words": _single_row_list_array(words),
                }
            )

    blocks = select_ids_and_texts(docs).mapInArrow(
        encode_batches, f"{_BLOCK_SCHEMA}, words array<long>"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _resolve_rare_ids(
    blocks: DataFrame, vocabulary: Broadcast, rare_words: DataFrame
) -> DataFrame:
    extra_dtypes = dict(rare_words.drop("word", "id").dtypes)

    def resolve_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        vocab = vocabulary.value
        ids, _ = unpack_block_tokens(block, 0, vocab.id_type)
        unresolved = np.flatnonzero(ids >= vocab.first_rare)
        slot_to_row = np.full(len(unresolved), -1)
        slot_to_row[matches["slot"].to_numpy()] = np.arange(len(matches))
        rows = slot_to_row[ids[unresolved] - vocab.first_rare]
        known_tokens = matches.take(rows[rows >= 0])
        ids[unresolved] = UNSEEN
        ids[unresolved[rows >= 0]] = known_tokens["id"].to_numpy()
        passthrough = {
            name: block[name] for name in ("block", "tokens", "doc_ids", "lengths")
        }
        extra_columns = {
            name: _single_row_list_array(known_tokens[name].combine_chunks())
            for name in extra_dtypes
        }
        return pa.table({**passthrough, "ids": [pack(ids)], **extra_columns})

    # Each block looks up a word only once, which limits skew to one row per block for any join key.
    lookups = blocks.select(
        col("block").alias("asker"), posexplode("words").alias("slot", "word")
    )
    matches = lookup_join(lookups, rare_words, "word", "inner").drop("word")
    extra_fields = (f"{name} array<{dtype}>" for name, dtype in extra_dtypes.items())
    by_block = blocks.drop("words").groupBy("block").cogroup(matches.groupBy("asker"))
    return by_block.applyInArrow(
        resolve_block, ", ".join(["block long", _BLOCK_SCHEMA, *extra_fields])
    )


def _single_row_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array([0, len(values)], values)
