"""Count the words in a corpus and assign unique ids in descending order of frequency.

Only frequent words are broadcast, which bounds the size of the broadcast table. The remaining ids
are stored in a table that is joined during training and scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from starlot.llm.common.arrays import lengths_to_offsets
from starlot.llm.common.columns import text_bytes
from starlot.llm.common.tables import settle
from starlot.llm.common.tasks import iter_chunks, ship_library
from starlot.llm.common.words import TokenizedTexts
from starlot.operators.ordering import with_row_number

# Ids for the start-of-text context, out-of-vocabulary words and the most frequent word.
START, UNSEEN, FIRST_WORD = 1, 2, 3
# Sentinel hash for the end-of-text token.
END_HASH = 0
BLOCK_TOKENS = 1 << 20


class TokenBlock(NamedTuple):
    """A block of complete documents: their ids, token counts and concatenated token hashes."""

    doc_ids: pa.Array
    lengths: np.ndarray
    hashes: np.ndarray


class IdRuns(NamedTuple):
    """Run-length encoded lookup that maps ids in `[bounds[i], bounds[i + 1])` to `values[i]`."""

    bounds: np.ndarray
    values: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """An unsigned dtype wide enough for all ids."""
        return np.promote_types(np.uint32, np.min_scalar_type(int(self.bounds[-1])))

    def at(self, ids: np.ndarray) -> np.ndarray:
        return self.values[
            self.bounds.searchsorted(ids.astype(np.int64), side="right") - 1
        ]


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent words in id order, and training counts for all ids."""

    hashes: np.ndarray
    counts: IdRuns

    @property
    def id_type(self) -> np.dtype:
        return self.counts.id_type

    @property
    def first_rare(self) -> int:
        """The first rare word id, immediately after the frequent word ids."""
        return FIRST_WORD + len(self.hashes)

    @property
    def tokens(self) -> int:
        return int(
            (np.diff(self.counts.bounds) * self.counts.values)[FIRST_WORD:].sum()
        )

    @property
    def smoothed_tokens(self) -> int:
        """The add-one denominator: training tokens, plus one per word and one for unseen words."""
        return self.tokens + int(self.counts.bounds[-1]) - FIRST_WORD + 1

    def draft_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an id for each hash, and the distinct hashes that match no frequent word.

        Unmatched hashes get provisional ids starting at `first_rare` until they are looked up.
        """
        ranks = self._index.get_indexer(hashes)
        is_unmatched = ranks < 0
        unmatched_hashes, inverse = np.unique(hashes[is_unmatched], return_inverse=True)
        ranks[is_unmatched] = len(self.hashes) + inverse
        return (ranks + FIRST_WORD).astype(self.id_type), unmatched_hashes

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Project documents to the schema expected by `iter_token_blocks`."""
    ship_library(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))


def iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Tokenize documents and yield them in blocks of about `BLOCK_TOKENS` tokens."""
    buffer: list[TokenBlock] = []

    def flush_buffer() -> TokenBlock:
        doc_ids, lengths, hashes = zip(*buffer)
        buffer.clear()
        return TokenBlock(
            pa.concat_arrays(doc_ids), *map(np.concatenate, (lengths, hashes))
        )

    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            tokenized = TokenizedTexts(texts)
            hashes = np.insert(
                tokenized.hashes().view(np.int64), tokenized.bounds[1:], END_HASH
            )
            # Copy the ids, since a slice would keep the whole batch in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][rows]])
            buffer.append(TokenBlock(doc_ids, tokenized.counts + 1, hashes))
            if sum(len(block.hashes) for block in buffer) >= BLOCK_TOKENS:
                yield flush_buffer()
    if buffer:
        yield flush_buffer()


def count_words(docs: DataFrame, max_words: int) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary of up to `max_words` hashes, and `word`, `count`, `id` for the rest."""

    def count_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_token_blocks(batches):
            hashes, counts = np.unique(block.hashes, return_counts=True)
            yield pa.record_batch({"word": hashes, "count": counts})

    partial_counts = select_ids_and_texts(docs).mapInArrow(
        count_block_words, "word long, count long"
    )
    word_counts = settle(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    histogram = word_counts.groupBy("count").agg(count("*").alias("words")).toArrow()
    counts, run_lengths = (
        column.to_numpy() for column in histogram.sort_by([("count", "descending")])
    )
    is_rare = run_lengths.cumsum() > max_words
    is_frequent = col("count") > int(counts[is_rare].max(initial=0))
    frequent_words = word_counts.where(is_frequent).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )

    # Each reserved id below `FIRST_WORD` gets its own run; words with equal counts share a run.
    bounds = lengths_to_offsets(np.append(np.ones(FIRST_WORD, np.int64), run_lengths))
    run_counts = np.append(np.zeros(FIRST_WORD, np.int64), counts)
    run_counts[START] = docs.count()
    vocabulary = Vocabulary(
        frequent_words["word"].to_numpy(), IdRuns(bounds, run_counts)
    )
    rare_words = word_counts.where(~is_frequent)
    sort_keys = [desc("count"), "word"]
    return vocabulary, with_row_number(
        rare_words, sort_keys, "id", after=vocabulary.first_rare - 1
    )
