"""A trained language model and its storage layout.

- `tries/`: one array file per n-gram shard.
- `rare_words`: a Parquet table with the `id`, `count` and `leftover` of each non-broadcast `word`.
- `frequent_words`: an array file with all broadcast data, at most one entry per id.
- `shards`: a Parquet table with the `file` of each `shard`. It is written last.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from starlot.llm.common.array_files import mmap_arrays, write_arrays
from starlot.llm.common.tables import freeing_shuffle_files
from starlot.llm.ngrams.routing import Routing
from starlot.llm.ngrams.vocabulary import IdRuns, Vocabulary
from starlot.sources.files import StoragePath


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in `folder`, with its `Vocabulary` and `Routing` as broadcast variables.

    `leftovers` holds each frequent word's backoff weight, which is applied to the unigram
    probability of the next word.
    """

    folder: str
    vocabulary: Broadcast
    routing: Broadcast
    leftovers: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model that was saved or copied to `folder`."""
        folder = StoragePath.of(spark, folder).location
        arrays = mmap_arrays(f"{folder}/frequent_words")
        counts, spreads = (
            IdRuns(arrays["bounds"], arrays[name]) for name in ("counts", "spreads")
        )
        vocabulary = Vocabulary(arrays["hashes"], counts)
        broadcast_values = (
            vocabulary,
            Routing(*arrays["shape"].tolist(), spreads),
            arrays["leftovers"],
        )
        return cls(folder, *map(spark.sparkContext.broadcast, broadcast_values))

    def completed(self, rare_words: DataFrame, shard_files: DataFrame) -> LanguageModel:
        """Save everything except the tries, which were written by the tasks that built them."""
        vocabulary = self.vocabulary.value
        routing = self.routing.value
        with freeing_shuffle_files(rare_words.sparkSession):
            rare_words.write.parquet(f"{self.folder}/rare_words")
        arrays = {
            "shape": np.array([routing.order, routing.shards]),
            "hashes": vocabulary.hashes,
            "bounds": vocabulary.counts.bounds,
            "counts": vocabulary.counts.values,
            "spreads": routing.spreads.values,
            "leftovers": self.leftovers.value,
        }
        write_arrays(f"{self.folder}/frequent_words", arrays)
        shard_files.write.parquet(f"{self.folder}/shards")
        return self

    def rare_words(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/rare_words")

    def shard_files(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/shards")
