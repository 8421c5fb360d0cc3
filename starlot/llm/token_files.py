"""Store a tokenized corpus as concatenated token ids with Elias-Fano encoded document boundaries.

A folder contains array files (see `array_files`) and `manifest`, a Parquet table that lists each
file with its global token offset. Each file contains:

- `ids`: the concatenated token ids, in the narrowest unsigned type that fits the vocabulary.
- `bounds`: each document's start offset, plus the end of the last one. Elias-Fano encoding takes
  about 12 bits per 1,000-token document, compared with 64 for a plain offset table.
- `doc_ids`: document ids relative to `first_doc_id`, also Elias-Fano encoded. Documents with a null
  id come first.

Each task attempt writes to unique file names, and only files listed in the manifest are read.
Retries therefore never duplicate or drop documents, and a folder without a manifest is incomplete.
"""

import math
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from starlot.llm.common.array_files import mmap_arrays, write_arrays
from starlot.llm.common.arrays import lengths_to_offsets, find_run_bounds, expand_spans
from starlot.llm.common.columns import text_bytes
from starlot.llm.common.elias_fano import EliasFano
from starlot.llm.common.tables import settle
from starlot.llm.common.tasks import iter_chunks, chunk_slices, ship_library
from starlot.operators.ordering import compute_running_total
from starlot.sources.files import StoragePath

IDS_PER_FILE = 1 << 23
TEXT_BYTES_PER_TASK = 160 << 20
REMEMBERED_WORDS = 1_500_000

_TOKENIZER_BYTES = 1 << 11
_LOOKUP_BYTES = 8 << 20
_IDS_PER_BATCH = 1 << 20

_Document = tuple[int | None, bytes]


class TokenFile:
    """Random-access reader for the documents in one token file."""

    def __init__(self, location: str):
        arrays = mmap_arrays(location)
        self.ids = arrays["ids"]
        self.bounds = EliasFano.from_arrays(arrays, "bounds")
        self._doc_ids = EliasFano.from_arrays(arrays, "doc_ids")
        self._first_doc_id = arrays["first_doc_id"]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`, using one Elias-Fano select."""
        index = range(len(self))[index]
        start, end = self.bounds.at(np.array([index, index + 1]))
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        ids = (
            self._doc_ids.at(np.arange(len(self._doc_ids))).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(len(self) - len(ids), pa.int64()), pa.array(ids)]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new folder in `doc_id` order.

    `tokenizer_path` points to a definition for the `tokenizers` library. If the tokenizer splits on
    whitespace and discards it, set `by_word` to cache token ids by word within each task. This
    produces the same ids several times faster.

    A null or empty text is encoded as just `end_id`. Rows with a null `doc_id` come first. Rows
    with a duplicate `doc_id` are all written, ordered by text checksum.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = StoragePath.of(spark, folder).location
    tokenizer_json = StoragePath.of(spark, tokenizer_path).read_text()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (_CachingWordEncoder if by_word else _TextEncoder)(
            tokenizer_json, end_id
        )
        documents = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            for batch in batches
        )
        for group in _batch_by_bytes(
            documents, ids_per_file * encoder.id_type.itemsize
        ):
            name = f"{uuid4().hex}.tokens"
            n_tokens = _write_file(f"{folder}/{name}", group, encoder.id_type)
            yield pa.record_batch(
                {"file": [name], "n_docs": [len(group)], "n_tokens": [n_tokens]}
            )

    file_stats = _range_partition_by_id(docs).mapInArrow(
        write_files, "file string, n_docs long, n_tokens long"
    )
    files = settle(file_stats.withColumn("place", monotonically_increasing_id()))
    with_offsets, _ = compute_running_total(
        files, ["place"], "n_tokens", "end", "number"
    )
    start = (col("end") - col("n_tokens")).alias("start")
    manifest = with_offsets.select("number", "file", "n_docs", "n_tokens", start)
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is binary: little-endian unsigned 32-bit integers, regardless of the on-disk type.
    """
    ship_library(spark)
    folder = StoragePath.of(spark, folder).location

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(
                    TokenFile(f"{folder}/{entry['file']}"), entry["start"]
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = min(
        manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = manifest.repartitionById(
        max(n_partitions, 1), col("number").cast("int")
    )
    return partitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by `doc_id`, in partitions large enough for most words to repeat."""
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(total_bytes / TEXT_BYTES_PER_TASK), n_cores)
    # `origin` allows duplicate rows to be split across partitions.
    tiebreakers = {"checksum": xxhash64("text"), "origin": spark_partition_id()}
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        n_partitions, "doc_id", *tiebreakers
    )
    return partitioned.sortWithinPartitions("doc_id", "checksum").drop(*tiebreakers)


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._end = np.array(end_id, self.id_type).tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids as bytes, including the end id."""
        for ids, counts in self._encode_pieces(texts):
            yield from (
                seq.tobytes() + self._end for seq in np.split(ids, counts.cumsum()[:-1])
            )

    def _encode_pieces(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each chunk of texts."""
        for _, chunk in iter_chunks(texts, _TOKENIZER_BYTES):
            decoded = [text.decode(errors="replace") for text in chunk]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            yield np.fromiter(chain.from_iterable(ids), self.id_type), np.array(
                [*map(len, ids)]
            )


class _CachingWordEncoder(_TextEncoder):
    """Encoder that caches the first `REMEMBERED_WORDS` distinct words and tokenizes only misses."""

    def __init__(self, tokenizer_json: str, end_id: int):
        super().__init__(tokenizer_json, end_id)
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, self.id_type)
        self._bounds = np.zeros(1, np.int64)

    def _encode_pieces(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in chunk_slices(texts, _LOOKUP_BYTES):
            words = pc.ascii_split_whitespace(texts[rows].view(pa.string()))
            cache_indices = self._numbers_of(words.flatten())
            word_bounds = words.offsets.to_numpy()
            for chunk in chunk_slices(texts[rows]):
                bounds = word_bounds[chunk.start : chunk.stop + 1]
                idx = cache_indices[bounds[0] : bounds[-1]]
                starts = self._bounds[idx]
                counts = self._bounds[idx + 1] - self._bounds[idx]
                tokens_per_text = np.diff(
                    lengths_to_offsets(counts)[bounds - bounds[0]]
                )
                yield self._ids[expand_spans(starts, counts)], tokens_per_text

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and adding any missing words."""
        cached = self._words[:REMEMBERED_WORDS]
        dict_encoded = words.view(pa.binary()).dictionary_encode()
        # Build the hash table on the smaller side (this batch's words) and probe it with the cache.
        positions = (
            pc.index_in(cached, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached) + np.arange(len(new_words))

        ids = [self._ids[: self._bounds[len(cached)]]]
        bounds = [self._bounds[: len(cached) + 1]]
        for new_ids, counts in super()._encode_pieces(new_words):
            ids.append(new_ids)
            bounds.append(bounds[-1][-1] + counts.cumsum())
        self._words = pa.concat_arrays([cached, new_words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(bounds)
        return cache_indices[dict_encoded.indices.to_numpy()]


def _batch_by_bytes(
    documents: Iterable[_Document], target_bytes: int
) -> Iterator[list[_Document]]:
    batch, size = [], 0
    for document in documents:
        batch.append(document)
        size += len(document[1])
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _write_file(location: str, documents: list[_Document], id_type: np.dtype) -> int:
    ids = np.frombuffer(b"".join(encoded for _, encoded in documents), id_type)
    bounds = lengths_to_offsets(
        [len(encoded) // id_type.itemsize for _, encoded in documents]
    )
    doc_ids = np.array(
        [doc_id for doc_id, _ in documents if doc_id is not None], np.int64
    )
    write_arrays(
        location,
        {
            "ids": ids,
            "first_doc_id": doc_ids[:1],
            **EliasFano.encode(bounds).to_arrays("bounds"),
            **EliasFano.encode((doc_ids - doc_ids[:1]).view(np.uint64)).to_arrays(
                "doc_ids"
            ),
        },
    )
    return len(ids)


def _read_file(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    doc_ids = file.doc_ids()
    all_bounds = file.bounds.at(np.arange(len(file) + 1)).view(np.int64)
    batch_bounds = find_run_bounds(all_bounds[:-1] // _IDS_PER_BATCH)
    for first, end in zip(batch_bounds, batch_bounds[1:]):
        bounds = all_bounds[first : end + 1]
        ids = file.ids[bounds[0] : bounds[-1]].astype("<u4")
        offsets = ((bounds - bounds[0]) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:end],
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.Array.from_buffers(pa.binary(), end - first, buffers),
            }
        )
