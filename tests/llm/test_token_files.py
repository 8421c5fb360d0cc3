import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlot.llm import token_files
from starlot.llm.inputs import read_table
from starlot.llm.jobs import token_id_files
from starlot.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_row_counts,
    add_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encoding(rows, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(WORD_TOKENIZER, True, 1), (BYTE_TOKENIZER, False, 70_000)],
)
def test_token_file_round_trip_matches_full_text_encoding(
    spark, tmp_path, name, by_word, end_id
):
    texts = [*EDGE_CASE_TEXTS, "it's 's <|endoftext|>x 1234", generate_text(1, 50_000)]
    texts += [generate_text(seed, 30) for seed in range(60)]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(texts),
        *[(2**63 - 1, "twice")] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, reversed(rows)))
    output_dir = f"{tmp_path}/out"
    write_token_files(
        docs, output_dir, get_tokenizer_path(name), end_id, by_word, ids_per_file=200
    )
    assert collect_row_counts(read_token_files(spark, output_dir)) == Counter(
        reference_encoding(rows, name, end_id)
    )


def test_encoding_matches_reference_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 20)
    monkeypatch.setattr(token_files, "_LOOKUP_BYTES", 300)
    texts = [
        *(generate_text(seed, 30, 100) for seed in range(20)),
        *EDGE_CASE_TEXTS[1:],
    ]
    encoder = token_files._CachingWordEncoder(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text("utf-8"), 1
    )
    encoded = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = [
        ids for *_, ids in reference_encoding(enumerate(texts), WORD_TOKENIZER, 1)
    ]
    assert [
        np.frombuffer(ids, np.uint16).astype("<u4").tobytes() for ids in encoded
    ] == expected


def test_reads_individual_documents_and_ignores_files_not_in_manifest(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(100)]
    write_token_files(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 1
    )
    (tmp_path / "left-by-a-lost-task.tokens").write_bytes(b"unfinished")
    stored_rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    manifest_entry = (
        spark.read.parquet(f"{tmp_path}/manifest").filter("number = 1").first()
    )
    token_file = TokenFile(f"{tmp_path}/{manifest_entry.file}")
    assert len(stored_rows) == 100 and token_file.ids.dtype == np.uint16
    assert [ids.astype("<u4").tobytes() for ids in token_file] == [
        row.ids for row in stored_rows[: len(token_file)]
    ]


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_id_files_job_matches_reference(spark, data_dirs):
    docs = read_table(spark, data_dirs["generated"], "documents").select(
        "doc_id", "text"
    )
    encoded = reference_encoding(sorted(docs.collect()), WORD_TOKENIZER, 1)
    expected = Counter((*row[:3], zlib.crc32(row[3])) for row in encoded)
    assert collect_row_counts(token_id_files(spark, data_dirs["generated"])) == expected
