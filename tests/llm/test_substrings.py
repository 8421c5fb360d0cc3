import hashlib
import itertools
import random
import tempfile
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlot.llm.inputs import read_table
from starlot.llm.jobs import substring_dedup
from starlot.llm.substrings import dedup, passages, shards
from starlot.llm.substrings.anchors import find_anchors
from starlot.llm.substrings.dedup import remove_duplicate_substrings
from starlot.llm.substrings.induced_sort import PADDING, sorted_suffixes
from starlot.llm.substrings.spill import SpillDirectory
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_row_counts,
    add_conflicting_columns,
)
from tests.support import configured
from tests.test_traffic import get_executed_plan_nodes

# Repetitive input forces deep recursion in the suffix sort.
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"abaab", b"\x00", b"\xff", b"cabaababaab"]),
    max_size=40,
).map(b"".join)


def reference_substring_dedup(texts, window):
    """Yield each text's removed spans and retained bytes, using a set of all windows seen."""
    seen = set()
    for text in ((raw_text or "").encode() for raw_text in texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                removed[start : start + window] = True
            seen.add(text[start : start + window])
        boundaries = np.flatnonzero(np.diff([0, *removed, 0])).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), bytes(
            itertools.compress(text, ~removed)
        )


@settings(deadline=None, max_examples=150)
@given(repetitive_bytes, st.sampled_from([7, 64, 10_000]), st.sampled_from([1, 9, 300]))
def test_suffix_and_lcp_arrays_match_naive_sort(text, capacity, depth):
    with tempfile.TemporaryDirectory() as temp_dir, SpillDirectory(
        temp_dir, capacity
    ) as spill:
        chunks = sorted_suffixes(
            np.frombuffer(text + bytes(PADDING), np.uint8), depth, spill
        )
        actual = [suffix for chunk in chunks for suffix in zip(*chunk)]
    suffix_order = sorted(
        range(len(text)), key=lambda offset: text[offset:], reverse=True
    )
    pairs = itertools.pairwise([len(text), *suffix_order])
    assert actual == [
        (b, min(len(commonprefix([text[a:], text[b:]])), depth)) for a, b in pairs
    ]


def test_external_sort_bounds_peak_memory_for_large_shard(tmp_path):
    text = np.frombuffer(generate_text(1, 200_000).encode() + bytes(PADDING), np.uint8)
    tracemalloc.start()
    with SpillDirectory(str(tmp_path), 8192) as spill:
        suffix_count = sum(
            len(positions) for positions, _ in sorted_suffixes(text, 100, spill)
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == len(text) - PADDING and peak_bytes < 4 * suffix_count
    assert not list(tmp_path.iterdir())


@settings(deadline=None)
@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4), st.sampled_from([3, 8, 13, 20])
)
def test_each_window_has_one_anchor_and_equal_windows_share_fingerprint(
    texts, gram_size
):
    windows, fingerprints = [], {}
    for text_index, start, end, fingerprint, _ in zip(
        *find_anchors(texts, 20, gram_size)
    ):
        for offset in range(start, end):
            windows.append((text_index, offset))
            assert (
                fingerprints.setdefault(
                    texts[text_index][offset : offset + 20], fingerprint
                )
                == fingerprint
            )
    assert windows == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 19)
    ]


@pytest.mark.parametrize(
    "options",
    [{"window": 100}, {"window": 30, "shard_bytes": 3000, "memory_tuples": 2000}],
)
def test_dedup_matches_reference(spark, options):
    base = generate_text(1, 150)
    phrase = generate_text(2, 5)
    rng = random.Random(0)
    texts = [
        *(replace_random_words(base, seed % 3, seed) for seed in range(12)),
        *(
            f"{generate_text(seed, 9, 3)} {phrase} {generate_text(-seed, 9, 3)}"
            for seed in range(150)
        ),
        *("".join(rng.choices(["ab" * 20, "é" * 30, "c"], k=12)) for _ in range(10)),
        *[
            base[:60],
            base[60:120],
            base[:99],
            base[:100],
            f"{generate_text(3, 40_000)} {generate_text(3, 1200)}",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = documents(spark, reversed(list(enumerate(texts, -20))))
    rows = sorted(remove_duplicate_substrings(docs, **options).collect())
    actual = [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]
    assert actual == list(reference_substring_dedup(texts, options["window"]))


def test_parts_are_sorted_separately_with_overlaps_merged(tmp_path, monkeypatch):
    sort_sizes, text = [], b"abcdefghijklmnopqrsabcd"

    def sort_spy(padded, *args):
        sort_sizes.append(len(padded) - PADDING)
        return sorted_suffixes(padded, *args)

    monkeypatch.setattr(shards, "sorted_suffixes", sort_spy)
    rows = [(0, 1, 0, 0, text[:13]), (0, 1, 0, 10, text[10:]), (1, 2, 0, 5, b"zzzzz")]
    batch = pa.record_batch(
        [*map(pa.array, zip(*rows))], ["part", *shards.POSITION_COLUMNS, "text"]
    )
    with SpillDirectory(str(tmp_path), 1000) as spill:
        spans = pa.Table.from_batches(shards.repeated_spans_by_part([batch], 4, spill))
    assert [tuple(span.values()) for span in spans.to_pylist()] == [
        (1, 0, 19, 23),
        (2, 0, 6, 10),
    ]
    assert sort_sizes == [24, 8]


def test_dedup_matches_reference_with_many_parts_per_shard(spark, monkeypatch):
    monkeypatch.setattr(dedup, "PART_BYTES", 500)
    texts = [
        replace_random_words(generate_text(seed % 20, 150), seed % 3, seed)
        for seed in range(60)
    ]
    rows = sorted(
        remove_duplicate_substrings(documents(spark, enumerate(texts))).collect()
    )
    actual = [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]
    assert actual == list(reference_substring_dedup(texts, 100))


def test_anchors_are_not_shuffled_as_individual_rows(spark, monkeypatch):
    shuffle_record_counts = []
    original_settle = passages.settle

    def settle_spy(df):
        exchanges = [
            node
            for node in get_executed_plan_nodes(df)
            if node.nodeName() == "Exchange"
        ]
        shuffle_record_counts.extend(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        return original_settle(df)

    monkeypatch.setattr(passages, "settle", settle_spy)
    texts = [
        f"{generate_text(seed, 5000)} {generate_text(0, 100)}" for seed in range(30)
    ]
    rows = sorted(
        remove_duplicate_substrings(documents(spark, enumerate(texts))).collect()
    )
    assert [bytes(row.kept) for row in rows] == [
        retained for _, retained in reference_substring_dedup(texts, 100)
    ]
    anchor_count = len(find_anchors([text.encode() for text in texts], 100, 50).text)
    assert 0 < sum(shuffle_record_counts) < anchor_count / 10


def test_dedup_matches_reference_with_many_anchor_blocks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "BLOCK_ANCHORS", 100)
    texts = [
        *(
            f"{replace_random_words(generate_text(seed % 20, 150), seed % 3, seed)} {generate_text(99, 30)}"
            for seed in range(60)
        ),
        *(generate_text(seed, 700) for seed in (100, 101, 102, 100)),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*enumerate(texts), (3, texts[3])])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        rows = sorted(remove_duplicate_substrings(docs).collect())
    actual = [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]
    expected = list(reference_substring_dedup(texts, 100))
    assert actual == [*expected[:4], *expected[3:]]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = generate_text(1, 60)
    docs = add_conflicting_columns(
        documents(spark, [(None, text), (5, text), (5, text), (6, text)])
    )
    actual = Counter(
        (row.doc_id, bytes(row.kept))
        for row in remove_duplicate_substrings(docs).collect()
    )
    assert actual == {(5, text.encode()): 2, (6, b""): 1, (None, b""): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_substring_dedup_job_matches_reference(spark, data_dirs):
    docs = sorted(read_table(spark, data_dirs["generated"], "documents").collect())
    expected = Counter(
        (
            doc.doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc, (spans, retained) in zip(
            docs, reference_substring_dedup([doc.text for doc in docs], 100)
        )
        for size in [len(doc.text.encode())]
    )
    assert (
        collect_row_counts(substring_dedup(spark, data_dirs["generated"])) == expected
    )
