"""Test array utilities, tokenization and Elias-Fano encoding against pure Python references."""

from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlot.llm.common.array_files import mmap_arrays, write_arrays
from starlot.llm.common.arrays import merge_spans, pack, unpack
from starlot.llm.common.elias_fano import EliasFano
from starlot.llm.common.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    TokenizedTexts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize_words

uint64_values = st.one_of(st.integers(0, 40), st.integers(0, 2**64 - 1))


@pytest.mark.parametrize(
    "pattern", [WHITESPACE_TOKEN_PATTERN, ALPHANUMERIC_TOKEN_PATTERN]
)
@settings(deadline=None)
@given(st.lists(st.text("aAb é.\n\x00", max_size=40), max_size=5))
def test_tokens_match_regex_and_are_hashed_by_bytes(pattern, texts):
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    tokens = TokenizedTexts([text.encode() for text in texts], pattern)
    expected = [
        word.encode() for text in texts for word in tokenize_words(text, pattern)
    ]
    assert tokens.spelled(np.arange(len(tokens))).to_pylist() == expected
    assert tokens.counts.tolist() == [
        len(tokenize_words(text, pattern)) for text in texts
    ]
    hashes = tokens.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(uint64_values), st.lists(uint64_values))
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values, targets = sorted(values), targets + values
    sequence = EliasFano.encode(np.array(values, np.uint64))
    assert sequence.at(np.arange(len(values))).tolist() == values
    indices, is_equal = sequence.successor(np.array(targets, np.uint64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_memory_mapped_elias_fano_is_compact_and_supports_random_access(tmp_path):
    values = np.random.default_rng(0).integers(0, 2000, 20_000).cumsum()
    write_arrays(str(tmp_path / "file"), EliasFano.encode(values).to_arrays("bounds"))
    assert 8 * (tmp_path / "file").stat().st_size < 13.5 * len(values)
    sequence = EliasFano.from_arrays(mmap_arrays(f"file:{tmp_path}/file"), "bounds")
    for index in (0, 511, 512, 513, 7777, len(values) - 1):
        assert sequence.at(np.array([index])) == values[index]


def test_elias_fano_rejects_decreasing_sequence():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    starts, ends = merge_spans(starts, starts + lengths)
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert [pos for span in zip(starts, ends) for pos in range(*span)] == sorted(
        covered
    )
    assert (starts[1:] > ends[:-1]).all()


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint32)), np.uint32).tolist() == values
