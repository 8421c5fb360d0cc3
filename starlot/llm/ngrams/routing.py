"""Partition n-grams into shards and serialize them for the shuffle.

N-grams are stored as one row of ids per position, so the n-gram order does not limit the id width.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starlot.llm.common.arrays import (
    mix,
    lengths_to_offsets,
    pack,
    find_run_bounds,
    unpack,
)
from starlot.llm.ngrams.trie import NO_WORD
from starlot.llm.ngrams.vocabulary import START, UNSEEN, IdRuns

# Bytes of packed n-grams to merge at a time, enough for the entire input of a typical shard.
MERGE_BYTES = 6 << 20


@dataclass(frozen=True)
class Routing:
    """Partitions n-grams by their first word, salting hot keys with the second word.

    `spreads` maps each word id to the number of shards its n-grams are distributed across.
    """

    order: int
    shards: int
    spreads: IdRuns

    @property
    def id_type(self) -> np.dtype:
        return self.spreads.id_type

    def ngrams(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one n-gram per token, with that token as the second word."""
        ends = lengths_to_offsets(lengths)[1:]
        ngrams = np.empty((self.order, len(ids)), self.id_type)
        ngrams[0], ngrams[1] = lag_tokens(ids, lengths, START), ids
        for position in range(2, self.order):
            ngrams[position, :-1] = ngrams[position - 1, 1:]
            ngrams[position, ends - 1] = NO_WORD
        # N-grams starting with an unseen word all get the same result. Collapse them to avoid skew.
        ngrams[1:, ngrams[0] == UNSEEN] = NO_WORD
        return ngrams

    def no_ngrams(self) -> np.ndarray:
        return np.zeros((self.order, 0), self.id_type)

    def deal(self, ngrams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (shard id, n-gram indices) for each non-empty shard, in ascending shard order."""
        first, second = ngrams[:2]
        shard_ids = (mix(first) + mix(second) % self.spreads.at(first)) % self.shards
        shard_ids = shard_ids.astype(np.min_scalar_type(self.shards))
        sort_indices = np.argsort(shard_ids, kind="stable")
        for indices in np.split(
            sort_indices, find_run_bounds(shard_ids[sort_indices])[1:-1]
        ):
            yield int(shard_ids[indices[0]]), indices

    def pack(self, sorted_ngrams: np.ndarray) -> bytes:
        ngrams = sorted_ngrams.copy()
        ngrams[0, 1:] = np.diff(ngrams[0])
        return pack(ngrams)

    def unpack(self, packed: bytes) -> np.ndarray:
        """Deserialize n-grams serialized by `Routing.pack`."""
        ngrams = unpack(packed, self.id_type).reshape(self.order, -1)
        ngrams[0] = np.cumsum(ngrams[0])
        return ngrams


def distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that reconstruct the input."""
    sort_indices = _radix_argsort(ngrams)
    sorted_ngrams = ngrams.take(sort_indices, axis=1)
    is_first = np.ones(len(sort_indices), bool)
    is_first[1:] = (sorted_ngrams[:, 1:] != sorted_ngrams[:, :-1]).any(axis=0)
    inverse = np.empty_like(sort_indices)
    inverse[sort_indices] = is_first.cumsum() - 1
    return sorted_ngrams.compress(is_first, axis=1), inverse


def lag_tokens(
    values: np.ndarray, lengths: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag per-token values by one within each text, using `fill_value` for its first token."""
    lagged = np.roll(values, 1)
    lagged[lengths_to_offsets(lengths)[:-1]] = fill_value
    return lagged


def _radix_argsort(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the n-grams ascending, using a radix sort with wide digits.

    Each digit is packed with its position into a 64-bit key. This keeps every pass stable, and
    NumPy's `sort` on plain integers is several times faster than `argsort`.
    """
    positions = np.arange(ngrams.shape[1], dtype=np.uint64)
    position_bits = len(positions).bit_length()
    sort_indices = positions.view(np.int64)
    for digits in _iter_radix_digits(ngrams, 64 - position_bits):
        keys = digits.take(sort_indices)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        sort_indices = sort_indices.take(keys.view(np.int64))
    return sort_indices


def _iter_radix_digits(ngrams: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Treat each n-gram as one integer and yield `width`-bit digits, least significant first."""
    bit_offsets = lengths_to_offsets(
        [int(ids.max(initial=0)).bit_length() for ids in ngrams[::-1]]
    ).tolist()
    for low_bit in range(0, bit_offsets[-1], width):
        digits = np.zeros(ngrams.shape[1], np.uint64)
        for ids, start, end in zip(ngrams[::-1], bit_offsets, bit_offsets[1:]):
            if start < low_bit + width and end > low_bit:
                shift = np.left_shift if start > low_bit else np.right_shift
                digits |= shift(ids, abs(start - low_bit), dtype=np.uint64)
        digits &= (1 << width) - 1
        yield digits
