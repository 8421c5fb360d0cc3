"""Tokenize batches of texts into word offsets in a shared buffer and 64-bit word hashes."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starlot.llm.common.arrays import (
    sliding_uint64_view,
    mix,
    lengths_to_offsets,
    expand_spans,
    find_true_spans,
)

# Token patterns that behave the same on bytes and on strings. The first matches runs of anything
# but ASCII whitespace; the second, runs of lowercase letters, digits and non-ASCII characters.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_match_mask(data: bytes, pattern: str) -> np.ndarray:
    """Return a boolean mask of the bytes that individually match the pattern."""
    matches = re.compile(pattern.encode()).fullmatch
    table = bytes(matches(bytes([byte])) is not None for byte in range(256))
    return np.frombuffer(data.translate(table), bool)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, ASCII-lowercased and indexed across the batch.

    The word indices of text `i` range from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], pattern: str = WHITESPACE_TOKEN_PATTERN):
        self._data = b"\n".join([*texts, b"\n" * 8]).lower()
        self._starts, ends = find_true_spans(byte_match_mask(self._data, pattern))
        self.lengths = ends - self._starts
        self.bounds = self._starts.searchsorted(
            lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return self.bounds.searchsorted(indices, side="right") - 1

    def heads(self, sizes: Sequence[int]) -> list[np.ndarray]:
        """For each prefix size (at most 8 bytes), return every word's prefix as a uint64."""
        prefixes = self._load(self._starts, self.lengths)
        return [prefixes & _PREFIX_BYTE_MASKS[size] for size in sizes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.lengths
        hashes = mix(self._load(self._starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, tail_counts)
        offset = expand_spans(1, tail_counts) * 8
        tail_hashes = mix(
            self._load(self._starts[word] + offset, lengths[word] - offset)
            ^ mix(offset)
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix(hashes)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow binary array."""
        lengths = self.lengths[indices]
        data = np.frombuffer(self._data, np.uint8)[
            expand_spans(self._starts[indices], lengths)
        ]
        buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(indices), buffers)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self._data)[starts]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
