"""Represent documents as sorted arrays of shingle keys, and compute prefixes for prefix filtering.

Under a global ordering, two sets with enough overlap must share an element in their prefixes (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Any ordering gives the
same matches, but putting rare elements first produces fewer false positive candidates.
"""

import math
from fractions import Fraction

import numpy as np

from starlot.llm.common.arrays import distinct, find_in_sorted, mix, lengths_to_offsets
from starlot.llm.common.words import TokenizedTexts

# A key holds `_LONGEST` minus the shingle's byte length in its high bits and a hash of its words in
# the low bits, so long shingles, which tend to be rare, sort first.
_LONGEST = 127
_HASH_BITS = 56


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `size`-word shingle keys; a shorter text is one shingle."""
    words = TokenizedTexts(texts)
    hashes = np.pad(words.hashes(), (0, size))
    positions = np.arange(len(words))
    widths = np.minimum(np.repeat(words.bounds[1:], words.counts) - positions, size)
    shingle_hashes = np.zeros(len(words), np.uint64)
    for offset, factor in enumerate(mix(np.arange(1, size + 1)) | 1):
        shingle_hashes += (
            hashes[offset : offset + len(words)] * factor * (widths > offset)
        )
    byte_offsets = lengths_to_offsets(words.lengths)
    inverted_lengths = _LONGEST - np.minimum(
        byte_offsets[positions + widths] - byte_offsets[:-1], _LONGEST
    )
    keys = inverted_lengths << _HASH_BITS | (shingle_hashes >> (64 - _HASH_BITS)).view(
        np.int64
    )
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    return [
        distinct(keys[start : start + count])
        for start, count in zip(words.bounds, counts)
    ]


def probe_prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length guaranteed to overlap every similar set."""
    return size - math.ceil(threshold * size) + 1


def index_prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length guaranteed to overlap every similar set of equal or greater size."""
    return size - math.ceil(2 * threshold / (1 + threshold) * size) + 1


class ShingleOrder:
    """Global shingle ordering: by key, with the common shingles last in the order given."""

    def __init__(self, common_shingles: np.ndarray):
        self._ranks = np.argsort(common_shingles)
        self._common = common_shingles[self._ranks]

    def first(self, shingles: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return a set's prefix, encoding each common shingle as a unique negative id."""
        indices = find_in_sorted(self._common, shingles)
        common_ranks = np.sort(self._ranks[indices[indices >= 0]])
        return np.concatenate([shingles[indices < 0], ~common_ranks])[:prefix_length]
