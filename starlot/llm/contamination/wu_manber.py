"""Multi-pattern search for equal-length word sequences that skips most of the text.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with words as the
alphabet. The shift table maps the block of words at a cursor to the distance to the nearest
possible pattern end. When the shift is zero, the block's hash selects the patterns that end in that
block, the prefix hash filters them, and the remaining candidates are verified byte by byte.
"""

import numpy as np
import pyarrow.compute as pc

from starlot.llm.common.arrays import mix, expand_spans
from starlot.llm.common.words import TokenizedTexts

BLOCK_WORDS = 3
# Each segment of this many words has its own cursor; all cursors advance in one vectorised step.
WORDS_PER_CURSOR = 128

_SLOTS_PER_BLOCK = 4


class WuManber:
    """A matcher for the patterns of `length` words at the word indices `starts` in `source`.

    `pattern_of` maps each start to its pattern id. Identical patterns share an id.
    """

    def __init__(self, source: TokenizedTexts, starts: np.ndarray, length: int):
        self.length = length
        self._source = source
        self._block = min(BLOCK_WORDS, (length + 1) // 2)
        hashes = source.hashes()
        word_ids = (
            source.spelled(np.arange(len(source)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        patterns = word_ids[starts[:, None] + np.arange(length)]
        _, unique_idx, pattern_of = np.unique(
            patterns, axis=0, return_index=True, return_inverse=True
        )
        self.pattern_of = pattern_of.ravel()
        self._starts = starts[unique_idx]

        max_shift = length - self._block + 1
        num_slots = 1 << (_SLOTS_PER_BLOCK * max_shift * len(unique_idx)).bit_length()
        self._shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slot(hashes, self._starts - shift)] = shift

        keys = self._bucket_key(hashes, self._starts)
        self._by_bucket = np.argsort(keys)
        self._bucket_keys = keys[self._by_bucket]

    def find(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of every match contained in a single text."""
        starts = self._possible_starts(hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = self._bucket_key(hashes, starts)
        left = self._bucket_keys.searchsorted(keys)
        counts = self._bucket_keys.searchsorted(keys, side="right") - left
        starts = np.repeat(starts, counts)
        patterns = self._by_bucket[expand_spans(left, counts)]
        for offset in range(self.length):
            expected = self._source.spelled(self._starts[patterns] + offset)
            is_match = pc.equal(words.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def _possible_starts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the starts of the candidate windows that the shift table cannot rule out."""
        num_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, num_windows, WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slot(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the shift table slot for each window's suffix block."""
        suffix = _hash_words(hashes, starts + self.length - self._block, self._block)
        return suffix & (len(self._shifts) - 1)

    def _bucket_key(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build each window's key from its suffix slot (high bits) and prefix hash (low bits)."""
        prefix = _hash_words(hashes, starts, self.length - self._block)
        return self._slot(hashes, starts) << 32 | prefix >> 32


def _hash_words(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(count):
        combined = mix(combined ^ hashes[starts + offset])
    return combined
