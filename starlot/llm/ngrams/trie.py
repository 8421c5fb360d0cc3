"""A single n-gram model shard, stored as a trie with Elias-Fano encoded levels.

Each level stores the last word of its n-grams, sorted by context and then by word. Word ids are
offset by the last value before their context's range, making the level one monotonic sequence.
Monotonic pointers delimit the ranges, and words are looked up by a successor search relative to
the context. See Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019).

Smoothing uses interpolated absolute discounting. Each node stores two one-byte codes: the
discounted probability of its word given the context, and its backoff weight as a context.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

from starlot.llm.common.arrays import lengths_to_offsets, find_run_bounds
from starlot.llm.common.elias_fano import EliasFano

# Padding id for n-grams that extend past the end of a text.
NO_WORD = 0

# Codes are linear in sqrt(-log2(p)), so resolution is finest where most probability mass lies.
_CODES_PER_ROOT_BIT = 40
_ONE, _ZERO = 0, 255
PROBABILITY_BY_CODE = np.append(
    0.5 ** ((np.arange(_ZERO) / _CODES_PER_ROOT_BIT) ** 2), 0
)


class Smoothing(NamedTuple):
    """Subtracts `discount` from each n-gram count and adds `strength` pseudocounts per context."""

    discount: float = 0.9
    strength: float = 20.0

    def probability(self, count: np.ndarray, context_count: np.ndarray) -> np.ndarray:
        return (count - self.discount) / (context_count + self.strength)

    def leftover(
        self, n_successors: np.ndarray, context_count: np.ndarray
    ) -> np.ndarray:
        return (self.strength + self.discount * n_successors) / (
            context_count + self.strength
        )


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to the nearest one-byte code."""
    codes = np.rint(np.sqrt(-np.log2(probabilities)) * _CODES_PER_ROOT_BIT)
    return np.minimum(codes, _ZERO - 1).astype(np.uint8)


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    get_word_counts: Callable[[np.ndarray], np.ndarray],
    smoothing: Smoothing,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from distinct, sorted n-grams, given as one row of ids per position.

    N-grams with the same first two words must all be in this shard. Those sharing only the first
    word may span shards, so its count comes from `get_word_counts`.
    """
    arrays = {}
    parent_starts = np.zeros(1, np.int64)
    parent_words = None
    for level, words in enumerate(ngrams):
        starts = find_run_bounds(*ngrams[: level + 1])[:-1]
        is_node = words[starts] != NO_WORD
        node_counts = np.add.reduceat(counts, starts)[is_node]
        starts = starts[is_node]
        pointers = np.append(starts.searchsorted(parent_starts), len(starts))
        arrays |= EliasFano.encode(pointers).to_arrays(f"pointers{level}")
        arrays |= EliasFano.encode(_make_monotonic(words[starts], pointers)).to_arrays(
            f"words{level}"
        )
        if level > 0:
            n_successors = np.diff(pointers)
            if level == 1:
                totals = get_word_counts(parent_words)
            else:
                totals = np.diff(lengths_to_offsets(node_counts)[pointers])
                arrays[f"leftover{level}"] = quantise(
                    smoothing.leftover(n_successors, totals)
                )
            probabilities = smoothing.probability(
                node_counts, np.repeat(totals, n_successors)
            )
            arrays[f"probability{level}"] = quantise(probabilities)
        parent_starts = starts
        parent_words = words[starts]
    return arrays


class Trie:
    """Read-only trie backed by the arrays from `build_trie`, which may be memory-mapped."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays

    def first_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first words of this shard's n-grams and their distinct successor counts."""
        words = self._sequence("words", 0)
        pointers = self._sequence("pointers", 1).at(np.arange(len(words) + 1))
        return words.at(np.arange(len(words))).view(np.int64), np.diff(pointers).view(
            np.int64
        )

    def codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the codes along each n-gram's trie path, with one column per n-gram.

        The first row is the probability of the second word. Each subsequent word adds two rows:
        its context's backoff weight (1 for an unseen context) and its probability.
        Adjacent n-grams with a common prefix share its lookup, so sorted input is fastest.
        """
        active_indices = np.arange(ngrams.shape[1])
        nodes, rows = np.zeros(len(active_indices), np.int64), []

        def read_codes(name: str, default: int) -> np.ndarray:
            row = np.full(ngrams.shape[1], default, np.uint8)
            row[active_indices] = self._arrays[name][nodes]
            return row

        for level, words in enumerate(ngrams):
            if level > 1:
                rows.append(read_codes(f"leftover{level}", _ONE))
            words = words[active_indices]
            run_bounds = find_run_bounds(nodes, words)
            run_results = self._children(
                level, nodes[run_bounds[:-1]], words[run_bounds[:-1]]
            )
            children, found = (
                result.repeat(np.diff(run_bounds)) for result in run_results
            )
            active_indices, nodes = active_indices[found], children[found]
            if level > 0:
                rows.append(read_codes(f"probability{level}", _ZERO))
        return np.array(rows)

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node for each (parent, word) pair and a mask of which were found."""
        values = self._sequence("words", level)
        if not len(values):
            return parents, np.zeros(len(parents), bool)
        ranges = self._sequence("pointers", level).at(np.stack([parents, parents + 1]))
        start, end = ranges.view(np.int64)
        base = values.at(np.maximum(start - 1, 0)) * (start > 0)
        nodes, is_equal = values.successor(base + words)
        return nodes, is_equal & (start <= nodes) & (nodes < end)

    def _sequence(self, name: str, level: int) -> EliasFano:
        return EliasFano.from_arrays(self._arrays, f"{name}{level}")


def _make_monotonic(words: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Offset the word ids in each range by the last value of the previous range."""
    deltas = np.diff(words.astype(np.int64), prepend=0)
    range_starts = pointers[pointers < len(words)]
    deltas[range_starts] = words[range_starts]
    return np.cumsum(deltas)
