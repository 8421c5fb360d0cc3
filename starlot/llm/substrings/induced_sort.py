"""Build a suffix array in external memory, using induced sorting with priority queues.

A suffix is S-type (`_RISING`) if it is less than the next suffix, and L-type (`_FALLING`)
otherwise. An S-type suffix directly after an L-type one is leftmost S-type (LMS, or a "valley").
Given the sorted LMS suffixes, an ascending scan induces the order of the L-type suffixes, and a
descending scan that of the S-type ones: each popped suffix pushes its predecessor. The LMS suffixes
are sorted via a reduced text of at most half the length, with one symbol per LMS substring. Longest
common prefix (LCP) lengths are carried with the suffixes. See Bingmann, Fischer and Osipov,
"Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix tuple is packed into one integer: the position in the high bits, and the LCP with the
previous suffix in the scan in the low bits. LCPs are capped at a given depth.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np

from starlot.llm.common.arrays import find_run_bounds
from starlot.llm.substrings.spill import ExternalPriorityQueue, SpillDirectory

_PREFIX_BITS = 15
MAX_DEPTH = (1 << _PREFIX_BITS) - 1
# Bytes are compared 32 at a time, so a text needs this many bytes of trailing padding.
PADDING = 32

_FALLING, _RISING = 0, 1


def sorted_suffixes(
    padded_text: np.ndarray, depth: int, spill: SpillDirectory
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a byte text's suffix positions in descending suffix order, in memory-sized chunks.

    Each chunk is paired with the LCP of each suffix and the previous one, capped at `depth`.
    """
    if len(padded_text) == PADDING:
        return
    level = _RecursionLevel(padded_text[:-PADDING], 256, spill)
    comparator = _SuffixComparator(padded_text, depth)
    for suffixes in level.induce(
        comparator.with_prefixes(level.sorted_valleys()), comparator
    ):
        yield suffixes >> _PREFIX_BITS, suffixes & MAX_DEPTH


class _RecursionLevel:
    """One recursion level. A suffix's kind (bucket) is twice its first symbol, plus 1 if S-type."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, spill: SpillDirectory):
        self._length = len(symbols)
        self._kind_count = 2 * alphabet_size
        self._spill = spill
        # The extra entry is a sentinel for the empty suffix, with a unique S-type kind.
        self._kinds = spill.zeros(
            len(symbols) + 1, np.min_scalar_type(-2 * alphabet_size)
        )
        self._kinds[-1] = -1
        for chunk in reversed(spill.chunks(len(symbols))):
            base_kinds = 2 * symbols[chunk].astype(self._kinds.dtype)
            run_bounds = find_run_bounds(base_kinds)
            run_values = base_kinds[run_bounds[:-1]]
            is_s_type = run_values < np.append(run_values[1:], self._kinds[chunk.stop])
            self._kinds[chunk] = base_kinds + is_s_type.repeat(np.diff(run_bounds))

    def sorted_valleys(self) -> Iterator[np.ndarray]:
        """Return chunks of LMS positions in ascending suffix order."""
        spill = self._spill
        ranks, num_distinct = self._name_stretches()
        num_lms = sum(map(len, self._valleys()))
        lms_positions = spill.zeros(num_lms, np.int64)
        reduced_text = spill.zeros(num_lms, ranks.dtype)
        offset = 0
        for positions in self._valleys():
            lms_positions[offset : offset + len(positions)] = positions
            reduced_text[offset : offset + len(positions)] = (
                num_distinct - ranks[positions >> 1]
            )
            offset += len(positions)
        if num_lms <= spill.capacity:
            return iter([lms_positions[_build_suffix_array_in_memory(reduced_text)]])
        if num_distinct == num_lms:
            sorted_lms = spill.zeros(num_lms, np.int64)
            for chunk in spill.chunks(num_lms):
                sorted_lms[reduced_text[chunk]] = lms_positions[chunk]
            return (sorted_lms[chunk] for chunk in spill.chunks(num_lms))
        next_level = _RecursionLevel(reduced_text, num_distinct, spill)
        descending = next_level.induce(
            batch << _PREFIX_BITS for batch in next_level.sorted_valleys()
        )
        return spill.backwards(
            lms_positions[batch >> _PREFIX_BITS] for batch in descending
        )

    def induce(
        self, lms_suffixes: Iterable[np.ndarray], text: _SuffixComparator | None = None
    ) -> Iterator[np.ndarray]:
        """Induce all suffix tuples in descending order from the LMS tuples in ascending order."""
        spill = self._spill
        last_suffix = np.array([(self._length - 1) << _PREFIX_BITS])
        ascending = self._scan(
            _FALLING, itertools.chain([last_suffix], lms_suffixes), text
        )
        l_suffixes = spill.backwards(
            batch[self._kinds.take(batch >> _PREFIX_BITS) & 1 == _FALLING]
            for batch in spill.gathered(ascending)
        )
        return spill.gathered(
            self._scan(
                _RISING, _shift_reversed_lcps(l_suffixes) if text else l_suffixes, text
            )
        )

    def _scan(
        self,
        suffix_type: int,
        seeds: Iterable[np.ndarray],
        text: _SuffixComparator | None,
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all suffixes of `suffix_type` induced from them, in scan order."""
        kinds = self._kinds
        max_kind = self._kind_count - 1
        queue = ExternalPriorityQueue(self._count_kinds(suffix_type), self._spill)
        lcp_tracker = _InducedLcp(text, kinds) if text else None

        def push(suffix_kinds: np.ndarray, suffixes: np.ndarray) -> None:
            queue.push(
                max_kind - suffix_kinds if suffix_type == _RISING else suffix_kinds,
                suffixes,
            )

        for suffixes in seeds:
            push(kinds[suffixes >> _PREFIX_BITS], suffixes)
        for suffixes in queue.drain():
            predecessors = (suffixes >> _PREFIX_BITS) - 1
            predecessor_kinds = kinds.take(predecessors)
            inducers = (
                (predecessor_kinds & 1 == suffix_type) & (predecessors >= 0)
            ).nonzero()[0]
            induced_kinds = predecessor_kinds[inducers]
            induced_suffixes = predecessors[inducers] << _PREFIX_BITS
            if lcp_tracker:
                lcp_tracker.mend_seams(suffixes)
                induced_suffixes |= lcp_tracker.of_predecessors(
                    suffixes, inducers, induced_kinds
                )
            push(induced_kinds, induced_suffixes)
            yield suffixes

    def _count_kinds(self, suffix_type: int) -> np.ndarray:
        """Count the suffixes that a scan will pop at each priority."""
        counts = self._spill.zeros(self._kind_count, np.int64)
        for chunk in self._spill.chunks(self._length):
            kinds = self._kinds[chunk]
            if suffix_type == _FALLING:
                kinds = kinds[(kinds & 1 == _FALLING) | self._valley_flags(chunk)]
            np.add.at(counts, kinds.astype(np.intp), 1)
        return counts[::-1] if suffix_type == _RISING else counts

    def _valley_flags(self, chunk: slice) -> np.ndarray:
        suffix_types = np.append(self._kinds[chunk.start - 1], self._kinds[chunk]) & 1
        return suffix_types[1:] > suffix_types[:-1]

    def _valleys(self) -> Iterator[np.ndarray]:
        for chunk in self._spill.chunks(self._length):
            yield chunk.start + np.flatnonzero(self._valley_flags(chunk))

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self._kinds.take(positions) & 1 > self._kinds.take(positions - 1) & 1

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the dense ranks of the LMS substrings and the number of distinct substrings.

        Ranks start at 1 for the greatest substring and are indexed by `position // 2`. Inducing
        from the LMS suffixes in any order sorts them by their LMS substrings.
        """
        ranks = self._spill.zeros(
            self._length // 2 + 1, np.min_scalar_type(self._length)
        )
        num_distinct, previous = 0, self._length
        for suffixes in self.induce(batch << _PREFIX_BITS for batch in self._valleys()):
            positions = suffixes >> _PREFIX_BITS
            lms_positions = np.append(previous, positions[self._is_valley(positions)])
            is_new = self._stretches_differ(lms_positions[1:], lms_positions[:-1])
            ranks[lms_positions[1:] >> 1] = num_distinct + np.cumsum(is_new)
            num_distinct = num_distinct + int(is_new.sum())
            previous = lms_positions[-1]
        return ranks, num_distinct

    def _stretches_differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differs = self._kinds[left] != self._kinds[right]
        active_pairs = np.flatnonzero(~differs)
        left = left[active_pairs]
        right = right[active_pairs]
        while len(active_pairs):
            left, right = left + 1, right + 1
            mismatches = self._kinds[left] != self._kinds[right]
            differs[active_pairs[mismatches]] = True
            remaining = np.flatnonzero(~(mismatches | self._is_valley(left)))
            active_pairs = active_pairs[remaining]
            left = left[remaining]
            right = right[remaining]
        return differs


class _SuffixComparator:
    """Compares suffixes directly, for the few whose LCP cannot be induced."""

    def __init__(self, padded_text: np.ndarray, depth: int):
        self.length = len(padded_text) - PADDING
        self.depth = depth
        self._blocks = np.ndarray(
            self.length + 1, f"V{PADDING}", padded_text, strides=(1,)
        )

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limit = np.minimum(self.length - np.maximum(left, right), self.depth)
        lcps, active_pairs, offset = (
            np.zeros(len(left), np.int64),
            np.arange(len(left)),
            0,
        )
        while len(active_pairs):
            left_blocks, right_blocks = (
                self._blocks[side[active_pairs] + offset] for side in (left, right)
            )
            mismatches = (
                left_blocks.view(np.uint8) != right_blocks.view(np.uint8)
            ).reshape(-1, PADDING)
            first_mismatch = mismatches.argmax(axis=1)
            is_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lcps[active_pairs] = offset + first_mismatch + PADDING * is_equal
            offset += PADDING
            active_pairs = active_pairs[is_equal & (limit[active_pairs] > offset)]
        return np.minimum(lcps, limit)

    def with_prefixes(
        self, sorted_batches: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Pack the positions of sorted suffixes and their LCPs into suffix tuples."""
        previous = self.length
        for positions in sorted_batches:
            with_previous = np.append(previous, positions)
            yield positions << _PREFIX_BITS | self.common_prefix(
                positions, with_previous[:-1]
            )
            previous = with_previous[-1]


class _InducedLcp:
    """Tracks LCPs during one byte-level induction scan.

    The LCP of two consecutively pushed suffixes of the same kind is 1, for their shared first
    symbol, plus the minimum LCP among the suffixes popped between the two pushes.
    """

    def __init__(self, text: _SuffixComparator, kinds: np.ndarray):
        self._text = text
        self._kinds = kinds
        self._previous = text.length
        self._least_since_push = np.zeros(2 * 256, np.uint16)

    def mend_seams(self, suffixes: np.ndarray) -> None:
        """Set the LCP of each kind's first suffix in place, as it is unknown at push time."""
        positions = np.append(self._previous, suffixes >> _PREFIX_BITS)
        boundaries = find_run_bounds(self._kinds.take(positions))[1:-1]
        lcps = self._text.common_prefix(
            positions[boundaries], positions[boundaries - 1]
        )
        suffixes[boundaries - 1] = positions[boundaries] << _PREFIX_BITS | lcps
        self._previous = positions[-1]

    def of_predecessors(
        self, suffixes: np.ndarray, inducers: np.ndarray, kinds: np.ndarray
    ) -> np.ndarray:
        """Return LCPs for the predecessors of `suffixes[inducers]`, which have the given kinds."""
        depth = self._text.depth
        min_since_push = self._least_since_push
        popped_lcps = np.append(suffixes & MAX_DEPTH, depth).astype(np.uint16)
        order = kinds.argsort(kind="stable")
        inducers, kinds = inducers[order], kinds[order]
        run_bounds = find_run_bounds(kinds)
        first_indices = run_bounds[:-1]
        last_indices = run_bounds[1:] - 1
        min_lcps = np.roll(np.minimum.reduceat(popped_lcps, inducers + 1), 1)
        running_min = np.minimum.accumulate(popped_lcps)
        min_lcps[first_indices] = np.minimum(
            min_since_push[kinds[first_indices]], running_min[inducers[first_indices]]
        )
        np.minimum(min_since_push, running_min[-1], out=min_since_push)
        min_since_push[kinds[last_indices]] = np.minimum.accumulate(popped_lcps[::-1])[
            ::-1
        ][inducers[last_indices] + 1]
        lcps = np.empty(len(order), np.int64)
        lcps[order] = np.minimum(min_lcps + 1, depth)
        return lcps


def _build_suffix_array_in_memory(symbols: np.ndarray) -> np.ndarray:
    """Build a short text's suffix array by prefix doubling. This is the recursion's base case."""
    length = len(symbols)
    ranks = np.zeros(length + 1, np.int64)
    prefix_length = 1
    # Only suffixes with tied ranks are re-sorted, within the slots they already occupy.
    suffix_array = np.arange(length)
    slots = np.arange(length)
    keys = symbols.astype(np.int64)
    while len(slots):
        keys, tied_suffixes = _sort_by_key(keys, suffix_array[slots])
        run_bounds = find_run_bounds(keys)
        run_lengths = np.diff(run_bounds)
        new_ranks = (slots[run_bounds[:-1]] + 1).repeat(run_lengths)
        suffix_array[slots], ranks[tied_suffixes] = tied_suffixes, new_ranks
        unresolved = np.flatnonzero((run_lengths > 1).repeat(run_lengths))
        keys = (
            new_ranks[unresolved] * (length + 1)
            + ranks[tied_suffixes[unresolved] + prefix_length]
        )
        slots = slots[unresolved]
        prefix_length = 2 * prefix_length
    return suffix_array


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in one integer sort several times faster packed."""
    value_bits = int(values.max()).bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = keys.argsort()
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def _shift_reversed_lcps(reversed_tuples: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Shift each LCP to the next tuple, so it again refers to the previous one after reversal."""
    carry = 0
    for suffixes in reversed_tuples:
        lcps = np.append(carry, suffixes & MAX_DEPTH)
        yield suffixes & ~MAX_DEPTH | lcps[:-1]
        carry = lcps[-1]
