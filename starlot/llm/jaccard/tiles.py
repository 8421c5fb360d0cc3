"""Compare the sets in a tile using a length filter, a bitmap filter and then exact verification.

A signature has one bit per hash bucket, which is on if the set has a shingle in that bucket. Each
bit that differs between two signatures implies a shingle present in only one of the sets, so the
Hamming distance gives an upper bound on the overlap. See Sandes et al., "Bitmap Filter" (2017).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from starlot.llm.common.arrays import find_in_sorted

# Stored and shuffled signatures are coarse; those built locally from the full sets can be finer.
COARSE_BITS_PER_SHINGLE = 2
FINE_BITS_PER_SHINGLE = 8


def signature(shingles: np.ndarray, bits_per_shingle: int) -> np.ndarray:
    """Return a set's bitmap as 64-bit words. The width is a power of two, so it can be OR-folded."""
    num_bits = max(64, 1 << (bits_per_shingle * len(shingles) - 1).bit_length())
    bitmap = np.zeros(num_bits, bool)
    bitmap[shingles & (num_bits - 1)] = True
    return np.packbits(bitmap).view(np.uint64)


class SignatureTile:
    """Labelled sets of similar size, represented only by their signatures.

    Two sets are treated as a match unless the overlap bound rules it out. Sets with the same label
    are never compared. A pair is compared only if its smaller set is a host, meaning that it is on
    the index side of the prefix filter; the other set is the probe.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        signatures: Sequence[np.ndarray],
        labels: np.ndarray,
        is_host: np.ndarray,
        threshold: Fraction,
    ):
        self._order = order = np.lexsort([labels, sizes])
        self._sizes = sizes[order]
        self._labels = labels[order]
        self._hosts = np.flatnonzero(is_host[order])
        self._threshold = threshold
        width = min(map(len, signatures))
        folded = [np.bitwise_or.reduce(signatures[i].reshape(-1, width)) for i in order]
        self._signatures = np.array(folded)

    def groups(self) -> np.ndarray:
        """Return the minimum label of each set's connected component, in input order.

        Sets that are already connected are skipped, so near duplicates cost one comparison per set
        rather than one per pair.
        """
        groups = self._labels.copy()
        for host in self._hosts:
            probes = self._candidates(host, groups)
            while len(probes):
                probe, probes = probes[0], probes[1:]
                if self._confirms(host, probe):
                    min_label, max_label = sorted(groups[[host, probe]])
                    groups[groups == max_label] = min_label
                    probes = probes[groups[probes] != min_label]
        return groups[np.argsort(self._order)]

    def _candidates(self, host: int, groups: np.ndarray) -> np.ndarray:
        """Return indices of later sets in other groups that pass the length and bitmap filters."""
        size = int(self._sizes[host])
        end = self._sizes.searchsorted(size // self._threshold, side="right")
        probes = host + 1 + np.flatnonzero(groups[host + 1 : end] != groups[host])
        differing_bits = np.bitwise_count(
            self._signatures[probes] ^ self._signatures[host]
        )
        size_sums = size + self._sizes[probes]
        max_overlap = (size_sums - differing_bits.sum(axis=1, dtype=np.int64)) // 2
        return probes[self._suffices(max_overlap, size_sums - max_overlap)]

    def _confirms(self, host: int, probe: int) -> bool:
        return True

    def _suffices(
        self, overlap: np.ndarray | int, union: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )


class Tile(SignatureTile):
    """A tile that holds the full sets and verifies candidate pairs by exact intersection."""

    def __init__(
        self,
        sets: list[np.ndarray],
        labels: np.ndarray,
        is_host: np.ndarray,
        threshold: Fraction,
    ):
        signatures = [signature(shingles, FINE_BITS_PER_SHINGLE) for shingles in sets]
        super().__init__(
            np.array([*map(len, sets)]), signatures, labels, is_host, threshold
        )
        self._sets = [sets[i] for i in self._order]

    def links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield both labels, the intersection size and the union size of every matching pair."""
        for host in self._hosts:
            for probe in self._candidates(host, self._labels):
                overlap, union = self._compare(host, probe)
                if self._suffices(overlap, union):
                    yield *sorted(self._labels[[host, probe]].tolist()), overlap, union

    def merged_labels(self) -> Iterator[tuple[int, int]]:
        """Pair each label with the minimum label in its component, omitting self-pairs."""
        pairs = zip(self._labels.tolist(), self.groups()[self._order].tolist())
        return (
            (label, min_label) for label, min_label in set(pairs) if label != min_label
        )

    def _confirms(self, host: int, probe: int) -> bool:
        return self._suffices(*self._compare(host, probe))

    def _compare(self, host: int, probe: int) -> tuple[int, int]:
        smaller = self._sets[host]
        larger = self._sets[probe]
        overlap = int(np.count_nonzero(find_in_sorted(larger, smaller) >= 0))
        return overlap, len(smaller) + len(larger) - overlap
