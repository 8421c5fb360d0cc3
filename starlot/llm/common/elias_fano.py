"""Elias-Fano encoding: n sorted integers below u in about 2 + log2(u / n) bits each.

Each value is split into low and high bits. The low bits are bit-packed. The high bits are
unary-coded: the i-th value sets bit `high + i` of a bit vector. The position of the i-th one
therefore recovers a value, and the position of the h-th zero marks the end of the values with high
part h. See Vigna, "Quasi-Succinct Indices" (2013).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

import numpy as np

from starlot.llm.common.arrays import sliding_uint64_view

# Sampling interval for the positions of ones and zeros stored in the select directories.
SELECT_STEP = 512
# A single 8-byte load can read this many bits from any bit offset.
_MAX_LOW_BITS = 56


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned integers. All queries are vectorised."""

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    one_directory: np.ndarray
    zero_directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.ascontiguousarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values of an Elias-Fano sequence must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min(
            max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        num_buckets = (max_value >> low_bits) + 1
        low_bytes = values.reshape(-1, 1).view(np.uint8)[:, : low_bits // 8 + 1]
        low = np.unpackbits(low_bytes, axis=1, bitorder="little")[:, :low_bits]
        # A leading sentinel zero ensures that every bucket lies between two zeros.
        high = np.zeros(1 + count + num_buckets, bool)
        high[1 + (values >> low_bits).view(np.int64) + np.arange(count)] = True
        return cls(
            shape=np.array([count, low_bits, num_buckets]),
            low=np.pad(np.packbits(low, bitorder="little"), (0, 8)),
            high=np.packbits(high, bitorder="little"),
            one_directory=np.append(np.flatnonzero(high)[::SELECT_STEP], len(high)),
            zero_directory=np.append(np.flatnonzero(~high)[::SELECT_STEP], len(high)),
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray], name: str) -> EliasFano:
        """Load the sequence that `to_arrays` stored under `name`, without copying."""
        return cls(*(arrays[f"{name}.{field.name}"] for field in fields(cls)))

    def to_arrays(self, name: str) -> dict[str, np.ndarray]:
        return {
            f"{name}.{field.name}": getattr(self, field.name) for field in fields(self)
        }

    def __len__(self) -> int:
        return int(self.shape[0])

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`, which may have any shape."""
        high = self._select(True, indices) - indices - 1
        return high.view(np.uint64) << self._low_bits | self._low_at(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        num_buckets = int(self.shape[2])
        bucket = np.minimum(targets >> self._low_bits, num_buckets).view(np.int64)
        zero_ranks = np.stack([bucket, np.minimum(bucket + 1, num_buckets)])
        lower, bucket_end = self._select(False, zero_ranks) - zero_ranks
        target_low = targets & ((1 << self._low_bits) - 1)
        upper = bucket_end.copy()
        active = np.flatnonzero(lower < upper)
        while len(active):
            left, right = lower[active], upper[active]
            middle = (left + right) >> 1
            is_below = self._low_at(middle) < target_low[active]
            lower[active] = left = np.where(is_below, middle + 1, left)
            upper[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return lower, (lower < bucket_end) & (self._low_at(lower) == target_low)

    @property
    def _low_bits(self) -> int:
        return int(self.shape[1])

    def _low_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._low_bits
        loaded = sliding_uint64_view(self.low)[bit_offset >> 3] >> (
            bit_offset & 7
        ).view(np.uint64)
        return loaded & ((1 << self._low_bits) - 1)

    def _select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the ones or zeros with the given ranks.

        Only the bits between the directory entries enclosing the ranks are scanned: a few hundred
        for a single rank, and each bit once for a large batch.
        """
        if not ranks.size:
            return ranks
        directory = self.one_directory if bit else self.zero_directory
        entry = ranks.min() // SELECT_STEP
        start = directory[entry]
        end = directory[ranks.max() // SELECT_STEP + 1]
        bits = np.unpackbits(self.high[start // 8 : end // 8 + 1], bitorder="little")
        return (
            start
            + np.flatnonzero(bits[start % 8 :] == bit)[ranks - entry * SELECT_STEP]
        )
