"""Numpy helpers for runs, spans and hashes."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of rows equal in all columns, then the end of the last run."""
    is_bound = np.zeros(len(columns[0]) + 1, bool)
    is_bound[0] = is_bound[-1] = True
    for column in columns:
        is_bound[1:-1] |= column[1:] != column[:-1]
    return is_bound.nonzero()[0]


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Many times faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_bounds(sorted_values)[:-1]]


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(sorted_values.searchsorted(values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting the values at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that unused high bytes take almost no space."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of `pack` into a flat integer array."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).view(dtype).ravel()
    )
