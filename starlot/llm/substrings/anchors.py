"""Fingerprint every sliding window of a text so that identical windows share a fingerprint.

A window's anchor (minimizer) is the n-gram whose leading bytes have the lowest hash. Adjacent
windows usually select the same one, so a text has far fewer anchors than windows. See Schleimer,
Wilkerson and Aiken, "Winnowing" (2003).
"""

from typing import NamedTuple

import numpy as np

from starlot.llm.common.arrays import (
    sliding_uint64_view,
    mix,
    lengths_to_offsets,
    find_run_bounds,
    expand_spans,
)

_POSITION_BITS = 32
_NO_WINDOW = (1 << _POSITION_BITS) - 1
# 2**64 divided by the golden ratio: an odd multiplier that mixes all bytes into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Runs of windows starting in [`start`, `end`), each with `uses` anchors of one fingerprint."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray
    uses: np.ndarray


def find_anchors(texts: list[bytes], window: int, ngram_size: int) -> Anchors:
    """Return the runs of windows that share a fingerprint, covering every window exactly once."""
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    words = sliding_uint64_view(b"".join([*texts, bytes(window + 8)]))
    if ngram_size < 8:
        words = words & ((1 << 8 * ngram_size) - 1)
    hash_keys = words * _HASH_MULTIPLIER
    hash_keys &= _NO_WINDOW << _POSITION_BITS
    hash_keys |= np.arange(len(hash_keys), dtype=np.uint64)
    minimizers = _sliding_minimum(hash_keys, window - ngram_size + 1)[
        : text_offsets[-1]
    ].astype(np.uint32)
    tail_lengths = np.minimum(np.diff(text_offsets), window - 1)
    minimizers[expand_spans(text_offsets[1:] - tail_lengths, tail_lengths)] = _NO_WINDOW

    run_bounds = find_run_bounds(minimizers)
    is_window = minimizers[run_bounds[:-1]] != _NO_WINDOW
    starts = run_bounds[:-1][is_window]
    ends = run_bounds[1:][is_window]
    positions = minimizers[starts].astype(np.int64)
    fingerprints = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
        fingerprints = mix(fingerprints + words[positions + offset])

    text_indices = text_offsets.searchsorted(starts, side="right") - 1
    merged_bounds = find_run_bounds(text_indices, fingerprints)
    first_runs = merged_bounds[:-1]
    last_runs = merged_bounds[1:] - 1
    text = text_indices[first_runs]
    start = starts[first_runs] - text_offsets[text]
    end = ends[last_runs] - text_offsets[text]
    return Anchors(
        text,
        start,
        end,
        fingerprints[first_runs].view(np.int64),
        np.diff(merged_bounds),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
