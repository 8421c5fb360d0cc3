"""Find duplicate windows among the passages of one shard using suffix arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starlot.llm.common.arrays import (
    lengths_to_offsets,
    find_run_bounds,
    expand_spans,
    find_true_spans,
)
from starlot.llm.common.tasks import group_batches_by, iter_chunks
from starlot.llm.substrings.induced_sort import PADDING, sorted_suffixes
from starlot.llm.substrings.passages import POSITION_COLUMNS
from starlot.llm.substrings.spill import SpillDirectory

# Never occurs in valid UTF-8. It breaks up runs of the same byte, which slow down induced sorting.
_SEPARATOR = b"\xff"
_NO_WINDOW, _FIRST, _REPEATED = 0, 1, 2
_NO_POSITION = np.iinfo(np.int64).max


def repeated_spans_by_part(
    passages: Iterable[pa.RecordBatch], window: int, spill: SpillDirectory
) -> Iterator[pa.RecordBatch]:
    """Apply `repeated_spans` to each `part`. Different parts must not share any windows."""
    for _, part_batches in group_batches_by(passages, "part"):
        yield from repeated_spans(part_batches, window, spill)


def repeated_spans(
    passages: Iterable[pa.RecordBatch], window: int, spill: SpillDirectory
) -> Iterator[pa.RecordBatch]:
    """Yield the byte spans (`doc`, `variant`, `start`, `end`) of windows that also occur earlier.

    The passages must be sorted by `POSITION_COLUMNS`.
    """
    text, states, metadata_paths = _concatenate_passages(passages, window, spill)
    _mark_repeats(text, states, window, spill)
    for metadata_path in metadata_paths:
        doc, variant, start, positions, lengths = spill.take(metadata_path).reshape(
            5, -1
        )
        run_starts, run_ends = find_true_spans(
            states[positions[0] : positions[-1] + lengths[-1]] == _REPEATED
        )
        positions = positions - positions[0]
        passage_indices = positions.searchsorted(run_starts, side="right") - 1
        shifts = start[passage_indices] - positions[passage_indices]
        spans = {"start": run_starts + shifts, "end": run_ends + shifts + window - 1}
        yield pa.record_batch(
            {"doc": doc[passage_indices], "variant": variant[passage_indices], **spans}
        )


def _concatenate_passages(
    passages: Iterable[pa.RecordBatch], window: int, spill: SpillDirectory
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the concatenated text, its window start markers and the spilled metadata paths."""
    spill_paths, total_bytes = [], 0
    for batch in passages:
        for rows, texts in iter_chunks(batch["text"], spill.capacity):
            lengths = np.array([len(passage) for passage in texts])
            doc, variant, start = (
                batch[name][rows].to_numpy() for name in POSITION_COLUMNS
            )
            # Where passages overlap within a document, store the shared bytes only once.
            overlaps = np.append(start[:-1] + lengths[:-1] - start[1:], 0).clip(0)
            overlaps[find_run_bounds(doc, variant)[1:] - 1] = 0
            segments = [
                passage[:-n] if n else passage + _SEPARATOR
                for passage, n in zip(texts, overlaps.tolist())
            ]
            positions = (
                total_bytes
                + lengths_to_offsets([len(segment) for segment in segments])[:-1]
            )
            chunk_bytes = b"".join(segments)
            chunk_bytes += _SEPARATOR * (-len(chunk_bytes) % 8)
            metadata = [doc, variant, start, positions, lengths]
            spill_paths.append(
                (
                    spill.store(np.frombuffer(chunk_bytes, np.int64)),
                    spill.store(metadata),
                )
            )
            total_bytes += len(chunk_bytes)

    text = spill.zeros(total_bytes + PADDING, np.uint8)
    states = spill.zeros(total_bytes, np.uint8)
    metadata_paths = []
    for chunk_path, metadata_path in spill_paths:
        chunk_bytes = spill.take(chunk_path).view(np.uint8)
        metadata = spill.take(metadata_path)
        *_, positions, lengths = metadata.reshape(5, -1)
        text[positions[0] : positions[0] + len(chunk_bytes)] = chunk_bytes
        states[expand_spans(positions, lengths - window + 1)] = _FIRST
        metadata_paths.append(spill.store(metadata))
    return text, states, metadata_paths


def _mark_repeats(
    text: np.ndarray, states: np.ndarray, window: int, spill: SpillDirectory
) -> None:
    """Mark all but the earliest window in each run of identical windows in the suffix array."""
    earliest = _NO_POSITION
    for positions, lcps in sorted_suffixes(text, window, spill):
        window_positions = np.where(
            states[positions] == _NO_WINDOW, _NO_POSITION, positions
        )
        # Carry over the previous run's earliest window, in case the run continues in this chunk.
        window_positions = np.append(earliest, window_positions)
        run_starts = np.flatnonzero(np.append(True, lcps < window))
        min_positions = np.minimum.reduceat(window_positions, run_starts)
        is_later = window_positions > min_positions.repeat(
            np.diff(run_starts, append=len(window_positions))
        )
        states[window_positions[is_later & (window_positions != _NO_POSITION)]] = (
            _REPEATED
        )
        earliest = min_positions[-1]
