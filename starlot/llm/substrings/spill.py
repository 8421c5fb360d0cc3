"""Arrays, streams and a priority queue that spill to disk when they exceed a task's memory."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from uuid import uuid4

import numpy as np
from pyarrow import fs

from starlot.llm.common.array_files import resolve_filesystem
from starlot.llm.common.arrays import find_run_bounds

_EMPTY_SLOT = -1


class SpillDirectory:
    """A task attempt's scratch directory under `parent`, for data exceeding `capacity` values."""

    def __init__(self, parent: str, capacity: int):
        self.capacity = capacity
        self._storage, self._folder = resolve_filesystem(f"{parent}/{uuid4().hex}")
        self._paths = (f"{self._folder}/{index}" for index in count())

    def __enter__(self) -> SpillDirectory:
        self._storage.create_dir(self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._storage.delete_dir(self._folder)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it is large and storage is locally mounted."""
        is_large = length * np.dtype(dtype).itemsize > 8 * self.capacity
        if not (is_large and isinstance(self._storage, fs.LocalFileSystem)):
            return np.zeros(length, dtype)
        path = next(self._paths)
        mapped = np.memmap(path, dtype, "w+", shape=length)
        # Unlink the file now so its disk space is reclaimed as soon as the array is freed.
        self._storage.delete_file(path)
        return np.asarray(mapped)

    def chunks(self, length: int) -> list[slice]:
        """Return slices that split an array into chunks that fit in memory."""
        starts = range(0, length, self.capacity)
        return [slice(start, min(start + self.capacity, length)) for start in starts]

    def store(self, values: np.ndarray) -> str:
        path = next(self._paths)
        with self._storage.open_output_stream(path) as sink:
            sink.write(np.ascontiguousarray(values, np.int64).ravel())
        return path

    def take(self, path: str) -> np.ndarray:
        """Read the values in a spill file, then delete the file."""
        with self._storage.open_input_stream(path) as source:
            values = np.frombuffer(source.read(), np.int64)
        self._storage.delete_file(path)
        return values

    def gathered(self, arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Coalesce arrays into non-empty batches of up to roughly `capacity` values."""
        parts, size = [], 0
        for values in arrays:
            parts.append(values)
            size += len(values)
            if size >= self.capacity:
                yield np.concatenate(parts)
                parts, size = [], 0
        if size:
            yield np.concatenate(parts)

    def backwards(self, arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Eagerly consume the arrays and return batches of their values in reverse order."""
        spill_paths, last_batch = [], None
        for batch in self.gathered(arrays):
            if last_batch is not None:
                spill_paths.append(self.store(last_batch))
            last_batch = batch

        def iter_reversed() -> Iterator[np.ndarray]:
            if last_batch is not None:
                yield last_batch[::-1]
            yield from (self.take(path)[::-1] for path in reversed(spill_paths))

        return iter_reversed()


class ExternalPriorityQueue:
    """A monotone priority queue of non-negative integers, FIFO within each priority.

    `counts` gives the total number of items that will be pushed for each priority, so an item's
    output rank is known at push time. The array is modified in place. Ranks are split into pages,
    and only the page being popped is held in memory. Items for later pages are spilled to files
    that are written and read whole.
    """

    def __init__(self, counts: np.ndarray, spill: SpillDirectory):
        self._spill = spill
        self._next_rank = counts
        self._size = 0
        for chunk in spill.chunks(len(counts)):
            ends = self._size + np.cumsum(counts[chunk])
            counts[chunk], self._size = ends - counts[chunk], int(ends[-1])
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting_items = 0
        self._files: dict[int, list[str]] = defaultdict(list)
        self._open_page(0)

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        order = priorities.argsort(kind="stable")
        priorities = priorities[order]
        items = items[order]
        bounds = find_run_bounds(priorities)
        unique_priorities = priorities[bounds[:-1]]
        counts = bounds[1:] - bounds[:-1]
        first_ranks = self._next_rank[unique_priorities]
        self._next_rank[unique_priorities] = first_ranks + counts
        ranks = (first_ranks - bounds[:-1]).repeat(counts) + np.arange(len(items))
        n_in_page = ranks.searchsorted(self._page_start + len(self._page))
        self._page[ranks[:n_in_page] - self._page_start] = items[:n_in_page]
        if n_in_page < len(items):
            self._waiting.append((ranks[n_in_page:].copy(), items[n_in_page:].copy()))
            self._waiting_items += len(items) - n_in_page
            if self._waiting_items >= self._spill.capacity:
                self._file_waiting_items()

    def drain(self) -> Iterator[np.ndarray]:
        """Pop all items in priority order, in batches that later pushes cannot affect."""
        for page_start in range(0, self._size, self._spill.capacity):
            if page_start:
                self._open_page(page_start)
            page, cursor, lookahead = self._page, 0, 256
            while cursor < len(page):
                window = page[cursor : cursor + lookahead]
                min_index = int(window.argmin())
                n_ready = min_index if window[min_index] == _EMPTY_SLOT else len(window)
                if not n_ready:
                    raise RuntimeError(
                        "fewer items were pushed than the counts announced"
                    )
                yield window[:n_ready]
                cursor = cursor + n_ready
                lookahead = 4 * n_ready + 256

    def _open_page(self, start: int) -> None:
        self._file_waiting_items()
        self._page_start = start
        self._page = np.full(min(self._spill.capacity, self._size - start), _EMPTY_SLOT)
        for path in self._files.pop(start // self._spill.capacity, []):
            ranks, items = self._spill.take(path).reshape(2, -1)
            self._page[ranks - start] = items

    def _file_waiting_items(self) -> None:
        if not self._waiting:
            return
        ranks, items = map(np.concatenate, zip(*self._waiting))
        self._waiting, self._waiting_items = [], 0
        pages = ranks // self._spill.capacity
        order = pages.astype(np.min_scalar_type(pages.max())).argsort(kind="stable")
        for idx in np.split(order, find_run_bounds(pages[order])[1:-1]):
            self._files[int(pages[idx[0]])].append(
                self._spill.store([ranks[idx], items[idx]])
            )
