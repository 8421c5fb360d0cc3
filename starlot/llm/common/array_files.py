"""Write named numpy arrays to shared storage and memory-map them from Spark tasks.

Each file is an uncompressed Arrow IPC file with a single row and one list column per array.
"""

import pickle
from collections.abc import Mapping
from posixpath import dirname
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    path = location.removeprefix("file:")
    if path.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def write_arrays(location: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write one-dimensional arrays to a new file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(dirname(path))
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)


def mmap_arrays(location: str) -> dict[str, np.ndarray]:
    """Load a file's arrays read-only, memory-mapped on mounted storage and downloaded otherwise."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def write_object(location: str, value: object) -> None:
    """Pickle an object to a new file, storing its numpy arrays out-of-band for memory mapping."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    parts = [pickled, *(buffer.raw() for buffer in buffers)]
    write_arrays(
        location,
        {str(i): np.frombuffer(part, np.uint8) for i, part in enumerate(parts)},
    )


def map_object(location: str) -> Any:
    """Unpickle an object saved by `write_object`, loading its arrays with `mmap_arrays`.

    Only use this on files written by this application.
    """
    pickled, *buffers = mmap_arrays(location).values()
    return pickle.loads(pickled, buffers=buffers)
