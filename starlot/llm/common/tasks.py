"""Run numpy code over small chunks of texts inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import starlot
from starlot.llm.common.arrays import lengths_to_offsets, find_run_bounds
from starlot.llm.common.columns import text_bytes
from starlot.sources.files import StoragePath
from starlot.sources.scratch import create_workspace

# Intermediate arrays are tens of times larger than their chunk and should fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, so that it does not have to be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(starlot.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    workspace = create_workspace(spark)
    archive_path = StoragePath.of(spark, workspace / f"{workspace.prefix}code.zip")
    archive_path.create_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.location)
    _shipped_app_ids.add(sc.applicationId)


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a binary column into row slices of about `chunk_bytes`, never splitting a value."""
    starts = lengths_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    bounds = find_run_bounds(starts // chunk_bytes).tolist()
    return list(map(slice, bounds, bounds[1:]))


def iter_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each slice from `chunk_slices` along with its values."""
    return (
        (rows, column[rows].to_pylist()) for rows in chunk_slices(column, chunk_bytes)
    )


def group_batches_by(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by an integer column, yielding each key value and its batches."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_bounds(batch[key].to_numpy()).tolist())
    )
    return groupby(runs, lambda run: run[key][0].as_py())


def map_text_column(
    spark: SparkSession, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply `func` to chunks of UTF-8 `text` values as an Arrow UDF, giving one value per row."""
    ship_library(spark)

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_chunks(texts)])

    return arrow_udf(compute_batch, result_type)(text_bytes())


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], dict[str, pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the rows and texts of each chunk of `docs`, emitting any number of rows."""
    ship_library(docs.sparkSession)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                yield pa.record_batch(func(batch[rows], texts))

    compute_batches.__name__ = func.__name__
    return docs.withColumn("text", text_bytes()).mapInArrow(compute_batches, schema)
