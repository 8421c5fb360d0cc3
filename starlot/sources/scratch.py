"""Scratch space on the cluster's shared storage, configured by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starlot.session import is_local
from starlot.sources.files import StoragePath, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# This process's scratch root in each shared folder that it has used.
_scratch_roots: dict[str, StoragePath] = {}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


@dataclass(frozen=True)
class Workspace:
    """A unique folder and namespace prefix for a single job run."""

    root: str
    prefix: str

    def __truediv__(self, name: str) -> str:
        return f"{self.root}/{name}"


def create_workspace(spark: SparkSession) -> Workspace:
    """Create a workspace whose files are deleted when the Spark application ends."""
    run_id = uuid4().hex[:12]
    return Workspace(
        (_get_scratch_root(spark) / f"run-{run_id}").location, f"starlot_{run_id}_"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage and read them back.

    Unlike caching, this truncates the lineage, survives executor loss, pins non-deterministic
    values, and gives the optimizer accurate size statistics. The files are deleted when the
    enclosing `staging_scope` exits or, without one, when the application ends.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(_get_scratch_root(spark), "staged")
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(folder.remove)
    rows.write.parquet(folder.location)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the files that this thread staged inside the block or decorated function.

    Use this for steps that end in a write and return no staged data. A stream repeats such steps
    indefinitely, so their files would otherwise accumulate.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _get_scratch_root(spark: SparkSession) -> StoragePath:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _scratch_roots:
        root = TemporaryFolder(StoragePath.of(spark, shared_folder), "starlot")
        root.remove_when_application_ends()
        _scratch_roots[shared_folder] = root
    return _scratch_roots[shared_folder]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors can reach")
