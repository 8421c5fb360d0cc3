"""Versioned Parquet tables that stay readable during merges.

Overwriting a folder that the same plan reads destroys its data, and a partial write leaves readers
with nothing. Each version is therefore written to a new folder and, once complete, committed by
creating a small pointer file, `_versions/<number>.json`. A table supports one writer at a time.
This module never deletes data; `superseded_folders` lists the folders that are safe to clean up.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from itertools import groupby
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlot.errors import ConcurrentWriteError
from starlot.sources.catalog import set_table_location
from starlot.sources.files import StoragePath
from starlot.sources.folders import read_folders

# The `Version.folders` entry for an unpartitioned folder, which may hold rows of any key.
WHOLE_TABLE = "all"


@dataclass(frozen=True)
class Version:
    """A complete snapshot of a table. Version 0 means that the table does not exist yet.

    `notes` holds metadata about the snapshot, such as the batches applied. It is committed
    atomically with the data and carries over to the next version.
    """

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned table at `location`, registered in the catalog if `name` is given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        name: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.name = name
        self._root = StoragePath.of(spark, location)
        self._last_seen = Version()

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the current version by default."""
        if number is None:
            self._last_seen = self.version(self._current_number())
            return self._last_seen
        if number == (cached := self._last_seen).number:
            return cached
        return (
            Version(**json.loads(self._pointer(number).read_text()))
            if number
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def read(self, number: int | None = None) -> DataFrame:
        """Read the current or an earlier version. A table that does not exist reads as empty."""
        return read_folders(
            self.spark, list(self.version(number).folders.values()), self.schema
        )

    def publish(self, rows: DataFrame, **notes: Any) -> None:
        """Commit `rows`, which may be derived from this table, as a full new snapshot."""
        base = self.version()
        self._commit(base, {WHOLE_TABLE: self._write(rows, base)}, notes)

    def append(
        self, rows: DataFrame, entry: str = "", replacing: Collection[str] = ()
    ) -> None:
        """Append `rows` to an unnamed table as a new folder, dropping the entries in `replacing`.

        The folder is listed in `Version.folders` as `entry`, by default the new version number.
        """
        base = self.version()
        retained = {
            name: folder
            for name, folder in base.folders.items()
            if name not in replacing
        }
        self._commit(
            base,
            {**retained, entry or str(base.number + 1): self._write(rows, base)},
            {},
        )

    def adopt(self, folder: str, **notes: Any) -> None:
        """Commit existing Parquet data in place as the next version, without copying it."""
        location = StoragePath.of(self.spark, folder).location
        self._commit(self.version(), {WHOLE_TABLE: location}, notes)

    def next_folder(self) -> str:
        """Return an unused path under the table root for the caller to write to and `adopt`."""
        return self._new_folder(self.version()).location

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only version with updated notes."""
        base = self.version()
        self._commit(base, base.folders, notes)

    def register(self) -> None:
        """Register the current version under the table's name, for a new or stale catalog."""
        if self.name and self.exists():
            (folder,) = self.version().folders.values()
            set_table_location(self.spark, self.name, self.schema, folder)

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List folders under the table root that the last `keep` data snapshots no longer use."""
        versions = [
            self.version(number) for number in range(self.version().number, 0, -1)
        ]
        snapshots = [
            folders.values() for folders, _ in groupby(v.folders for v in versions)
        ]
        retained = set().union(*snapshots[: max(keep, 1)])
        all_folders = set().union(*snapshots)
        root_prefix = f"{self._root.location}/"
        return sorted(
            folder
            for folder in all_folders - retained
            if folder.startswith(root_prefix)
        )

    def _write(self, rows: DataFrame, base: Version) -> str:
        folder = self._new_folder(base).location
        rows.to(self.schema).write.parquet(folder)
        return folder

    def _new_folder(self, base: Version) -> StoragePath:
        return self._root / f"v{base.number + 1}-{uuid4().hex[:8]}"

    def _commit(
        self, base: Version, folders: dict[str, str], notes: dict[str, Any]
    ) -> None:
        version = Version(base.number + 1, folders, {**base.notes, **notes})
        try:
            self._pointer(version.number).create_text(json.dumps(asdict(version)))
        except FileExistsError as error:
            raise ConcurrentWriteError(f"{self.location} has another writer") from error
        self._last_seen = version
        if folders != base.folders or not base.number:
            self.register()

    def _current_number(self) -> int:
        """Find the latest version number by exponential search.

        A stream creates too many pointer files to list them on every micro-batch.
        """
        number, step = self._last_seen.number, 1
        while step:
            if self._pointer(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _pointer(self, number: int) -> StoragePath:
        return self._root / f"_versions/{number}.json"
