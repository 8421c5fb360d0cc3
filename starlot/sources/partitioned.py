"""A versioned table whose partitions, such as days, can be overwritten independently."""

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from starlot.sizes import estimate_size_bytes
from starlot.sources.catalog import attach_partitions, replace_view, sql_literal
from starlot.sources.folders import folder_identifier, read_folders
from starlot.sources.versioned import WHOLE_TABLE, Version, VersionedTable

Keys = Collection[int | None]

# A table up to this size is not split into more than `FEW_KEYS` partitions per write: a full
# rewrite is cheaper than writing that many small files.
SMALL_TABLE_BYTES = 64 << 20
FEW_KEYS = 64
# `lay_out` creates partitions for this many of the largest keys. The rest share one folder.
MAX_FOLDERS = 20_000

_PART = "part"
_NULL = "__HIVE_DEFAULT_PARTITION__"
# Tombstone stored in `Version.folders` in place of a path once all of a key's rows are deleted.
_EMPTY_PARTITION_MARKER = ""


class PartitionedTable(VersionedTable):
    """A table partitioned by the integer column `key`, with a shared folder for unpartitioned rows.

    The shared folder holds data that was adopted, or published while the table was small.
    Rewriting a key gives it a dedicated partition, which supersedes its rows in the shared folder.
    A merge therefore writes only the keys that it changes and touches no other files.

    In the catalog, `name` is a view over the current folders, and the dedicated partitions belong
    to the table `<name>_files`. Replacing the view switches all keys atomically, and a filter on
    `key` enables partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: str,
        name: str | None = None,
    ):
        super().__init__(spark, location, schema, name)
        self.key = key

    def keys_of(self, rows: DataFrame) -> set[int | None]:
        """Collect the distinct keys in `rows`. They are days or years, so cardinality is low."""
        return {key for (key,) in rows.select(self.key).distinct().collect()}

    def read(self, number: int | None = None) -> DataFrame:
        dedicated, shared = _get_partition_layout(self.version(number))
        return self._read(dedicated.values(), shared, f"NOT {self._has_key(dedicated)}")

    def read_keys(self, keys: Keys) -> DataFrame:
        """Read the rows for `keys` without scanning any other key's partition."""
        dedicated, shared = _get_partition_layout(self.version())
        shared_keys = set(keys) - dedicated.keys()
        folders = [dedicated[key] for key in keys if key in dedicated]
        return self._read(
            folders, shared if shared_keys else [], self._has_key(shared_keys)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose keys appear in `rows`, or the whole table if it is small."""
        return self.read() if self._is_small() else self.read_keys(self.keys_of(rows))

    def publish(self, rows: DataFrame, **notes: Any) -> None:
        super().publish(rows, **notes)
        self._lay_out_if_large()

    def publish_gathered(self, rows: DataFrame, like: DataFrame, **notes: Any) -> None:
        """Publish rows that are already partitioned by the key, without shuffling them again.

        `like` is stored data used for estimates, with the same keys and roughly the same size.
        """
        is_large = estimate_size_bytes(like) > SMALL_TABLE_BYTES
        if is_large and like.select(self.key).distinct().count() < MAX_FOLDERS:
            base = self.version()
            self._commit(base, self._write_by_key(rows, base, gathered=True), notes)
        else:
            self.publish(rows, **notes)

    def lay_out(self) -> None:
        """Split the shared folder into per-key partitions. Writes trigger this once it is large."""
        base = self.version()
        dedicated, shared = _get_partition_layout(base)
        shared_df = self._read([], shared, f"NOT {self._has_key(dedicated)}")
        top_keys = (
            shared_df.groupBy(self.key).count().orderBy(desc("count")).take(MAX_FOLDERS)
        )
        is_top_key = expr(self._has_key([key for key, _ in top_keys]))
        folders = {_partition_name(key): folder for key, folder in dedicated.items()}
        folders |= self._write_by_key(shared_df.filter(is_top_key), base)
        if len(top_keys) == MAX_FOLDERS:
            folders[WHOLE_TABLE] = self._write(shared_df.filter(~is_top_key), base)
        self._commit(base, folders, {})

    def rewrite(
        self,
        keys: Keys,
        transform: Callable[[DataFrame], DataFrame],
        *,
        gathered: bool = False,
        **notes: Any,
    ) -> None:
        """Replace the rows for `keys` by applying `transform`, which must not produce other keys.

        Set `gathered` if the transformed rows are already partitioned by key, to avoid a shuffle.
        """
        base = self.version()
        updated_df = transform(self.read_keys(keys))
        if len(keys) > FEW_KEYS and self._is_small():
            unchanged_df = self.read().filter(f"NOT {self._has_key(keys)}")
            self.publish(unchanged_df.unionByName(updated_df), **notes)
            return
        tombstones = dict.fromkeys(map(_partition_name, keys), _EMPTY_PARTITION_MARKER)
        written_folders = self._write_by_key(updated_df, base, gathered) if keys else {}
        if not written_folders.keys() <= tombstones.keys():
            raise ValueError("the changed rows fall outside the keys being rewritten")
        self._commit(base, base.folders | tombstones | written_folders, notes)
        # Run after the commit so that the newly partitioned keys are not written twice.
        self._lay_out_if_large()

    def register(self) -> None:
        if not (self.name and self.exists()):
            return
        dedicated, shared = _get_partition_layout(self.version())
        files_table = f"{self.name}_files"
        key_type = self.schema[self.key].dataType.simpleString()
        partitions = {
            folder: (key, folder.removeprefix(f"{self._root.location}/"))
            for key, folder in dedicated.items()
            if folder != _EMPTY_PARTITION_MARKER
        }
        types = {_PART: key_type, "folder": "string"}
        attach_partitions(
            self.spark, files_table, self.schema, self.location, types, partitions
        )

        columns = ", ".join(
            f"{_PART} AS {c}" if c == self.key else c for c in self.schema.names
        )
        active_folders = (
            ", ".join(sql_literal(path) for _, path in partitions.values()) or "NULL"
        )
        queries = [
            f"SELECT {columns} FROM {files_table} WHERE folder IN ({active_folders})"
        ]
        queries += [
            f"SELECT {', '.join(self.schema.names)} FROM {folder_identifier(folder)}"
            f" WHERE NOT {self._has_key(dedicated)}"
            for folder in shared
        ]
        replace_view(self.spark, self.name, " UNION ALL ".join(queries))

    def _read(
        self, dedicated: Collection[str], shared: list[str], shared_filter: str
    ) -> DataFrame:
        shared_df = read_folders(self.spark, shared, self.schema).filter(shared_filter)
        if non_empty := [
            folder for folder in dedicated if folder != _EMPTY_PARTITION_MARKER
        ]:
            return read_folders(self.spark, non_empty, self.schema).union(shared_df)
        return shared_df

    def _write_by_key(
        self, rows: DataFrame, base: Version, gathered: bool = False
    ) -> dict[str, str]:
        folder = self._new_folder(base)
        rows = rows.to(self.schema).withColumn(_PART, col(self.key))
        if not gathered:
            # Unlike `repartition`, rebalancing can split a skewed key across several tasks.
            rows = rows.hint("rebalance", _PART)
        rows.write.parquet(folder.location, partitionBy=_PART)
        return {
            name: (folder / name).location
            for name in folder.names()
            if _is_partition_name(name)
        }

    def _lay_out_if_large(self) -> None:
        dedicated, shared = _get_partition_layout(self.version())
        shared_bytes = estimate_size_bytes(
            read_folders(self.spark, shared, self.schema)
        )
        if shared_bytes > SMALL_TABLE_BYTES and len(dedicated) < MAX_FOLDERS:
            self.lay_out()

    def _is_small(self) -> bool:
        """Return whether the table is within `SMALL_TABLE_BYTES` and `FEW_KEYS` partitions."""
        dedicated, _ = _get_partition_layout(self.version())
        return (
            len(dedicated) <= FEW_KEYS
            and estimate_size_bytes(self.read()) <= SMALL_TABLE_BYTES
        )

    def _has_key(self, keys: Keys) -> str:
        """Build a SQL predicate on `keys` that is never null and lets Parquet skip row groups."""
        in_list = ", ".join(str(key) for key in keys if key is not None)
        predicate = (
            f"{self.key} IS NOT NULL AND {self.key} IN ({in_list})"
            if in_list
            else "false"
        )
        return (
            f"({predicate} OR {self.key} IS NULL)" if None in keys else f"({predicate})"
        )


def _partition_name(key: int | None) -> str:
    return f"{_PART}={_NULL if key is None else key}"


def _is_partition_name(name: str) -> bool:
    return name.startswith(f"{_PART}=")


def _get_partition_layout(version: Version) -> tuple[dict[int | None, str], list[str]]:
    """Return the dedicated partition folders by key, and the list of shared folders."""
    dedicated, shared = {}, []
    for name, folder in version.folders.items():
        if _is_partition_name(name):
            value = name.partition("=")[2]
            dedicated[None if value == _NULL else int(value)] = folder
        else:
            shared.append(folder)
    return dedicated, shared
