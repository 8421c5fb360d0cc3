"""Silver layer maintained by incremental merges instead of full rebuilds from bronze."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starlot.functions.sales import silver_columns
from starlot.operators.dedupe import current_sales, current_stored_sales
from starlot.operators.joins import (
    build_key_range_predicate,
    prefilter_by_keys,
    split_by_bloom_filter,
    sparse_lookup_join,
    union_all,
)
from starlot.schemas import BRONZE_SALES_SCHEMA, INT, SILVER_SALES_SCHEMA, struct_of
from starlot.sizes import estimate_size_bytes
from starlot.sources.folders import read_folders
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import WHOLE_TABLE, VersionedTable
from starlot.star import VERSION_ORDER

# Number of change sets that can accumulate on top of the base snapshot before compaction.
MAX_CHANGE_SETS = 24

# The table versions that inserted the sale and wrote this row; `sign` is -1 for a retracted row.
LINEAGE_SCHEMA = struct_of(inserted_in=INT, changed_in=INT, sign=INT)
_ROW_VERSION_KEYS = ["sale_ref", "changed_in"]


class MergedSilver:
    """The latest version of each sale, with all silver columns or only the given `columns`.

    Batches may arrive out of order or be replayed. The first creates the base snapshot. Each later
    one appends a change set: the upserted rows and retractions of the rows they replace. A merge
    writes only this change set, which also feeds downstream tables; see `changes_since`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Iterable[str] = tuple(SILVER_SALES_SCHEMA.names),
        max_change_sets: int = MAX_CHANGE_SETS,
    ):
        selected_columns = {"sale_ref", *VERSION_ORDER, *columns}
        data_schema = StructType(
            [field for field in SILVER_SALES_SCHEMA if field.name in selected_columns]
        )
        self.table = VersionedTable(
            spark, location, struct_of(data_schema, LINEAGE_SCHEMA)
        )
        self.source_columns = [
            name for name in BRONZE_SALES_SCHEMA.names if name in selected_columns
        ]
        self._derived = {
            name: expr
            for name, expr in silver_columns().items()
            if name in selected_columns
        }
        self._max_change_sets = max_change_sets

    def read(self) -> DataFrame:
        """Return the current sales with a `merge_action` column.

        Its value is 'inserted', 'updated' or 'kept' (unchanged), relative to the initial load.
        """
        action = (
            when(col("inserted_in") > 1, "inserted")
            .when(col("changed_in") > 1, "updated")
            .otherwise("kept")
        )
        return (
            self._current()
            .withColumn("merge_action", action)
            .drop(*LINEAGE_SCHEMA.names)
        )

    def version(self) -> int:
        """Return the current table version number. A no-op merge does not increment it."""
        return self.table.version().number

    @staging_scope()
    def merge(self, delivery: DataFrame) -> None:
        """Upsert a batch of new and corrected sales. Older versions never overwrite newer ones.

        Conflicts are resolved using only key and version columns, and a new sale with a single row
        is written without a shuffle. Base and compacted files are sorted by `sale_ref`, so scans
        can skip data outside the batch's key range. `delivery` is read multiple times: write it to
        storage or `stage` it if it could change between reads. Streaming micro-batches are stable.
        """
        delivery = delivery.select(*self.source_columns)
        if not self.table.exists():
            initial_sales = current_stored_sales(delivery).withColumn(
                "inserted_in", lit(1)
            )
            self.table.publish(
                self._stamped(initial_sales).sortWithinPartitions("sale_ref")
            )
            return
        existing = self.table.read().filter(
            (col("sign") > 0) & build_key_range_predicate(delivery, "sale_ref")
        )
        outcomes = stage(_compute_merge_outcomes(delivery, existing))
        accepted = outcomes.filter("wins")
        if accepted.isEmpty():
            return
        superseded = sparse_lookup_join(
            existing,
            accepted.select(*_ROW_VERSION_KEYS).dropna(),
            _ROW_VERSION_KEYS,
            "left_semi",
        )
        upserts = self._stamped(_select_upserts(delivery, outcomes))
        changes = upserts.unionByName(superseded.withColumn("sign", lit(-1)))
        self.table.append(changes, _change_set_name(self.version() + 1))
        if len(self.table.version().folders) > self._max_change_sets:
            self._fold_change_sets()

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows added (`sign` 1) and retracted (`sign` -1) after `version`.

        Changes are read from the original change set folders, so retain those until applied.
        """
        if not version:
            return self._current()
        later_versions = range(version + 1, self.version() + 1)
        folders = (
            self.table.version(number).folders.get(_change_set_name(number))
            for number in later_versions
        )
        return self._read_folders(filter(None, folders))

    def _current(self) -> DataFrame:
        """Return the rows that no change set has superseded."""
        changes = self._read_folders(self._change_folders().values())
        retracted_keys = changes.filter(col("sign") < 0).select(*_ROW_VERSION_KEYS)
        upserts = self.table.read().filter(col("sign") > 0)
        return sparse_lookup_join(
            upserts, retracted_keys, _ROW_VERSION_KEYS, "left_anti"
        ).select(*upserts.columns)

    def _change_folders(self) -> dict[str, str]:
        folders = self.table.version().folders
        return {
            entry: folder for entry, folder in folders.items() if entry != WHOLE_TABLE
        }

    def _stamped(self, upserts: DataFrame) -> DataFrame:
        next_version = lit(self.version() + 1)
        lineage = {
            "inserted_in": coalesce("inserted_in", next_version),
            "changed_in": next_version,
        }
        return upserts.withColumns({**lineage, "sign": lit(1), **self._derived})

    def _fold_change_sets(self) -> None:
        """Compact change sets into one folder, or into a new base once they reach half its size."""
        change_folders = self._change_folders()
        base = self._read_folders([self.table.version().folders[WHOLE_TABLE]])
        changes = self._read_folders(change_folders.values())
        if 2 * estimate_size_bytes(changes) >= estimate_size_bytes(base):
            self.table.publish(_sort_by_sale_ref(self._current()))
        else:
            self.table.append(
                _sort_by_sale_ref(changes), "folded", replacing=change_folders
            )

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        return read_folders(self.table.spark, list(folders), self.table.schema)


def _compute_merge_outcomes(delivery: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each incoming sale's row count (`offers`), existing lineage and upsert flag (`wins`)."""
    version = struct(*VERSION_ORDER).alias("version")
    incoming_versions = delivery.select("sale_ref", version)
    existing_versions = existing.select(
        "sale_ref", struct("changed_in", "inserted_in", version).alias("held")
    )
    candidate_matches = prefilter_by_keys(
        existing_versions, incoming_versions.select("sale_ref"), ["sale_ref"]
    )
    max_exprs = [F.max(name).alias(name) for name in ("version", "held")]
    should_upsert = isnull("held") | (col("version") > col("held.version"))
    return (
        union_all([incoming_versions, candidate_matches])
        .groupBy("sale_ref")
        .agg(count("version").alias("offers"), *max_exprs)
        .filter(col("offers") > 0)
        .select(
            "sale_ref",
            "offers",
            "held.changed_in",
            "held.inserted_in",
            should_upsert.alias("wins"),
        )
    )


def _select_upserts(delivery: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return incoming sales that are new or supersede an existing row, with that row's lineage."""
    conflicts = outcomes.filter((col("offers") > 1) | isnotnull("changed_in"))
    possible_conflicts, non_conflicting = split_by_bloom_filter(
        delivery, conflicts, ["sale_ref"]
    )
    deduplicated = current_sales(possible_conflicts).join(conflicts, "sale_ref", "left")
    accepted = deduplicated.filter(isnull("wins") | col("wins")).drop("offers", "wins")
    return union_all([non_conflicting, accepted])


def _sort_by_sale_ref(df: DataFrame) -> DataFrame:
    return df.repartitionByRange("sale_ref").sortWithinPartitions("sale_ref")


def _change_set_name(version: int) -> str:
    return f"changes-{version}"
