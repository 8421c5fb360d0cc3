"""Gold layer: the star schema tables and the merges that keep them up to date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlot.operators.dimensions import (
    compute_dimension_changes,
    get_max_key,
    extract_members,
)
from starlot.operators.facts import (
    apply_grain_changes,
    compare_grains,
    filter_changed_grains,
    aggregate_by_grain,
)
from starlot.operators.joins import prefilter_by_keys, upsert
from starlot.parallel import run_in_parallel
from starlot.schemas import FACT_SALES_SCHEMA
from starlot.sources.catalog import create_namespace, replace_view
from starlot.sources.partitioned import Keys, PartitionedTable
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import VersionedTable
from starlot.star import DATE, DIMENSIONS, FACT_TABLE, GRAIN, ROW_ORDER, Dimension, Star


class FactTable(PartitionedTable):
    """Sales fact table, partitioned by day. The `priced_name` view adds `revenue_per_unit_sold`."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        super().__init__(spark, location, FACT_SALES_SCHEMA, DATE.key, name)
        self.priced_name = name and f"{name}_priced"

    def register(self) -> None:
        super().register()
        if (
            self.name
            and self.exists()
            and not self.spark.catalog.tableExists(self.priced_name)
        ):
            unit_price_expr = "try_divide(revenue, units_sold) AS revenue_per_unit_sold"
            replace_view(
                self.spark,
                self.priced_name,
                f"SELECT *, {unit_price_expr} FROM {self.name}",
            )


def merge_dimension(
    table: VersionedTable,
    dimension: Dimension,
    sales: DataFrame,
    order: Sequence[str] = ROW_ORDER,
) -> None:
    """Upsert members from `sales` into a dimension; see `extract_members` and `merge_members`."""
    merge_members(table, dimension, extract_members(sales, dimension, order))


@staging_scope()
def merge_members(
    table: VersionedTable,
    dimension: Dimension,
    members: DataFrame,
    keys_above: int | None = None,
) -> None:
    """Upsert members into a dimension table (SCD Type 1), creating the table if needed.

    New surrogate keys start after the maximum existing key or `keys_above`, whichever is greater.
    A no-op merge does not write a new version.
    """
    existing = table.read()
    max_key = get_max_key(existing, dimension.key)
    if keys_above is not None:
        max_key = max(max_key, keys_above)
    changes = compute_dimension_changes(existing, members, dimension, max_key)
    if not table.exists() or not changes.isEmpty():
        table.publish(upsert(existing, changes, [dimension.key]))


@staging_scope()
def merge_fact(
    table: FactTable,
    sales: DataFrame,
    vacated: DataFrame | None = None,
    days: Keys | None = None,
) -> None:
    """Upsert the totals for each grain in the keyed sales, leaving other grains unchanged.

    Totals are overwritten, not incremented, so `sales` must contain every sale for each affected
    grain. `vacated` lists grains to delete if they no longer have sales. If the date keys of both
    are known, pass them as `days` to limit the comparison to those partitions. Only partitions with
    a changed total are rewritten, even if `sales` covers the full history.
    """
    if not table.exists():
        table.publish(aggregate_by_grain(sales))
        return
    if vacated is None and days is None:
        comparison = compare_with_fact(table, sales)
    else:
        existing = table.read() if days is None else table.read_keys(days)
        comparison = compare_grains(existing, sales, vacated)
    apply_to_fact(table, stage(filter_changed_grains(comparison)))


def compare_with_fact(table: FactTable, sales: DataFrame) -> DataFrame:
    """Run `compare_grains` against only the fact rows that the keyed sales could affect."""
    return compare_grains(
        prefilter_by_keys(table.read_near(sales), sales, GRAIN), sales
    )


def apply_to_fact(table: FactTable, changes: DataFrame) -> None:
    """Rewrite the date partitions affected by `changes`, the output of `filter_changed_grains`.

    `changes` is read multiple times, so materialize it first.
    """
    date_keys = table.keys_of(changes)
    if date_keys or not table.exists():
        table.rewrite(
            date_keys, lambda existing: apply_grain_changes(existing, changes)
        )


@staging_scope()
def add_to_fact(table: FactTable, sales: DataFrame, delivery_id: str) -> None:
    """Add a batch of new keyed sales to the fact totals, unless it was already applied.

    `delivery_id` is committed atomically with the new totals, so a replay or crash cannot cause
    double counting. The first batch also aggregates an externally created fact table to one row
    per grain. Later batches re-aggregate only the date partitions they affect.
    """
    applied_ids = table.version().notes.get("deliveries", [])
    if delivery_id in applied_ids:
        return
    batch = sales.select(*FACT_SALES_SCHEMA.names)
    if not applied_ids:
        table.publish(
            aggregate_by_grain(table.read().unionByName(batch)),
            deliveries=[delivery_id],
        )
        return
    batch = stage(batch)
    table.rewrite(
        table.keys_of(batch),
        lambda existing: aggregate_by_grain(existing.unionByName(batch)),
        deliveries=[*applied_ids, delivery_id],
    )


class GoldStar:
    """The four dimension tables and the fact table, stored separately under one namespace.

    `dimension_specs` defines the four `DIMENSIONS` as stored, including any extra attributes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = "gold",
        dimension_specs: Sequence[Dimension] = DIMENSIONS,
    ):
        self.spark = spark
        self.location = location
        self.namespace = namespace
        self.shapes = dimension_specs
        self.dimensions = {
            dim: self.table(dim.table, spec.schema)
            for dim, spec in zip(DIMENSIONS, dimension_specs)
        }
        self.fact = FactTable(
            spark, f"{location}/{FACT_TABLE}", f"{namespace}.{FACT_TABLE}"
        )

    @property
    def tables(self) -> dict[str, VersionedTable]:
        """All five tables, keyed by unqualified name."""
        dimensions = {dim.table: table for dim, table in self.dimensions.items()}
        return {**dimensions, FACT_TABLE: self.fact}

    def table(self, name: str, schema: StructType) -> VersionedTable:
        """Return a versioned table under this layer's location and namespace."""
        location = f"{self.location}/{name}"
        return VersionedTable(self.spark, location, schema, f"{self.namespace}.{name}")

    def register(self) -> None:
        """Create the namespace if needed and register the tables that exist in storage."""
        create_namespace(self.spark, self.namespace, self.location)
        for table in self.tables.values():
            table.register()

    def adopt(self, table_paths: Mapping[str, str]) -> None:
        """Initialize missing tables from Parquet paths keyed by table name, without copying."""
        self.register()
        missing = [name for name in table_paths if not self.tables[name].exists()]
        run_in_parallel(
            self.spark, lambda name: self.tables[name].adopt(table_paths[name]), missing
        )

    def read_dimensions(self) -> dict[Dimension, DataFrame]:
        """Read the dimension tables from the catalog."""
        return {
            dim: self.spark.table(table.name) for dim, table in self.dimensions.items()
        }

    def read(self) -> Star:
        """Read all five tables from the catalog."""
        return Star(self.read_dimensions(), self.spark.table(self.fact.name))

    def merge_dimensions(
        self,
        sales: DataFrame,
        order: Sequence[str] = ROW_ORDER,
        above_fact_keys: bool = False,
    ) -> None:
        """Upsert members from `sales` into all four dimensions; see `merge_all_members`."""
        members = [extract_members(sales, dim, order) for dim in self.shapes]
        self.merge_all_members(members, above_fact_keys)

    def merge_all_members(
        self, members: Sequence[DataFrame], above_fact_keys: bool
    ) -> None:
        """Upsert members into each dimension in `self.shapes` in parallel; see `merge_members`.

        With `above_fact_keys`, new surrogate keys also exceed those in the fact table, so a new
        member cannot reuse a key that orphaned fact rows still reference.
        """
        max_fact_keys = (
            self._first_fact_keys() if above_fact_keys and self.fact.exists() else {}
        )
        keys_above = [max_fact_keys.get(dim.key) for dim in self.shapes]
        merge_args = zip(self.dimensions.values(), self.shapes, members, keys_above)
        run_in_parallel(self.spark, lambda args: merge_members(*args), merge_args)

    def _first_fact_keys(self) -> dict[str, int | None]:
        """Return the maximum of each foreign key in the fact table, cached in its metadata.

        Computing these once is enough because later rows get their keys from the dimensions.
        """
        if "greatest_keys" not in self.fact.version().notes:
            max_exprs = [F.max(key).alias(key) for key in GRAIN]
            self.fact.note(
                greatest_keys=self.fact.read().agg(*max_exprs).first().asDict()
            )
        return self.fact.version().notes["greatest_keys"]
