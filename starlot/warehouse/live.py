"""Tables maintained incrementally from silver's change feed, and a warehouse built on them."""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from starlot.operators.dimensions import with_row_order
from starlot.operators.joins import build_hot_key_predicate
from starlot.operators.star_join import resolve_surrogate_keys
from starlot.parallel import run_in_parallel
from starlot.schemas import BIGINT, FACT_KEYS_SCHEMA, INT, TEXT, struct_of
from starlot.sources.partitioned import PartitionedTable
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import VersionedTable
from starlot.star import (
    DATE,
    DIMENSIONS,
    MEASURES,
    NATURAL_IDS,
    SELLERS,
    Dimension,
    Star,
)
from starlot.warehouse.bronze import Bronze, LookbackBronze
from starlot.warehouse.gold import merge_dimension
from starlot.warehouse.merged_silver import MergedSilver

# Track a non-null count per sum so the sum becomes null when its last value is retracted.
RUNNING_TOTALS_SCHEMA = struct_of(
    sale_count=BIGINT,
    revenue=BIGINT,
    units_sold=BIGINT,
    revenue_values=BIGINT,
    units_sold_values=BIGINT,
)
# Number of fact rows one task can aggregate and write without spilling.
ROWS_PER_TASK = 1_000_000


class RunningTotals:
    """Sale count, revenue and units per group, maintained from silver's change feed.

    A corrected sale is retracted from its old group and added to its new one, and groups with no
    remaining sales are deleted. The last applied silver version is committed with the totals, so
    each change is applied exactly once even if `catch_up` is repeated or interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        groups: StructType,
        partition_column: str,
    ):
        self.groups = groups.names
        self.table = PartitionedTable(
            spark, location, struct_of(groups, RUNNING_TOTALS_SCHEMA), partition_column
        )

    def read(self) -> DataFrame:
        """Return the `sale_count`, revenue and units for each group."""
        sums = [when(col(f"{m}_values") > 0, col(m)).alias(m) for m in MEASURES]
        return self.table.read().select(*self.groups, "sale_count", *sums)

    @staging_scope()
    def catch_up(
        self,
        silver: MergedSilver,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply pending silver changes, using `transform` to add their grouping columns."""
        applied_version = self.table.version().notes.get("silver_version", 0)
        latest_version = silver.version()
        if applied_version == latest_version:
            return
        deltas = self._signed(transform(silver.changes_since(applied_version)))
        write = self._add if applied_version else self._start
        write(deltas, silver_version=latest_version)

    def _start(self, deltas: DataFrame, **metadata: int) -> None:
        self.table.publish(self._added_up(deltas), **metadata)

    def _add(self, deltas: DataFrame, **metadata: int) -> None:
        deltas = stage(deltas)
        self.table.rewrite(
            self.table.keys_of(deltas),
            lambda existing: self._added_up(existing.unionByName(deltas)).filter(
                "sale_count > 0"
            ),
            **metadata,
        )

    def _signed(self, changes: DataFrame) -> DataFrame:
        sign = col("sign").cast(BIGINT)
        return changes.select(
            *self.groups,
            sign.alias("sale_count"),
            *((sign * col(name)).alias(name) for name in MEASURES),
            *(when(isnotnull(name), sign).alias(f"{name}_values") for name in MEASURES),
        )

    def _added_up(self, partial_totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in RUNNING_TOTALS_SCHEMA.names]
        return partial_totals.groupBy(*self.groups).agg(*sums)


class _RunningFact(RunningTotals):
    """Running totals per grain, partitioned by day.

    There are nearly as many grains as sales, so pre-aggregating would barely reduce the shuffle
    that co-locates each day's rows. Instead, a single range repartition by day serves both the
    aggregation and the write.
    """

    def _start(self, deltas: DataFrame, **metadata: int) -> None:
        deltas = stage(deltas)
        totals = self._added_up_by_day(self._thinned(deltas))
        self.table.publish_gathered(totals, like=deltas, **metadata)

    def _add(self, deltas: DataFrame, **metadata: int) -> None:
        deltas = stage(deltas)
        self.table.rewrite(
            self.table.keys_of(deltas),
            lambda existing: self._added_up_by_day(
                existing.unionByName(self._thinned(deltas))
            ),
            gathered=True,
            **metadata,
        )

    def _thinned(self, deltas: DataFrame) -> DataFrame:
        """Pre-aggregate each hot grain in the staged deltas to one row to avoid task skew."""
        is_hot = build_hot_key_predicate(deltas, self.groups)
        return deltas.filter(~is_hot).unionByName(self._added_up(deltas.filter(is_hot)))

    def _added_up_by_day(self, partial_totals: DataFrame) -> DataFrame:
        # Include the other grouping keys so a large day is split across several tasks.
        range_columns = list(dict.fromkeys([self.table.key, *self.groups]))
        num_partitions = math.ceil(partial_totals.count() / ROWS_PER_TASK)
        if num_partitions > int(
            partial_totals.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            repartitioned = partial_totals.repartitionByRange(
                num_partitions, *range_columns
            )
        else:
            repartitioned = partial_totals.repartitionByRange(*range_columns)
        return self._added_up(repartitioned).filter("sale_count > 0")


def create_running_fact(spark: SparkSession, location: str) -> RunningTotals:
    """Return an incremental fact table with one row per grain that has sales."""
    return _RunningFact(spark, location, FACT_KEYS_SCHEMA, DATE.key)


def monthly_dealer_summary(spark: SparkSession, location: str) -> RunningTotals:
    """Return an incremental summary by dealer and month, partitioned by year."""
    group_schema = struct_of(dealer_id=TEXT, sale_year=INT, sale_month=INT)
    return RunningTotals(spark, location, group_schema, "sale_year")


class LiveWarehouse:
    """Silver, dimension and fact tables, updated from batches that may arrive out of order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.silver = MergedSilver(spark, f"{root}/silver/current_sales")
        self.dimensions = {
            dim: VersionedTable(
                spark, f"{root}/live/{dim.table}", _to_stored_dimension(dim).schema
            )
            for dim in DIMENSIONS
        }
        self.fact = create_running_fact(spark, f"{root}/live/fact_sales")

    @property
    def tables(self) -> list[VersionedTable]:
        """The silver, dimension and fact tables."""
        return [self.silver.table, *self.dimensions.values(), self.fact.table]

    def load(self, source: DataFrame, lookback: timedelta | None = None) -> None:
        """Ingest and merge source rows past the watermarks, or up to `lookback` before them.

        Watermarks advance last, so an interrupted load can be completed by rerunning it.
        """
        location = f"{self.root}/live/bronze"
        if lookback:
            bronze = LookbackBronze(self.spark, location, lookback)
        else:
            bronze = Bronze(self.spark, location)
        self.merge(bronze.extract(source))
        bronze.advance_marks()

    def merge(self, delivery: DataFrame) -> None:
        """Idempotently merge a batch into silver, then the dimensions, then the fact table.

        `delivery` must not change while it is being read; see `MergedSilver.merge`.
        """
        self.silver.merge(delivery)
        self.fact.catch_up(self.silver, self._give_keys)

    def read(self) -> Star:
        """Read the current dimension and fact tables."""
        return Star(self._read_dimensions(), self.fact.read().drop("sale_count"))

    def _read_dimensions(self) -> dict[Dimension, DataFrame]:
        return {
            dim: table.read().select(*dim.schema.names)
            for dim, table in self.dimensions.items()
        }

    def _give_keys(self, changes: DataFrame) -> DataFrame:
        upserts = changes.filter(col("sign") > 0)
        run_in_parallel(
            self.spark,
            lambda dim: merge_dimension(
                self.dimensions[dim], _to_stored_dimension(dim), upserts
            ),
            DIMENSIONS,
        )
        return resolve_surrogate_keys(
            changes.select(*NATURAL_IDS, *MEASURES, "sign"), self._read_dimensions()
        )


def _to_stored_dimension(dimension: Dimension) -> Dimension:
    return with_row_order(dimension) if dimension in SELLERS else dimension
