"""Entry point for batch loads from a source: bronze, silver, dimensions, fact, then watermarks."""

import logging
from collections.abc import Mapping
from enum import Enum
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starlot.errors import LoadModeError, ReconciliationError
from starlot.functions.sales import measure_sums, silver_columns
from starlot.operators.dedupe import current_stored_sales
from starlot.operators.dimensions import extract_members_single_pass
from starlot.operators.facts import filter_changed_grains
from starlot.operators.joins import lookup_join, union_all
from starlot.operators.star_join import resolve_surrogate_keys
from starlot.parallel import run_in_parallel
from starlot.schemas import SILVER_SALES_SCHEMA
from starlot.sources.catalog import create_namespace
from starlot.sources.folders import (
    ACCEPTED,
    QUARANTINE,
    create_empty_df,
    overwrite_folder,
    read_validated_folder,
    ensure_verdict_folder,
)
from starlot.sources.plain_sales import as_sale_fields
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import VersionedTable
from starlot.star import (
    DATE,
    DATE_ORDER,
    DIMENSIONS,
    GRAIN,
    MEASURES,
    NATURAL_IDS,
    ROW_ORDER,
    Star,
)
from starlot.warehouse.bronze import Bronze, land_lines
from starlot.warehouse.day_bronze import DayBronze, RowCounts
from starlot.warehouse.gold import (
    GoldStar,
    apply_to_fact,
    compare_with_fact,
    merge_fact,
)
from starlot.warehouse.silver import (
    ENRICHED_DIMENSIONS,
    ENRICHED_SALES_SCHEMA,
    QUARANTINED_SALES_SCHEMA,
    SalesCleanser,
)

log = logging.getLogger(__name__)

SILVER_TABLE = "car_sales"


class LoadStep(Enum):
    """The steps of a load, in execution order."""

    BRONZE = "bronze"
    SILVER = "silver"
    DIMENSIONS = "dimensions"
    FACT = "fact"
    MARKS = "marks"


class Warehouse:
    """A medallion warehouse under one root, with namespaces `<prefix>silver` and `<prefix>gold`.

    Instances hold no load state: everything needed to resume a run is persisted in storage.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.silver_namespace = f"{prefix}silver"
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.day_bronze = DayBronze(
            spark, f"{root}/bronze/days", f"{root}/quarantine/days"
        )
        self.quarantine = self._silver_table(
            "quarantined_sales", QUARANTINED_SALES_SCHEMA
        )
        self._shape_tables(cleansed=self.quarantine.exists())

    @property
    def tables(self) -> list[VersionedTable]:
        """The silver, quarantine, dimension and fact tables."""
        return [self.silver, self.quarantine, *self.gold.tables.values()]

    def read(self) -> Star:
        """Read the star schema from storage, whether or not it is in this session's catalog."""
        dimensions = {dim: table.read() for dim, table in self.gold.dimensions.items()}
        return Star(dimensions, self.gold.fact.read())

    def register(self) -> None:
        """Create any missing namespaces and register the stored tables in the catalog."""
        create_namespace(self.spark, self.silver_namespace, f"{self.root}/silver")
        self.silver.register()
        self.quarantine.register()
        self.gold.register()

    def set_up(self, copy_from: Mapping[str, str] | None = None) -> None:
        """Create any missing namespaces and typed tables, leaving existing ones unchanged.

        A new table is empty unless `copy_from` maps its name to a Parquet folder to seed it from.
        """
        self.register()
        tables = {SILVER_TABLE: self.silver, **self.gold.tables}

        def create_table(name: str) -> None:
            table = tables[name]
            if copy_from and name in copy_from:
                table.publish(
                    read_validated_folder(self.spark, copy_from[name], table.schema)
                )
            else:
                table.publish(create_empty_df(self.spark, table.schema))

        missing = [
            name
            for name in tables
            if not self.spark.catalog.tableExists(tables[name].name)
        ]
        run_in_parallel(self.spark, create_table, missing)

    def load(
        self,
        source: DataFrame,
        *,
        incremental: bool,
        cleansing: SalesCleanser | None = None,
        is_delivery: bool = False,
        stop_after: LoadStep = LoadStep.MARKS,
    ) -> None:
        """Load new source rows through all layers.

        The first load must be a full load and all later ones incremental. Every step is idempotent
        and the watermarks advance last, so a load interrupted by `stop_after` or by a failure is
        completed by calling it again. If there are no new rows, nothing is rebuilt.
        With `is_delivery`, all source rows are treated as new, even those behind the watermarks.

        With `cleansing`, variants of an ID are normalized to one dimension member, sellers are
        enriched with master data and keep their last known name, and incomplete sales go to
        `quarantine` instead of gold. A warehouse must use cleansing for all its loads or for none.
        """
        self._check_mode(incremental, cleansed=cleansing is not None)
        self.register()
        steps = {
            LoadStep.BRONZE: lambda: self.bronze.extract(source, is_delivery),
            LoadStep.SILVER: lambda: self._rebuild_silver(cleansing),
            LoadStep.DIMENSIONS: self._merge_dimensions,
            LoadStep.FACT: self._merge_fact,
            LoadStep.MARKS: self.bronze.advance_marks,
        }
        for step, run_step in steps.items():
            start_time = monotonic()
            run_step()
            log.info(
                "%s: %s done in %.1f s", self.root, step.value, monotonic() - start_time
            )
            if step is stop_after:
                break

    def load_days(self, source: DataFrame) -> RowCounts:
        """Load new days into gold from a source with only the twelve `SALE_FIELDS_SCHEMA` columns.

        A day is new if its date code is above the high watermark, so call this only when the
        source's last day is complete. Each run has its own bronze and silver folders and does not
        reprocess earlier ones. The watermark advances last, so an interrupted run can be retried.
        Returns counts that sum to the source row count; see `DayBronze`.
        """
        self._require_shape(cleansed=False)
        self.register()
        run = self.day_bronze.run_number()
        bronze_df = self.day_bronze.extract(as_sale_fields(source))
        silver_path = f"{self.root}/silver/days/extraction={run}"
        sales_df = overwrite_folder(
            bronze_df.withColumns(silver_columns()), silver_path
        )
        self.gold.merge_dimensions(sales_df, DATE_ORDER, above_fact_keys=True)
        merge_fact(self.gold.fact, self._keyed(sales_df))
        self.day_bronze.advance_marks()
        counts = self.day_bronze.counts(run)
        late_count = max(
            counts.skipped + counts.landed - self.day_bronze.read().count(), 0
        )
        if counts.quarantined or late_count:
            log.warning(
                "%s: %s; at least %d skipped rows came late",
                self.root,
                counts,
                late_count,
            )
        return counts

    def load_lines(self, lines_df: DataFrame, delivery: str) -> DataFrame:
        """Load one delivery of CSV lines into gold, replacing fact rows with matching grain keys.

        The delivery has its own folder in each layer, so it can be rerun safely. Returns its audit
        table, which shows the previously stored values for each grain key; see `compare_grains`.
        """
        self._require_shape(cleansed=False)
        self.register()
        bronze_path, silver_path, audit_path = (
            f"{self.root}/{layer}/files/{delivery}"
            for layer in ("bronze", "silver", "audit")
        )
        bronze_df = land_lines(lines_df, bronze_path).accepted
        sales_df = overwrite_folder(
            bronze_df.withColumns(silver_columns()), silver_path
        )
        self.gold.merge_dimensions(sales_df, (*DATE_ORDER, "file_name"))
        audit_df = overwrite_folder(
            compare_with_fact(self.gold.fact, self._keyed(sales_df)), audit_path
        )
        apply_to_fact(self.gold.fact, filter_changed_grains(audit_df))
        return audit_df

    def _silver_table(self, name: str, schema: StructType) -> VersionedTable:
        location = f"{self.root}/silver/{name}"
        return VersionedTable(
            self.spark, location, schema, f"{self.silver_namespace}.{name}"
        )

    def _shape_tables(self, cleansed: bool) -> None:
        self.cleansed = cleansed
        self.silver = self._silver_table(
            SILVER_TABLE, ENRICHED_SALES_SCHEMA if cleansed else SILVER_SALES_SCHEMA
        )
        dimensions = ENRICHED_DIMENSIONS if cleansed else DIMENSIONS
        self.gold = GoldStar(
            self.spark, f"{self.root}/gold", f"{self.prefix}gold", dimensions
        )

    def _require_shape(self, cleansed: bool) -> None:
        """Validate and apply the cleansing mode, which cannot change once any table exists."""
        if cleansed != self.quarantine.exists() and any(
            table.exists() for table in self.tables
        ):
            required_mode = "without" if cleansed else "with"
            raise LoadModeError(
                f"{self.root} was begun {required_mode} cleansing and must stay so"
            )
        if cleansed != self.cleansed:
            self._shape_tables(cleansed)

    def _check_mode(self, incremental: bool, cleansed: bool) -> None:
        self._require_shape(cleansed)
        if not incremental and self.bronze.marks.exists():
            raise LoadModeError(
                f"{self.root} has been loaded before; run an incremental load"
            )
        required_tables = [self.bronze.marks, *self.gold.tables.values()]
        if incremental and (
            missing := [
                table.location for table in required_tables if not table.exists()
            ]
        ):
            raise LoadModeError(
                f"an incremental load needs {', '.join(missing)}; run a full load"
            )

    def _rebuild_silver(self, cleansing: SalesCleanser | None) -> None:
        last_processed_run = self.silver.version().notes.get("bronze_run")
        if (
            last_processed_run is not None
            and self.bronze.read(after=last_processed_run).isEmpty()
        ):
            return
        bronze_df = self.bronze.read()
        run = self.bronze.run_number()
        if cleansing is None:
            sales_df = current_stored_sales(bronze_df)
            self.silver.publish(sales_df.withColumns(silver_columns()), bronze_run=run)
            return
        validated_df = cleansing.judged(bronze_df)
        folder = self.silver.next_folder()
        accepted_path, quarantine_path = (
            ensure_verdict_folder(self.spark, folder, status)
            for status in (ACCEPTED, QUARANTINE)
        )
        # Write twice, because a single partitioned write would make each task sort all its rows.
        is_complete = col("missing_columns") == ""
        overwrite_folder(
            validated_df.filter(~is_complete).select(*QUARANTINED_SALES_SCHEMA.names),
            quarantine_path,
        )
        overwrite_folder(
            validated_df.filter(is_complete).select(*ENRICHED_SALES_SCHEMA.names),
            accepted_path,
        )
        self.quarantine.adopt(quarantine_path)
        self.silver.adopt(accepted_path, bronze_run=run)

    def _agreed_version(self) -> int | None:
        """Return the silver version that the fact table was last reconciled against, if any."""
        return self.gold.fact.version().notes.get("silver_version")

    def _merge_dimensions(self) -> None:
        if self._agreed_version() != self.silver.version().number:
            members = extract_members_single_pass(
                self.silver.read(), self.gold.shapes, self.cleansed
            )
            self.gold.merge_all_members(members, above_fact_keys=True)

    @staging_scope()
    def _merge_fact(self) -> None:
        """Merge the days changed since the last reconciliation, or all days if there was none."""
        reconciled_version = self._agreed_version()
        latest_version = self.silver.version().number
        fact = self.gold.fact
        if reconciled_version == latest_version:
            return
        sales_df = self.silver.read().select(*NATURAL_IDS, *MEASURES)
        previous_keys_df = None
        date_keys = None
        if reconciled_version is not None:
            dimensions = self.gold.read_dimensions()
            incoming_df = self.bronze.read(
                after=self.silver.version(reconciled_version).notes["bronze_run"]
            )
            incoming_df = (
                SalesCleanser.tidied(incoming_df) if self.cleansed else incoming_df
            )
            previous_ids_df = stage(
                _get_previous_ids(incoming_df, self.silver.read(reconciled_version))
            )
            date_ids_df = (
                incoming_df.select("date_id")
                .union(previous_ids_df.select("date_id"))
                .distinct()
            )
            dates_df = stage(date_ids_df.join(dimensions[DATE], "date_id", "left"))
            # Stage the changed days once for reuse in skew detection, the merge and reconciliation.
            date_ids_df = dates_df.select("date_id")
            sales_df = stage(
                lookup_join(
                    sales_df, date_ids_df, "date_id", "left_semi", null_safe=True
                )
            )
            previous_keys_df = resolve_surrogate_keys(previous_ids_df, dimensions)
            date_keys = fact.keys_of(dates_df)
        keyed_df = self._keyed(sales_df)
        if reconciled_version is None and fact.exists():
            # With a pre-existing fact table, the keys are reused to find days, merge and reconcile.
            keyed_df = stage(keyed_df)
        merge_fact(fact, keyed_df, previous_keys_df, date_keys)
        _check_totals(
            sales_df,
            keyed_df,
            fact.read() if date_keys is None else fact.read_keys(date_keys),
        )
        if self.cleansed:
            self._check_nothing_is_lost()
        fact.note(silver_version=latest_version)

    def _check_nothing_is_lost(self) -> None:
        output_df = union_all(
            [self.gold.fact.read(), self.quarantine.read().select("raw.*")]
        )
        current_sales_df = current_stored_sales(
            self.bronze.read().select(*ROW_ORDER, *MEASURES)
        )
        expected, actual = run_in_parallel(
            self.spark, _collect_totals, [current_sales_df, output_df]
        )
        if actual != expected:
            raise ReconciliationError(
                f"the sales have {expected}, gold and quarantine {actual}"
            )

    def _keyed(self, sales_df: DataFrame) -> DataFrame:
        return resolve_surrogate_keys(
            sales_df.select(*NATURAL_IDS, *MEASURES), self.gold.read_dimensions()
        )


def _get_previous_ids(
    incoming_df: DataFrame, previous_silver_df: DataFrame
) -> DataFrame:
    """Return the four natural keys that the incoming sales had in the previous silver version."""
    sale_refs_df = incoming_df.select("sale_ref").distinct()
    return previous_silver_df.join(sale_refs_df, "sale_ref", "left_semi").select(
        *NATURAL_IDS
    )


def _check_totals(sales_df: DataFrame, keyed_df: DataFrame, fact: DataFrame) -> None:
    expected, actual = run_in_parallel(
        sales_df.sparkSession, _collect_totals, [sales_df, fact]
    )
    if actual != expected:
        # The fact table may also hold pre-existing or file-loaded grain keys absent from silver.
        combined_df = union_all(
            [fact, keyed_df.select(*GRAIN, lit(True).alias("in_silver"))]
        )
        grain_totals_df = combined_df.groupBy(*GRAIN).agg(
            F.max("in_silver").alias("in_silver"), *measure_sums()
        )
        actual = _collect_totals(grain_totals_df.filter("in_silver"))
    if actual != expected:
        raise ReconciliationError(
            f"silver has {expected}, but its fact rows have {actual}"
        )


def _collect_totals(rows: DataFrame) -> dict[str, int | None]:
    return rows.agg(*measure_sums()).first().asDict()
