"""A warehouse for append-only sources, which deliver new sales and never update earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlot.functions.sales import silver_columns
from starlot.operators.cleansing import validate_lines
from starlot.operators.joins import lookup_join, union_all
from starlot.operators.star_join import resolve_surrogate_keys
from starlot.schemas import (
    BIGINT,
    INT,
    SALE_FIELDS_SCHEMA,
    SILVER_DERIVED_SCHEMA,
    TEXT,
    UTC_TIME,
    struct_of,
)
from starlot.sources.catalog import attach_partitions, create_namespace
from starlot.sources.folders import (
    ACCEPTED,
    create_empty_df,
    overwrite_folder,
    read_folder,
    ensure_verdict_folder,
    write_with_quarantine,
)
from starlot.sources.plain_sales import as_sale_fields
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import VersionedTable
from starlot.star import DATE_ORDER, MEASURES, NATURAL_IDS
from starlot.warehouse.batch import SILVER_TABLE
from starlot.warehouse.gold import GoldStar, add_to_fact

# Columns that order sales within a delivery, where the source provides them.
# A dimension member takes its name from the last sale in this order.
SOURCE_POSITION_SCHEMA = struct_of(
    file_name=TEXT,
    line_no=INT,
    line_id=BIGINT,
    modified_at=UTC_TIME,
    batch_no=INT,
    sale_ref=BIGINT,
)
LANDED_SALES_SCHEMA = struct_of(SALE_FIELDS_SCHEMA, SOURCE_POSITION_SCHEMA)


class AccumulatingWarehouse:
    """Adds each run's sales to bronze, a single silver table and a star schema.

    Deliveries are identified by name (the file name for files), and each is loaded only once. A run
    first lands its sales in bronze, then commits by recording their delivery names in `deliveries`.
    All later steps work from bronze and are idempotent, so the next call completes an interrupted
    run.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.silver_name = f"{prefix}silver.{SILVER_TABLE}"
        self.deliveries = VersionedTable(
            spark, f"{root}/deliveries", struct_of(file_name=TEXT)
        )
        self.silver = VersionedTable(
            spark,
            f"{root}/silver/added_sales",
            struct_of(LANDED_SALES_SCHEMA, SILVER_DERIVED_SCHEMA),
        )
        self.gold = GoldStar(spark, f"{root}/gold", f"{prefix}gold")

    @staging_scope()
    def add_sales(self, sales_df: DataFrame, delivery: str) -> None:
        """Load a sales table, such as historical data, unless `delivery` was already loaded."""
        # File names cannot contain a slash, so this name cannot collide with a file delivery.
        name_col = lit(f"table/{delivery}").alias("file_name")
        new_deliveries_df = self._unseen(self.spark.range(1).select(name_col))
        if not new_deliveries_df.isEmpty():
            source_df = as_sale_fields(
                sales_df,
                also=sorted({*SOURCE_POSITION_SCHEMA.names} & {*sales_df.columns}),
            )
            aligned_df = union_all(
                [create_empty_df(self.spark, LANDED_SALES_SCHEMA), source_df]
            ).to(LANDED_SALES_SCHEMA)
            overwrite_folder(aligned_df, self._landed_folder(self._runs() + 1))
            self.deliveries.append(new_deliveries_df)
        self._complete_runs()

    @staging_scope()
    def add_files(self, lines_df: DataFrame) -> None:
        """Load valid CSV lines from files not yet processed, and quarantine the invalid ones."""
        new_files_df = self._unseen(lines_df.select("file_name").distinct())
        if not new_files_df.isEmpty():
            validated_df = validate_lines(
                lookup_join(
                    lines_df,
                    new_files_df,
                    "file_name",
                    "left_semi",
                    skewed_like=lines_df,
                )
            )
            write_with_quarantine(
                validated_df, "reason", self._bronze_folder(self._runs() + 1)
            )
            self.deliveries.append(new_files_df)
        self._complete_runs()

    def register(self) -> None:
        """Register the stored tables in the catalog, with one silver partition per run."""
        create_namespace(
            self.spark, self.silver_name.rpartition(".")[0], f"{self.root}/silver"
        )
        partitions = {
            folder: (int(run),) for run, folder in self.silver.version().folders.items()
        }
        schema = self.silver.schema
        location = self.silver.location
        attach_partitions(
            self.spark, self.silver_name, schema, location, {"run": "int"}, partitions
        )
        self.gold.register()

    def _complete_runs(self) -> None:
        for run in range(self.silver.version().number + 1, self._runs() + 1):
            bronze_df = read_folder(
                self.spark, self._landed_folder(run), LANDED_SALES_SCHEMA
            )
            self.silver.append(bronze_df.withColumns(silver_columns()))
        self.register()
        applied_runs = set(self.gold.fact.version().notes.get("deliveries", []))
        for run, folder in self.silver.version().folders.items():
            if f"run-{run}" not in applied_runs:
                sales_df = read_folder(self.spark, folder, self.silver.schema)
                self.gold.merge_dimensions(
                    sales_df,
                    (*SOURCE_POSITION_SCHEMA.names, *DATE_ORDER),
                    above_fact_keys=True,
                )
                facts_df = sales_df.select(*NATURAL_IDS, *MEASURES)
                keyed_df = resolve_surrogate_keys(facts_df, self.gold.read_dimensions())
                add_to_fact(self.gold.fact, keyed_df, f"run-{run}")

    def _unseen(self, names_df: DataFrame) -> DataFrame:
        return stage(
            lookup_join(names_df, self.deliveries.read(), "file_name", "left_anti")
        )

    def _runs(self) -> int:
        return self.deliveries.version().number

    def _bronze_folder(self, run: int) -> str:
        return f"{self.root}/bronze/added_sales/run={run}"

    def _landed_folder(self, run: int) -> str:
        return ensure_verdict_folder(self.spark, self._bronze_folder(run), ACCEPTED)
