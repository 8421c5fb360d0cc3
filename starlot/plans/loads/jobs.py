"""End-to-end warehouse jobs: bootstrap, full and incremental loads, restart and CSV increments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starlot.functions.sales import measure_sums, with_unit_price
from starlot.operators.dedupe import current_stored_sales
from starlot.operators.facts import join_on_grain
from starlot.operators.joins import union_all
from starlot.operators.star_join import with_dimension_attributes, with_natural_ids
from starlot.operators.watermarks import rows_up_to_marks
from starlot.sources.csv_files import restore_files
from starlot.sources.inputs import (
    read_deliveries,
    read_input,
    read_sales,
    stored_star_paths,
)
from starlot.sources.scratch import create_workspace, stage
from starlot.star import DEALER, DIMENSIONS, GRAIN, MEASURES, NATURAL_IDS, SELLERS, Star
from starlot.warehouse.accumulating import AccumulatingWarehouse
from starlot.warehouse.batch import SILVER_TABLE, LoadStep, Warehouse
from starlot.warehouse.bronze import USUAL_LOOKBACK
from starlot.warehouse.consolidated import CONFORMED_IDS, ConsolidatedWarehouse
from starlot.warehouse.live import LiveWarehouse
from starlot.warehouse.silver import SalesCleanser


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap namespaces and typed tables from the stored star; run twice to show idempotency.

    Returns one row for each of the six tables, with its size and, for a dimension, its maximum key.
    """
    warehouse = _create_warehouse(spark)
    for _ in range(2):
        warehouse.set_up(copy_from=stored_star_paths(data_dir))

    max_keys = {dim.table: coalesce(F.max(dim.key), lit(0)) for dim in DIMENSIONS}
    layers = {"silver": {SILVER_TABLE: warehouse.silver}, "gold": warehouse.gold.tables}

    def describe_table(layer: str, name: str) -> DataFrame:
        df = spark.table(layers[layer][name].name)
        return df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            max_keys.get(name, lit(None)).cast("bigint").alias("max_key"),
        )

    return union_all(
        describe_table(layer, name) for layer in layers for name in layers[layer]
    )


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into an empty warehouse, and return the fact with dimension attributes.

    Returns one row per combination of the four natural ids that has current sales.
    """
    warehouse = _create_warehouse(spark)
    warehouse.load(read_sales(spark, data_dir), incremental=False)
    dimension_cols = [*NATURAL_IDS, "branch_name", "dealer_name", "model_category"]
    return with_unit_price(
        with_dimension_attributes(warehouse.read()).select(*dimension_cols, *MEASURES)
    )


def warehouse_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load, and return the fact with ids and surrogate keys.

    The second load uses the watermarks from the first, so it misses late-arriving rows.
    """
    warehouse = _create_warehouse(spark)
    initial_sales, _ = read_deliveries(spark, data_dir)
    warehouse.load(initial_sales, incremental=False)
    warehouse.load(read_sales(spark, data_dir), incremental=True)
    return with_natural_ids(warehouse.read()).select(*NATURAL_IDS, *GRAIN, *MEASURES)


def warehouse_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run merge-only initial and incremental loads, and return the fact with natural ids.

    No table is rebuilt, and the second load uses a one-week lookback to pick up late-arriving rows.
    """
    warehouse = LiveWarehouse(spark, create_workspace(spark).root)
    initial_sales, _ = read_deliveries(spark, data_dir)
    warehouse.load(initial_sales)
    warehouse.load(read_sales(spark, data_dir), lookback=USUAL_LOOKBACK)
    return with_natural_ids(warehouse.read()).select(*NATURAL_IDS, *MEASURES)


def warehouse_date_code_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads watermarked by date code, for a source without sequence numbers or timestamps.

    The second load ingests only later days, and counts the rows of earlier ones. Rows are
    quarantined if their code is unparseable or later than any confirmed by the rows' own dates.
    """
    warehouse = _create_warehouse(spark)
    initial_sales, _ = read_deliveries(spark, data_dir)
    warehouse.load_days(initial_sales)
    warehouse.load_days(read_sales(spark, data_dir))
    return with_dimension_attributes(warehouse.read()).select(
        *NATURAL_IDS, *GRAIN, "branch_name", "dealer_name", *MEASURES
    )


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an incremental load after the dimension step, restart it, and return dealer totals.

    The warehouse is seeded with the state of previous loads: the stored star schema, the stored
    watermarks, and the bronze rows up to those watermarks.
    """
    sales = read_sales(spark, data_dir)
    watermarks = read_input(spark, data_dir, "load_marks")
    workspace = create_workspace(spark)
    interrupted = Warehouse(spark, workspace.root, workspace.prefix)
    interrupted.gold.adopt(stored_star_paths(data_dir))
    interrupted.bronze.take_over(
        watermarks, history=rows_up_to_marks(sales, watermarks)
    )
    interrupted.load(sales, incremental=True, stop_after=LoadStep.DIMENSIONS)

    restarted = Warehouse(spark, workspace.root, workspace.prefix)
    restarted.load(sales, incremental=True)

    star = restarted.read()
    return (
        star.fact.groupBy(DEALER.key)
        .agg(count("*").alias("fact_rows"), *measure_sums())
        .join(star.dimensions[DEALER], DEALER.key, "left")
        .groupBy("dealer_id", "dealer_name")
        .agg(F.sum("fact_rows").alias("fact_rows"), *measure_sums())
    )


def csv_increment_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming CSV files into the stored star schema, and return the affected grains.

    New ids are added to the dimensions first. `replaced_rows` counts the rows replaced per grain.
    """
    warehouse = _create_warehouse(spark)
    warehouse.gold.adopt(stored_star_paths(data_dir))
    lines = read_input(spark, data_dir, "sales_file_lines")
    audit = warehouse.load_lines(
        restore_files(lines, f"{warehouse.root}/inbox"), "increment"
    )

    affected_grains = audit.select(
        *GRAIN, coalesce("old_rows", lit(0)).alias("replaced_rows")
    )
    fact = stage(
        join_on_grain(
            warehouse.gold.fact.read_near(affected_grains), affected_grains, "inner"
        )
    )
    enriched = with_dimension_attributes(Star(warehouse.gold.read_dimensions(), fact))
    return enriched.select(*NATURAL_IDS, *GRAIN, *MEASURES, "replaced_rows")


def warehouse_cleansed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load with cleansing, and return the enriched fact table.

    Variants of an id map to one dimension member, with its master data and last known name. Sales
    whose latest version is missing an id or a measure are quarantined and excluded from the result.
    """
    warehouse = _create_warehouse(spark)
    master_data = (
        read_input(spark, data_dir, f"{dim.name}_details") for dim in SELLERS
    )
    cleanser = SalesCleanser(*master_data)
    initial_sales, incremental_sales = read_deliveries(spark, data_dir)
    warehouse.load(
        initial_sales, incremental=False, cleansing=cleanser, is_delivery=True
    )
    warehouse.load(
        incremental_sales, incremental=True, cleansing=cleanser, is_delivery=True
    )
    attribute_cols = [
        "branch_name",
        "dealer_name",
        "city",
        "sales_region",
        "dealer_type",
    ]
    return with_dimension_attributes(warehouse.gold.read()).select(
        *NATURAL_IDS, *attribute_cols, *MEASURES
    )


def warehouse_csv_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current sales, add the CSV sales in two batches, and return the accumulated totals.

    Loads the first file, then the remaining files, then replays the first to show idempotency.
    """
    workspace = create_workspace(spark)
    warehouse = AccumulatingWarehouse(spark, workspace.root, workspace.prefix)
    warehouse.add_sales(
        current_stored_sales(read_sales(spark, data_dir)), delivery="history"
    )
    lines = read_input(spark, data_dir, "sales_file_lines")
    is_first_file = col("file_name") == lit(lines.agg(F.min("file_name")).first()[0])
    for file_filter in (is_first_file, ~is_first_file, is_first_file):
        warehouse.add_files(lines.filter(file_filter))

    star_with_prices = Star(
        warehouse.gold.read_dimensions(), spark.table(warehouse.gold.fact.priced_name)
    )
    columns = [*NATURAL_IDS, "dealer_name", *MEASURES, "revenue_per_unit_sold"]
    return with_dimension_attributes(star_with_prices).select(*columns)


def warehouse_multi_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load database sales and the partner feed into one star schema, and return facts by origin.

    Both sources share conformed dimensions and a calendar date, and revenue is decimal. Sales
    without a valid dealer, date, revenue or units are quarantined and excluded from the result.
    """
    workspace = create_workspace(spark)
    warehouse = ConsolidatedWarehouse(spark, workspace.root, workspace.prefix)
    warehouse.load(
        read_sales(spark, data_dir), read_input(spark, data_dir, "partner_feed")
    )
    return with_dimension_attributes(warehouse.read()).select(
        "origin", *CONFORMED_IDS, "sale_count", *MEASURES
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    workspace = create_workspace(spark)
    return Warehouse(spark, workspace.root, workspace.prefix)
