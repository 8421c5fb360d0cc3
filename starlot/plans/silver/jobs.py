"""Silver layer jobs: full rebuild, cleansing, incremental merge and partner feed ingestion."""

from pyspark.sql import DataFrame, SparkSession

from starlot.schemas import SILVER_DERIVED_SCHEMA
from starlot.sources.inputs import input_path, read_deliveries, read_input
from starlot.sources.scratch import create_workspace
from starlot.star import MEASURES, NAME_COLUMNS, NATURAL_IDS
from starlot.warehouse.merged_silver import MergedSilver
from starlot.warehouse.silver import (
    FEED_SALE_COLUMNS,
    load_feed,
    rebuild_cleansed_silver,
    rebuild_silver,
)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all bronze rows, adding model category, model name and unit price.

    No rows are cleansed or dropped, so the result includes duplicates and superseded versions.
    """
    return rebuild_silver(
        spark, input_path(data_dir, "car_sales"), create_workspace(spark) / "silver"
    )


def silver_cleansed_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with one cleansed row per sale, and quarantine incomplete sales.

    Whitespace is normalized and seller IDs are uppercased. A sale is incomplete if its latest
    version lacks a natural key or a measure after cleansing. Returns the accepted sales.
    """
    bronze_path = input_path(data_dir, "car_sales")
    silver_path = create_workspace(spark) / "silver"
    return rebuild_cleansed_silver(spark, bronze_path, silver_path).accepted.select(
        "sale_ref",
        *NATURAL_IDS,
        "sale_date",
        *NAME_COLUMNS,
        *MEASURES,
        *SILVER_DERIVED_SCHEMA.names
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the initial load, then upsert the increment twice to exercise idempotency.

    Returns each current sale with its `merge_action`: 'kept', 'updated' or 'inserted'.
    """
    initial_batch, incremental_batch = read_deliveries(spark, data_dir)
    silver = MergedSilver(spark, create_workspace(spark) / "silver")
    for batch in (initial_batch, incremental_batch, incremental_batch):
        silver.merge(batch)
    return silver.read()


def feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the partner feed into typed, standardized silver rows and quarantine malformed ones.

    Returns one row per message whose dealer, date, revenue and units all parsed successfully.
    """
    feed = read_input(spark, data_dir, "partner_feed")
    aliases = read_input(spark, data_dir, "product_aliases")
    load_result = load_feed(feed, aliases, create_workspace(spark) / "silver")
    return load_result.accepted.select(*FEED_SALE_COLUMNS)
