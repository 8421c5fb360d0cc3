"""Input tables for the built-in jobs, each stored as `<name>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starlot import schemas
from starlot.sources.folders import read_folder
from starlot.star import DIMENSIONS, FACT_TABLE, Dimension, Star

INPUT_SCHEMAS = {
    "car_sales": schemas.BRONZE_SALES_SCHEMA,
    "sales_file_lines": schemas.FILE_LINES_SCHEMA,
    "partner_feed": schemas.PARTNER_FEED_SCHEMA,
    "branch_details": schemas.BRANCH_DETAILS_SCHEMA,
    "dealer_details": schemas.DEALER_DETAILS_SCHEMA,
    "product_aliases": schemas.PRODUCT_ALIASES_SCHEMA,
    "load_marks": schemas.WATERMARKS_SCHEMA,
    "stored_dim_branch": schemas.DIM_BRANCH_SCHEMA,
    "stored_dim_dealer": schemas.DIM_DEALER_SCHEMA,
    "stored_dim_model": schemas.DIM_MODEL_SCHEMA,
    "stored_dim_date": schemas.DIM_DATE_SCHEMA,
    "stored_fact": schemas.FACT_SALES_SCHEMA,
}

# Batches up to and including this number form the initial load; later batches are incremental.
INITIAL_BATCH = 1


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_folder(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw sales rows, including duplicates and superseded versions."""
    return read_input(spark, data_dir, "car_sales")


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the sales rows, split into the initial load and the incremental batches."""
    sales_df = read_sales(spark, data_dir)
    is_initial_load = col("batch_no") <= INITIAL_BATCH
    return sales_df.filter(is_initial_load), sales_df.filter(~is_initial_load)


def stored_star_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of the previously loaded star schema tables, keyed by gold table name."""
    paths = {
        dim.table: input_path(data_dir, f"stored_{dim.table}") for dim in DIMENSIONS
    }
    return {**paths, FACT_TABLE: input_path(data_dir, "stored_fact")}


def read_stored_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    """Read the four dimension tables written by previous loads."""
    return {
        dim: read_input(spark, data_dir, f"stored_{dim.table}") for dim in DIMENSIONS
    }


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema written by previous loads."""
    return Star(
        read_stored_dimensions(spark, data_dir),
        read_input(spark, data_dir, "stored_fact"),
    )
