"""Streaming jobs. Each processes two input batches, restarting from its checkpoint in between."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from starlot.functions.sales import with_unit_price
from starlot.operators.dimensions import get_max_key, with_row_order
from starlot.operators.quality import compute_control_totals
from starlot.operators.star_join import with_natural_ids
from starlot.schemas import (
    BRONZE_SALES_SCHEMA,
    SALE_FIELDS_SCHEMA,
    SILVER_DERIVED_SCHEMA,
    struct_of,
)
from starlot.sources.folders import read_folder
from starlot.sources.inputs import (
    input_path,
    read_deliveries,
    read_input,
    read_stored_dimensions,
)
from starlot.sources.scratch import create_workspace
from starlot.sources.versioned import VersionedTable
from starlot.star import DEALER, MEASURES, NATURAL_IDS
from starlot.streaming import landing, merging, monitors
from starlot.streaming.inbox import backfill
from starlot.warehouse.gold import merge_dimension
from starlot.warehouse.live import LiveWarehouse, create_running_fact
from starlot.warehouse.merged_silver import MergedSilver

ALL_COLUMNS = tuple(BRONZE_SALES_SCHEMA.names)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files into bronze exactly once, and return control totals by source and batch."""
    bronze_path = create_workspace(spark) / "bronze"
    _stream_sales(spark, data_dir, partial(landing.append_rows, folder=bronze_path))
    return compute_control_totals(
        read_folder(spark, bronze_path, BRONZE_SALES_SCHEMA),
        ["source_name", "batch_no"],
    )


def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming CSV lines into silver rows, and quarantine invalid lines.

    The first file is processed on its own, and the remaining files after the restart.
    """
    lines = read_input(spark, data_dir, "sales_file_lines")
    workspace = create_workspace(spark)
    (first_file,) = lines.agg(F.min("file_name")).first()
    is_first_file = col("file_name") == lit(first_file)
    sinks = {
        "silver": landing.append_good_lines,
        "quarantine": landing.append_bad_lines,
    }
    jobs = [
        partial(
            job, folder=workspace / name, checkpoint=workspace / f"checkpoints/{name}"
        )
        for name, job in sinks.items()
    ]
    backfill(
        [lines.filter(is_first_file), lines.filter(~is_first_file)],
        workspace / "inbox",
        *jobs,
    )
    return read_folder(
        spark,
        workspace / "silver",
        struct_of(SALE_FIELDS_SCHEMA, SILVER_DERIVED_SCHEMA),
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream, regardless of how late a duplicate arrives.

    Records are compared and returned without their `batch_no`.
    """
    output_path = create_workspace(spark) / "records"
    _stream_sales(
        spark, data_dir, partial(landing.append_first_copies, folder=output_path)
    )
    return read_folder(spark, output_path, BRONZE_SALES_SCHEMA).drop("batch_no")


def stream_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into the stored dealer dimension; late rows never overwrite newer names.

    Returns the full dimension, with `is_new` flagging dealers inserted by the stream.
    """
    dealer_dimension = with_row_order(DEALER)
    table = VersionedTable(
        spark, create_workspace(spark) / f"gold/{DEALER.table}", dealer_dimension.schema
    )
    table.adopt(input_path(data_dir, "stored_dim_dealer"))
    is_new = col(DEALER.key) > get_max_key(table.read(), DEALER.key)
    merge = partial(merge_dimension, table, dealer_dimension)
    _merge_and_replay(
        spark, data_dir, merge, ["dealer_id", *dealer_dimension.attributes]
    )
    return table.read().select(*DEALER.schema.names, is_new.alias("is_new"))


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a fact table, re-aggregating corrected sales under their new keys.

    The table starts empty and looks up surrogate keys in the stored dimensions. Fact rows with
    no remaining sales are deleted.
    """
    workspace = create_workspace(spark)
    fact = create_running_fact(spark, workspace / "gold/fact_sales")
    silver = MergedSilver(spark, workspace / "silver", [*NATURAL_IDS, *MEASURES])
    stored_dimensions = read_stored_dimensions(spark, data_dir)
    merge = partial(
        merging.merge_into_fact, silver=silver, fact=fact, dimensions=stored_dimensions
    )
    _merge_and_replay(spark, data_dir, merge, silver.source_columns)
    return with_unit_price(fact.read().drop("sale_count"))


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into the silver, dimension and fact tables, and return facts by natural key.

    The warehouse starts empty, and its final state does not depend on row arrival order.
    """
    warehouse = LiveWarehouse(spark, create_workspace(spark).root)
    _merge_and_replay(spark, data_dir, warehouse.merge)
    return with_natural_ids(warehouse.read()).select(*NATURAL_IDS, *MEASURES)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor total and incomplete row counts per source and `modified_at` date.

    A row is incomplete if a natural key or measure is null. Late rows count under their event date.
    """
    table = VersionedTable(
        spark, create_workspace(spark) / "activity", monitors.DAILY_ACTIVITY_SCHEMA
    )
    job = partial(monitors.track_daily_activity, table=table)
    _stream_sales(
        spark, data_dir, job, ["source_name", "modified_at", *NATURAL_IDS, *MEASURES]
    )
    return table.read()


def stream_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect streamed natural keys missing from the stored dimensions before key lookups fail.

    Returns one row per unknown key, with its row count and first and last seen times.
    """
    table = VersionedTable(
        spark, create_workspace(spark) / "unknown", monitors.UNKNOWN_MEMBERS_SCHEMA
    )
    stored_dimensions = read_stored_dimensions(spark, data_dir)
    job = partial(
        monitors.track_unknown_members, dimensions=stored_dimensions, table=table
    )
    _stream_sales(spark, data_dir, job, ["modified_at", *NATURAL_IDS])
    return table.read()


def _stream_sales(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    columns: Sequence[str] = ALL_COLUMNS,
) -> None:
    """Run a streaming job over the selected sales columns, using a dedicated checkpoint."""
    workspace = create_workspace(spark)
    batches = [batch.select(*columns) for batch in read_deliveries(spark, data_dir)]
    backfill(
        batches, workspace / "inbox", partial(job, checkpoint=workspace / "checkpoint")
    )


def _merge_and_replay(
    spark: SparkSession,
    data_dir: str,
    merge: Callable[[DataFrame], None],
    columns: Sequence[str] = ALL_COLUMNS,
) -> None:
    """Merge both batches from the stream, then replay the first, which must be a no-op."""
    _stream_sales(
        spark, data_dir, partial(merging.merge_each_delivery, merge=merge), columns
    )
    initial_batch, _ = read_deliveries(spark, data_dir)
    merge(initial_batch)
