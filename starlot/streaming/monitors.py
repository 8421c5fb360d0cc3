"""Streaming jobs that maintain small monitoring tables for the warehouse."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from starlot.functions.rules import any_of
from starlot.functions.sales import measure_sums, explode_dimensions
from starlot.operators.joins import union_all, upsert
from starlot.schemas import BIGINT, DATE, TEXT, UTC_TIME, struct_of
from starlot.sources.files import StoragePath
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import VersionedTable
from starlot.star import MEASURES, NATURAL_IDS, Dimension

DAILY_ACTIVITY_SCHEMA = struct_of(
    source_name=TEXT,
    activity_date=DATE,
    row_count=BIGINT,
    incomplete_rows=BIGINT,
    revenue=BIGINT,
    units_sold=BIGINT,
)
UNKNOWN_MEMBERS_SCHEMA = struct_of(
    dimension=TEXT,
    natural_id=TEXT,
    row_count=BIGINT,
    first_seen_at=UTC_TIME,
    last_seen_at=UTC_TIME,
)

_DAILY_ACTIVITY_KEYS = ["source_name", "activity_date"]
_MEMBER_KEYS = ["dimension", "natural_id"]


def track_daily_activity(
    sales: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Track row counts, incomplete row counts and measure totals by source and `modified_at` date.

    The running totals are held in the state store, one small entry per source and day. Only the
    days updated by a micro-batch are upserted into the table.
    """
    is_incomplete = any_of(isnull(column) for column in (*NATURAL_IDS, *MEASURES))
    daily_totals_df = (
        sales.withColumn("activity_date", col("modified_at").cast("date"))
        .groupBy(*_DAILY_ACTIVITY_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_if(is_incomplete).alias("incomplete_rows"),
            *measure_sums(),
        )
    )

    @staging_scope()
    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.publish(
            upsert(table.read(), stage(updates_df), _DAILY_ACTIVITY_KEYS).hint(
                "rebalance"
            )
        )

    writer = daily_totals_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(upsert_batch)


def track_unknown_members(
    sales: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    table: VersionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Track natural keys that appear in the stream but are missing from the dimensions."""
    natural_keys_df = sales.select(
        *(dim.natural_id for dim in dimensions), "modified_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs start at 0 for every checkpoint, so prefix the query ID to make them unique.
        metadata = json.loads(
            StoragePath.of(table.spark, f"{checkpoint}/metadata").read_text()
        )
        add_unknown_members(batch_df, f"{metadata['id']}/{batch_id}", dimensions, table)

    return natural_keys_df.writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(process_batch)


def add_unknown_members(
    batch_df: DataFrame,
    batch_id: str,
    dimensions: Mapping[Dimension, DataFrame],
    table: VersionedTable,
) -> None:
    """Merge a batch's unmatched keys into the table, recording the batch ID to skip a replay."""
    if batch_id == table.version().notes.get("batch_id"):
        return
    occurrences_df = batch_df.select(
        explode_dimensions(dimensions),
        lit(1).alias("row_count"),
        col("modified_at").alias("first_seen_at"),
        col("modified_at").alias("last_seen_at"),
    ).filter(isnotnull("natural_id"))
    key_stats_df = (
        table.read()
        .unionByName(occurrences_df)
        .groupBy(*_MEMBER_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    known_keys_df = union_all(
        dim_df.select(explode_dimensions([dim])) for dim, dim_df in dimensions.items()
    )
    table.publish(
        key_stats_df.join(known_keys_df, _MEMBER_KEYS, "left_anti"), batch_id=batch_id
    )
