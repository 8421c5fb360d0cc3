"""Deduplication by key or full record. Uses aggregations to combine duplicates map-side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from starlot.operators.joins import split_by_bloom_filter
from starlot.schemas import TEXT
from starlot.star import VERSION_ORDER


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, followed by any extra aggregates.

    Nulls in the row are preserved. The remaining columns break ties, so the result never
    depends on row order or partitioning. An aggregate replaces any column of the same name.
    """
    return _one_row_per_key(F.max, df, keys, order_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` for each key."""
    return _one_row_per_key(F.min, df, keys, order_by, {})


def current_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each sale. Pass `columns` to avoid shuffling unneeded ones."""
    output_columns = columns or sales.columns
    input_columns = dict.fromkeys(["sale_ref", *VERSION_ORDER, *output_columns])
    return latest_per_key(
        sales.select(*input_columns), ["sale_ref"], VERSION_ORDER
    ).select(*output_columns)


def current_stored_sales(sales: DataFrame) -> DataFrame:
    """Return `current_sales` for input that is safe to re-read; see `apply_to_duplicate_keys`."""
    return apply_to_duplicate_keys(sales, ["sale_ref"], current_sales)


def apply_to_duplicate_keys(
    df: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate` to rows that may have duplicate keys and pass the rest through.

    `deduplicate` must process each key independently and leave rows with a unique key unchanged.
    Only the keys are shuffled to find duplicates, so most rows with a unique key avoid the shuffle.
    `df` is scanned three times, so it must be stored data that does not change between scans.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    candidates, unique_rows = split_by_bloom_filter(
        df, key_counts.filter(col("_rows") > 1), keys
    )
    return unique_rows.unionByName(deduplicate(candidates))


def count_versions(sales: DataFrame) -> DataFrame:
    """Return each sale's `version_count`, its number of distinct `modified_at` timestamps.

    Counting within `current_sales` would shuffle the full rows twice. A separate aggregation
    shuffles two columns and is co-partitioned with it, so joining them needs no extra shuffle.
    """
    return sales.groupBy("sale_ref").agg(
        count_distinct("modified_at").alias("version_count")
    )


def deduplicate_records(sales: DataFrame) -> DataFrame:
    """Deduplicate identical records across batches, adding `first_batch_no` and `copies`."""
    record_columns = [column for column in sales.columns if column != "batch_no"]
    return sales.groupBy(*record_columns).agg(
        F.min("batch_no").alias("first_batch_no"), count("*").alias("copies")
    )


def _one_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = [column for column in df.columns if column not in aggregates]
    sort_columns = [
        column for column in dict.fromkeys([*order_by, *columns]) if column not in keys
    ]
    # This is a sort-based aggregation, and the sort is fast only when the 8-byte prefixes differ.
    # Ids such as DLR0000013 share a prefix, so prepend a hash to string keys.
    hash_prefix = [F.hash(*keys)] if df.schema[keys[0]].dataType == TEXT else []
    aggregated = df.groupBy(*hash_prefix, *keys).agg(
        agg_func(struct(*sort_columns)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*keys, "_row.*", *aggregates).select(*columns, *aggregates)
