"""Streaming jobs that append to Parquet folders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from starlot.functions.sales import silver_columns
from starlot.operators.cleansing import split_valid_lines
from starlot.operators.joins import prefilter_by_keys, union_all
from starlot.sources.files import StoragePath
from starlot.sources.folders import read_folders

DAY_COLUMN = "modified_on"


def append_rows(stream: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Append rows unchanged. The file sink's log ensures exactly-once output across restarts."""
    return stream.writeStream.format("parquet").options(
        path=folder, checkpointLocation=checkpoint
    )


def append_good_lines(
    lines: DataFrame, folder: str, checkpoint: str
) -> DataStreamWriter:
    """Append valid CSV lines as silver rows."""
    sales_df = split_valid_lines(lines.select("line_text")).accepted
    return append_rows(sales_df.withColumns(silver_columns()), folder, checkpoint)


def append_bad_lines(
    lines: DataFrame, folder: str, checkpoint: str
) -> DataStreamWriter:
    """Append invalid CSV lines with their rejection reason."""
    return append_rows(split_valid_lines(lines).rejected, folder, checkpoint)


def append_first_copies(
    sales: DataFrame, folder: str, checkpoint: str
) -> DataStreamWriter:
    """Drop `batch_no`, deduplicate on the remaining columns, and append only new records."""
    return sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch_df, _: append_new_records(batch_df.drop("batch_no"), folder)
    )


def append_new_records(df: DataFrame, folder: str) -> None:
    """Append the distinct records that are not already in the folder. This is idempotent.

    Records are deduplicated against the existing output. Streaming `dropDuplicates` would keep a
    second copy of all history in the state store, and would send all duplicates of a record to one
    task. The folder is partitioned by `modified_at` date, and only the dates in `df` are read.
    """
    spark = df.sparkSession
    existing_df = prefilter_by_keys(read_matching_days(df, folder), df, ["sale_ref"])
    flagged_dfs = [
        df.withColumn("_seen", lit(False)),
        existing_df.withColumn("_seen", lit(True)),
    ]
    deduped_df = (
        union_all(flagged_dfs).groupBy(*df.columns).agg(bool_or("_seen").alias("_seen"))
    )
    new_df = (
        deduped_df.filter(~col("_seen"))
        .drop("_seen")
        .withColumn(DAY_COLUMN, _day_partition_value())
    )
    # Range partitioning writes few files per day while still splitting a skewed day across tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = new_df.repartitionByRange(num_partitions, DAY_COLUMN, "sale_ref")
    partitioned_df.write.parquet(folder, mode="append", partitionBy=DAY_COLUMN)


def read_matching_days(df: DataFrame, folder: str) -> DataFrame:
    """Read the partitions written by `append_new_records` for the modification dates in `df`."""
    root = StoragePath.of(df.sparkSession, folder)
    partitions = {
        f"{DAY_COLUMN}={day}"
        for (day,) in df.select(_day_partition_value()).distinct().collect()
    }
    existing_partitions = (
        partitions.intersection(root.names()) if root.exists() else set()
    )
    folders = [(root / name).location for name in sorted(existing_partitions)]
    return read_folders(df.sparkSession, folders, df.schema)


def _day_partition_value() -> Column:
    return coalesce(col("modified_at").cast("date").cast("string"), lit("unknown"))
