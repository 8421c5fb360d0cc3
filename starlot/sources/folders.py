"""Unversioned Parquet folders, for data that can be rebuilt from the upstream layer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from starlot.schemas import require_columns
from starlot.sources.files import StoragePath

VERDICT = "verdict"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"

# A larger backlog is split into several micro-batches, each committed separately.
MAX_BATCH_BYTES = 64 << 30
# By default a file stream ignores a file that is a week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": MAX_BATCH_BYTES}


class QuarantineSplit(NamedTuple):
    """The rows that passed validation and the rows that were quarantined."""

    accepted: DataFrame
    rejected: DataFrame


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, keeping partition columns in schema order."""
    quoted_names = [f"`{name.replace('`', '``')}`" for name in schema.names]
    return spark.read.schema(schema).parquet(folder).select(*quoted_names)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more unpartitioned Parquet folders as one DataFrame."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )


def read_validated_folder(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Like `read_folder`, but fail if the files lack a column instead of reading it as null."""
    df = spark.read.parquet(folder)
    require_columns(df.schema, schema)
    return df.select(*schema.names)


def query_folders(spark: SparkSession, statement: str, **folders: str) -> DataFrame:
    """Run SQL directly on Parquet folders, each referenced by keyword as `IDENTIFIER(:keyword)`."""
    return spark.sql(
        statement, {name: folder_identifier(path) for name, path in folders.items()}
    )


def folder_identifier(folder: str) -> str:
    """Return the SQL identifier for a Parquet folder or file."""
    return f"parquet.`{folder.replace('`', '``')}`"


def overwrite_folder(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the whole folder with `df` and read it back. `df` must not read from the folder."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=partition_by)
    return read_folder(df.sparkSession, folder, df.schema)


def replace_partitions(df: DataFrame, folder: str, partition_by: str) -> None:
    """Overwrite the partitions present in `df` and leave all others unchanged."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy=partition_by)


def write_with_quarantine(
    df: DataFrame, reason_col: str, folder: str
) -> QuarantineSplit:
    """Write rows with an empty `reason_col` to `verdict=accepted`, others to `verdict=quarantine`.

    One partitioned write overwrites both folders, so validation is evaluated once without caching
    and the folders always come from the same run. Both partitions are read back and returned.
    """
    verdict = when(col(reason_col) == "", ACCEPTED).otherwise(QUARANTINE)
    stored_df = overwrite_folder(
        df.withColumn(VERDICT, verdict), folder, partition_by=VERDICT
    )
    accepted_df, rejected_df = (
        stored_df.filter(col(VERDICT) == value).drop(VERDICT)
        for value in (ACCEPTED, QUARANTINE)
    )
    return QuarantineSplit(accepted_df, rejected_df)


def ensure_verdict_folder(spark: SparkSession, folder: str, verdict: str) -> str:
    """Return the path of a `write_with_quarantine` partition, creating it if it got no rows."""
    partition_path = StoragePath.of(spark, folder) / f"{VERDICT}={verdict}"
    partition_path.make_folder()
    return partition_path.location
