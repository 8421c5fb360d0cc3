"""Namespaces and typed external tables in the session's catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlot.sources.files import StoragePath


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": StoragePath.of(spark, location).location},
    )


def create_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create an external Parquet table and its folder if the table does not exist."""
    if not spark.catalog.tableExists(name):
        folder = StoragePath.of(spark, location)
        folder.make_folder()
        _create_external_table(spark, name, schema, folder.location)


def save_table(df: DataFrame, name: str, location: str, table_format: str) -> None:
    """Create or overwrite an external table with `df`, which must not read from that table."""
    folder = StoragePath.of(df.sparkSession, location)
    df.write.saveAsTable(
        name, format=table_format, mode="overwrite", path=folder.location
    )


def set_table_location(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Atomically point the table at an existing folder, creating the table if needed."""
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
            {"name": name, "location": location},
        )
    else:
        _create_external_table(spark, name, schema, location)


def attach_partitions(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_types: Mapping[str, str],
    partitions: Mapping[str, Sequence[int | str | None]],
) -> None:
    """Create a partitioned table if needed and register each folder under its partition values."""
    columns = ", ".join([schema.toDDL(), *map(" ".join, partition_types.items())])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_types)}) LOCATION :location",
        {"name": name, "location": StoragePath.of(spark, location).location},
    )

    def build_clause(folder: str) -> str:
        spec = zip(partition_types, map(sql_literal, partitions[folder]))
        return f"PARTITION ({', '.join(map(' = '.join, spec))}) LOCATION {sql_literal(folder)}"

    if partitions:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(build_clause, partitions))}"
        )


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. An existing view is altered in place, so it is never missing."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def sql_literal(value: int | str | None) -> str:
    """Format a value as a SQL literal, for statements that do not support parameters."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def _create_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) "
        "USING parquet LOCATION :location",
        {"name": name, "location": location},
    )
