"""Helpers for building small test inputs and inspecting results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlot.schemas import BRONZE_SALES_SCHEMA
from starlot.sources.inputs import INPUT_SCHEMAS, input_path

# Spark settings that force small inputs through the execution paths used for large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_sale(sale_ref: int, **overrides) -> dict:
    """Build a sales row from default values and the given column overrides."""
    defaults = {
        "sale_ref": sale_ref,
        "branch_id": "B1",
        "dealer_id": "D1",
        "model_id": "Van-M1",
        "revenue": 100,
        "units_sold": 1,
        "date_id": "DT1",
        "sale_day": 1,
        "sale_month": 1,
        "sale_year": 2024,
        "branch_name": "North",
        "dealer_name": "Acme",
        "product_name": "Vanto",
        "source_name": "pos",
        "modified_at": day(1),
        "batch_no": 1,
    }
    return defaults | overrides


def sales(spark, *rows: dict) -> DataFrame:
    return create_df(spark, BRONZE_SALES_SCHEMA, rows)


def collect_multiset(rows, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    return Counter(tuple(row) for row in rows)


def normalize_rows(relation) -> Counter:
    """Collect rows, rounding doubles to 12 significant digits as summation order may vary by engine."""
    return collect_multiset(
        [float(f"{value:.12g}") if isinstance(value, float) else value for value in row]
        for row in relation.fetchall()
    )


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


def write_tables(folder: Path, tables: dict) -> str:
    """Write the tables as Parquet job inputs and return the data directory."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[name], rows), input_path(str(folder), name)
        )
    return str(folder)


def read_table(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(input_path(str(data_dir), name)).to_pylist()


def get_latest_sales(rows: list[dict]) -> list[dict]:
    """Return the latest row for each sale, computed without Spark."""
    sorted_rows = sorted(rows, key=lambda row: (row["modified_at"], row["batch_no"]))
    return list({row["sale_ref"]: row for row in sorted_rows}.values())


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
