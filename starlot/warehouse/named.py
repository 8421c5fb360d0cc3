"""Relational star schema: append-only, name-keyed dimensions and a fact with an identity column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starlot.functions.sales import model_name
from starlot.operators.dimensions import get_max_key
from starlot.operators.ordering import with_row_number
from starlot.operators.quality import (
    find_foreign_key_violations,
    find_duplicate_keys,
    require_no_violations,
)
from starlot.operators.star_join import resolve_surrogate_keys
from starlot.parallel import run_in_parallel
from starlot.schemas import BIGINT, INT, MONEY, TEXT, struct_of
from starlot.sources.catalog import create_namespace, create_table
from starlot.sources.scratch import stage, staging_scope
from starlot.star import FACT_TABLE, MEASURES, Dimension, Star


def _build_name_keyed_dimension(dimension_name: str, natural_key: str) -> Dimension:
    columns = {f"{dimension_name}_key": BIGINT, natural_key: TEXT}
    return Dimension(dimension_name, struct_of(**columns, added_in_load=INT))


BRANCH_NAME_DIMENSION = _build_name_keyed_dimension("branch", "branch_name")
DEALER_NAME_DIMENSION = _build_name_keyed_dimension("dealer", "dealer_name")
NAME_KEYED_DIMENSIONS = (
    BRANCH_NAME_DIMENSION,
    DEALER_NAME_DIMENSION,
    _build_name_keyed_dimension("model", "model_name"),
    _build_name_keyed_dimension("date", "date_id"),
)
IDENTITY_FACT_SCHEMA = struct_of(
    sale_id=BIGINT,
    **{dim.key: BIGINT for dim in NAME_KEYED_DIMENSIONS},
    revenue=MONEY,
    units_sold=INT,
    added_in_load=INT,
)


class NameKeyedStar:
    """Typed catalog tables under one location, created on first use."""

    def __init__(self, spark: SparkSession, location: str, namespace: str):
        self.spark = spark
        self.location = location
        self.namespace = namespace

    def table(self, name: str) -> DataFrame:
        """Read a star schema table by its unqualified name."""
        return self.spark.table(f"{self.namespace}.{name}")

    def append_names(
        self, dimensions: Iterable[Dimension], df: DataFrame, load_no: int
    ) -> None:
        """Append new names to each dimension, assigning the next surrogate keys in name order."""
        create_namespace(self.spark, self.namespace, self.location)
        run_in_parallel(
            self.spark, lambda dim: self._append_names(dim, df, load_no), dimensions
        )

    @staging_scope()
    def load_sales(self, sales: DataFrame, load_no: int) -> None:
        """Populate the dimensions from new sales and append those matching all four to the fact.

        `sale_id` continues from the existing maximum, in `sale_ref` order. Parquet tables cannot
        enforce primary or foreign keys, so both are validated before any fact row is inserted. The
        load is skipped if `load_no` is already in the fact table.
        """
        create_namespace(self.spark, self.namespace, self.location)
        self._create(FACT_TABLE, IDENTITY_FACT_SCHEMA)
        existing = self.table(FACT_TABLE)
        if not existing.filter(col("added_in_load") == load_no).isEmpty():
            return
        natural_keys = [dim.natural_id for dim in NAME_KEYED_DIMENSIONS]
        sales = stage(
            sales.withColumn("model_name", model_name()).select(
                "sale_ref", *natural_keys, *MEASURES
            )
        )
        self.append_names(NAME_KEYED_DIMENSIONS, sales, load_no)
        dimensions = {dim: self.table(dim.table) for dim in NAME_KEYED_DIMENSIONS}
        matched = resolve_surrogate_keys(sales, dimensions, how="inner")

        numbered = with_row_number(
            matched, ["sale_ref"], "sale_id", get_max_key(existing, "sale_id")
        )
        inserts = numbered.withColumn("added_in_load", lit(load_no)).select(
            *existing.columns
        )
        fact = existing.union(inserts)
        violations = {
            "sale_id is not unique": find_duplicate_keys(fact, ["sale_id"]),
            "a key is in no dimension": find_foreign_key_violations(
                Star(dimensions, fact)
            ),
        }
        run_in_parallel(
            self.spark,
            lambda message: require_no_violations(message, violations[message]),
            violations,
        )
        self._insert(FACT_TABLE, inserts)

    @staging_scope()
    def _append_names(self, dimension: Dimension, df: DataFrame, load_no: int) -> None:
        self._create(dimension.table, dimension.schema)
        existing = self.table(dimension.table)
        natural_key = dimension.natural_id
        new_members = (
            df.select(natural_key)
            .dropna()
            .distinct()
            .join(existing, natural_key, "left_anti")
        )
        keyed = with_row_number(
            new_members,
            [natural_key],
            dimension.key,
            get_max_key(existing, dimension.key),
        )
        self._insert(dimension.table, keyed.withColumn("added_in_load", lit(load_no)))

    def _create(self, name: str, schema: StructType) -> None:
        create_table(
            self.spark, f"{self.namespace}.{name}", schema, f"{self.location}/{name}"
        )

    def _insert(self, name: str, df: DataFrame) -> None:
        df.select(*self.table(name).columns).write.insertInto(
            f"{self.namespace}.{name}"
        )
