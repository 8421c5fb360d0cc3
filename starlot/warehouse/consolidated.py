"""Consolidate typed database sales and the untyped partner feed into one star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_json, when
from pyspark.sql.types import DecimalType

from starlot import schemas
from starlot.functions.dates import parse_date
from starlot.functions.numbers import parse_amount, parse_count
from starlot.functions.rules import violated_rule_names, not_null_rules
from starlot.functions.sales import measure_sums, sale_date
from starlot.functions.text import clean_id
from starlot.operators.dedupe import current_sales
from starlot.operators.dimensions import get_max_key
from starlot.operators.joins import union_all
from starlot.operators.ordering import with_row_number
from starlot.operators.quality import require_no_violations
from starlot.operators.star_join import resolve_surrogate_keys
from starlot.parallel import run_in_parallel
from starlot.schemas import BIGINT, FACT_KEYS_SCHEMA, MONEY, TEXT, struct_of
from starlot.sources.catalog import create_namespace
from starlot.sources.folders import (
    QuarantineSplit,
    overwrite_folder,
    write_with_quarantine,
)
from starlot.sources.partitioned import PartitionedTable
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import VersionedTable
from starlot.star import (
    BRANCH,
    DATE,
    DEALER,
    FACT_TABLE,
    GRAIN,
    MEASURES,
    MODEL,
    Dimension,
    Star,
)

DATABASE, FEED = "database", "feed"

# The feed has no date codes, so the conformed date dimension is keyed on calendar date.
CONFORMED_DIMENSIONS = (
    *(Dimension(dim.name, dim.schema[:2]) for dim in (BRANCH, DEALER, MODEL)),
    Dimension(DATE.name, struct_of(dim_date_key=BIGINT, sale_date=schemas.DATE)),
)
CONFORMED_IDS = [dim.natural_id for dim in CONFORMED_DIMENSIONS]
CONSOLIDATED_FACT_SCHEMA = struct_of(
    FACT_KEYS_SCHEMA,
    origin=TEXT,
    sale_count=BIGINT,
    revenue=DecimalType(28, 2),
    units_sold=BIGINT,
)


class ConsolidatedWarehouse:
    """A warehouse with per-source bronze, one typed silver table and a `<prefix>gold` star schema."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.namespace = namespace = f"{prefix}gold"
        self.dimensions = {
            dim: VersionedTable(
                spark,
                f"{root}/gold/{dim.table}",
                dim.schema,
                f"{namespace}.{dim.table}",
            )
            for dim in CONFORMED_DIMENSIONS
        }
        self.fact = PartitionedTable(
            spark,
            f"{root}/gold/{FACT_TABLE}",
            CONSOLIDATED_FACT_SCHEMA,
            DATE.key,
            f"{namespace}.{FACT_TABLE}",
        )

    @staging_scope()
    def load(self, sales_df: DataFrame, feed_df: DataFrame) -> QuarantineSplit:
        """Fully refresh all layers from both sources, preserving existing surrogate keys.

        Only the latest version of each sale is used, and feed messages are deduplicated. Records
        without a valid dealer, date, revenue or unit count are quarantined with a `reason` and the
        source row as JSON in `raw`. The fact table is published only if its sale counts plus the
        quarantined rows reconcile with each source. Returns the silver and quarantined rows.
        """
        create_namespace(self.spark, self.namespace, f"{self.root}/gold")
        sales_df = overwrite_folder(sales_df, f"{self.root}/bronze/{DATABASE}")
        feed_df = overwrite_folder(feed_df, f"{self.root}/bronze/{FEED}")
        silver = write_with_quarantine(
            _union_and_validate(sales_df, feed_df),
            "reason",
            f"{self.root}/silver/sales",
        )

        valid_df = silver.accepted.select("origin", *CONFORMED_IDS, *MEASURES)
        run_in_parallel(
            self.spark,
            lambda dim: self._add_members(dim, valid_df),
            CONFORMED_DIMENSIONS,
        )
        by_grain = resolve_surrogate_keys(valid_df, self._read_dimensions()).groupBy(
            *GRAIN, "origin"
        )
        totals_df = stage(by_grain.agg(count("*").alias("sale_count"), *measure_sums()))
        _check_counts(sales_df, feed_df, totals_df, silver.rejected)
        self.fact.publish(totals_df)
        return silver

    def read(self) -> Star:
        """Read the star schema tables from the catalog."""
        return Star(self._read_dimensions(), self.spark.table(self.fact.name))

    def _read_dimensions(self) -> dict[Dimension, DataFrame]:
        return {
            dim: self.spark.table(table.name) for dim, table in self.dimensions.items()
        }

    @staging_scope()
    def _add_members(self, dimension: Dimension, sales_df: DataFrame) -> None:
        table = self.dimensions[dimension]
        natural_key = dimension.natural_id
        existing_df = table.read()
        new_members_df = (
            sales_df.select(natural_key)
            .dropna()
            .distinct()
            .join(existing_df, natural_key, "left_anti")
        )
        keyed_df = with_row_number(
            new_members_df,
            [natural_key],
            dimension.key,
            get_max_key(existing_df, dimension.key),
        )
        table.publish(existing_df.unionByName(keyed_df))


def _union_and_validate(sales_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Union both sources under one typed schema, listing any validation failures in `reason`."""

    def conform_and_validate(
        df: DataFrame, origin: str, id_column: str, **columns: Column
    ) -> DataFrame:
        natural_keys = [
            clean_id(dim.natural_id).alias(dim.natural_id)
            for dim in (BRANCH, DEALER, MODEL)
        ]
        conformed_df = df.select(
            lit(origin).alias("origin"),
            col(id_column).alias("origin_ref"),
            *natural_keys,
            *(column.alias(name) for name, column in columns.items()),
            struct("*").alias("raw"),
        )
        validated_df = conformed_df.withColumn(
            "reason", violated_rule_names(not_null_rules("dealer_id", *columns))
        )
        return validated_df.withColumn("raw", when(col("reason") != "", to_json("raw")))

    database_sales_df = conform_and_validate(
        current_sales(sales_df),
        DATABASE,
        "sale_ref",
        sale_date=sale_date(),
        revenue=col("revenue").cast(MONEY),
        units_sold=col("units_sold"),
    )
    feed_sales_df = conform_and_validate(
        feed_df.distinct(),
        FEED,
        "feed_id",
        sale_date=parse_date("sale_date_text"),
        revenue=parse_amount("revenue_text"),
        units_sold=parse_count("units_text"),
    )
    return database_sales_df.unionByName(feed_sales_df)


def _check_counts(
    sales_df: DataFrame, feed_df: DataFrame, fact: DataFrame, rejected_df: DataFrame
) -> None:
    def count_expected(df: DataFrame, id_column: str, origin: str) -> DataFrame:
        return df.agg(
            lit(origin).alias("origin"), count_distinct(id_column).alias("missing")
        )

    signed_counts_df = union_all(
        [
            count_expected(sales_df, "sale_ref", DATABASE),
            count_expected(feed_df, "feed_id", FEED),
            fact.select("origin", (-col("sale_count")).alias("missing")),
            rejected_df.select("origin", lit(-1).alias("missing")),
        ]
    )
    count_diffs_df = signed_counts_df.groupBy("origin").agg(
        F.sum("missing").alias("missing")
    )
    require_no_violations(
        "sales are unaccounted for", count_diffs_df.filter(col("missing") != 0)
    )
