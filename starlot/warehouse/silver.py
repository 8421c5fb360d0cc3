"""Full rebuilds of silver: from bronze, with or without cleansing, or from the partner feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from starlot.functions.dates import parse_date
from starlot.functions.numbers import parse_amount, parse_count
from starlot.functions.rules import violated_rule_names, not_null_rules
from starlot.functions.sales import sale_date, silver_columns
from starlot.functions.text import clean_id
from starlot.operators.cleansing import normalize_text_columns, with_standard_names
from starlot.operators.dedupe import current_sales, current_stored_sales
from starlot.operators.joins import lookup_join
from starlot.operators.quality import (
    find_duplicate_keys,
    require_no_violations,
    require_row_counts_match,
)
from starlot.schemas import BRONZE_SALES_SCHEMA, SILVER_SALES_SCHEMA, TEXT, struct_of
from starlot.sources.folders import (
    QuarantineSplit,
    overwrite_folder,
    read_validated_folder,
    write_with_quarantine,
)
from starlot.star import (
    BRANCH,
    DATE,
    DEALER,
    MEASURES,
    MODEL,
    NAME_COLUMNS,
    NATURAL_IDS,
    Dimension,
)

FEED_SALE_COLUMNS = ("feed_id", "dealer_id", "product_name", "sale_date", *MEASURES)

_BRANCH_FACTS = struct_of(city=TEXT, sales_region=TEXT)
_DEALER_FACTS = struct_of(dealer_type=TEXT)
ENRICHED_SALES_SCHEMA = struct_of(SILVER_SALES_SCHEMA, _BRANCH_FACTS, _DEALER_FACTS)
ENRICHED_DIMENSIONS = (
    Dimension(BRANCH.name, struct_of(BRANCH.schema, _BRANCH_FACTS)),
    Dimension(DEALER.name, struct_of(DEALER.schema, _DEALER_FACTS)),
    MODEL,
    DATE,
)
QUARANTINED_SALES_SCHEMA = struct_of(missing_columns=TEXT, raw=BRONZE_SALES_SCHEMA)


@dataclass(frozen=True)
class SalesCleanser:
    """Cleanses sales and enriches them with branch and dealer master data."""

    branch_details: DataFrame
    dealer_details: DataFrame

    @staticmethod
    def tidied(sales: DataFrame) -> DataFrame:
        """Normalize whitespace in IDs and names, and uppercase the IDs."""
        return normalize_text_columns(
            sales, keep_case=NAME_COLUMNS, upper_case=NATURAL_IDS
        )

    def judged(self, bronze: DataFrame) -> DataFrame:
        """Return each sale's latest version in `ENRICHED_SALES_SCHEMA`, plus `missing_columns`.

        Sales missing an ID or measure also retain their original record in `raw`.
        """
        latest_sales = current_stored_sales(bronze).withColumn(
            "raw", struct(*BRONZE_SALES_SCHEMA.names)
        )
        # Null out `raw` for valid sales before the joins to avoid carrying a second copy of each.
        sales = (
            self.tidied(latest_sales)
            .withColumn(
                "missing_columns",
                violated_rule_names(not_null_rules(*NATURAL_IDS, *MEASURES)),
            )
            .withColumn("raw", when(col("missing_columns") != "", col("raw")))
        )
        for join_key, master_data in (
            (
                "branch_id",
                self.branch_details.select("branch_id", *_BRANCH_FACTS.names),
            ),
            (
                "dealer_id",
                self.dealer_details.select("dealer_id", *_DEALER_FACTS.names),
            ),
        ):
            require_no_violations(
                "the master data lists an id twice",
                find_duplicate_keys(master_data, [join_key]),
            )
            sales = lookup_join(
                sales, master_data, join_key, skewed_like=self.tidied(bronze)
            )
        return sales.withColumns(silver_columns())


def rebuild_silver(
    spark: SparkSession, bronze_folder: str, silver_folder: str
) -> DataFrame:
    """Overwrite silver with every bronze row and its derived columns, and read it back."""
    bronze = read_validated_folder(spark, bronze_folder, BRONZE_SALES_SCHEMA)
    return overwrite_folder(bronze.withColumns(silver_columns()), silver_folder)


def rebuild_cleansed_silver(
    spark: SparkSession, bronze_folder: str, silver_folder: str
) -> QuarantineSplit:
    """Overwrite silver with each sale's latest version, normalized and with a typed `sale_date`.

    Sales missing an ID or measure are quarantined with their `missing_columns`.
    """
    bronze = read_validated_folder(spark, bronze_folder, BRONZE_SALES_SCHEMA)
    sales = normalize_text_columns(
        current_sales(bronze),
        keep_case=["model_id", "date_id", *NAME_COLUMNS],
        upper_case=["branch_id", "dealer_id"],
    )
    missing_columns = violated_rule_names(not_null_rules(*NATURAL_IDS, *MEASURES))
    derived_columns = {
        "sale_date": sale_date(),
        **silver_columns(),
        "missing_columns": missing_columns,
    }
    split = write_with_quarantine(
        sales.withColumns(derived_columns), "missing_columns", silver_folder
    )
    require_row_counts_match("sales", bronze.select("sale_ref").distinct(), *split)
    return split


def load_feed(
    feed: DataFrame, aliases: DataFrame, silver_folder: str
) -> QuarantineSplit:
    """Deduplicate, parse and standardize partner feed messages, and write them to silver.

    Messages with a missing or unparseable dealer, date, revenue or unit count are quarantined with
    their `unusable_columns` and the original payload in `raw`.
    """
    parsed_columns = {
        "dealer_id": clean_id("dealer_id"),
        "sale_date": parse_date("sale_date_text"),
        "revenue": parse_amount("revenue_text"),
        "units_sold": parse_count("units_text"),
    }
    messages = (
        with_standard_names(feed.distinct(), "product_name", aliases)
        .withColumn("raw", struct(*feed.columns))
        .withColumns({**parsed_columns, "product_name": col("standard_name")})
        .withColumn(
            "unusable_columns", violated_rule_names(not_null_rules(*parsed_columns))
        )
        .withColumn("raw", when(col("unusable_columns") != "", col("raw")))
        .select(*FEED_SALE_COLUMNS, "unusable_columns", "raw")
    )
    split = write_with_quarantine(messages, "unusable_columns", silver_folder)
    require_row_counts_match("messages", feed.select("feed_id").distinct(), *split)
    return split
