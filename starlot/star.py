"""Star schema definition: four dimension tables and one sales fact table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starlot import schemas


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose columns are ordered as surrogate key, natural key, attributes."""

    name: str
    schema: StructType

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def natural_id(self) -> str:
        return self.schema.names[1]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[2:]

    @property
    def name_column(self) -> str:
        """The sales column that holds the branch or dealer name."""
        return f"{self.name}_name"


BRANCH = Dimension("branch", schemas.DIM_BRANCH_SCHEMA)
DEALER = Dimension("dealer", schemas.DIM_DEALER_SCHEMA)
MODEL = Dimension("model", schemas.DIM_MODEL_SCHEMA)
DATE = Dimension("date", schemas.DIM_DATE_SCHEMA)

DIMENSIONS = (BRANCH, DEALER, MODEL, DATE)
# Slowly changing dimensions: their members can be renamed over time.
SELLERS = (BRANCH, DEALER)

FACT_TABLE = "fact_sales"
NATURAL_IDS = tuple(dimension.natural_id for dimension in DIMENSIONS)
# The fact grain is the combination of the four surrogate keys, compared with null-safe equality.
GRAIN = tuple(dimension.key for dimension in DIMENSIONS)
MEASURES = ("revenue", "units_sold")
NAME_COLUMNS = ("branch_name", "dealer_name", "product_name")

# Sort keys for picking the latest version of a sale and the latest row of a dimension member.
# The highest value takes precedence.
VERSION_ORDER = ("modified_at", "batch_no")
ROW_ORDER = (*VERSION_ORDER, "sale_ref")
# When rows have no modification timestamp, a member's name comes from its latest sale.
DATE_ORDER = ("sale_year", "sale_month", "sale_day")


@dataclass(frozen=True)
class Star:
    """The five tables of the star schema, as DataFrames."""

    dimensions: Mapping[Dimension, DataFrame]
    fact: DataFrame
