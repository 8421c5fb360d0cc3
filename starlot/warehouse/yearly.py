"""A fact table partitioned by year, so a backfill rewrites only the affected partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starlot.functions.sales import measure_sums
from starlot.operators.joins import lookup_join
from starlot.schemas import FACT_SALES_SCHEMA, INT, struct_of
from starlot.sources.partitioned import PartitionedTable
from starlot.star import DATE, GRAIN

YEAR_COLUMN = "sale_year"
YEARLY_FACT_SCHEMA = struct_of(struct_of(sale_year=INT), FACT_SALES_SCHEMA)


class YearlyFact:
    """Fact table partitioned by the year looked up in the `dates` dimension (null if missing)."""

    def __init__(self, folder: str, dates: DataFrame):
        self.table = PartitionedTable(
            dates.sparkSession, folder, YEARLY_FACT_SCHEMA, YEAR_COLUMN
        )
        self.dates = dates
        self.years = dates.select(DATE.key, YEAR_COLUMN)

    def sales_of(self, year: int, sales: DataFrame) -> DataFrame:
        """Return sales whose date ID is in `year`; only these need surrogate keys for `refresh`."""
        date_ids = self.dates.filter(col(YEAR_COLUMN) == year).select(DATE.natural_id)
        return lookup_join(sales, date_ids, DATE.natural_id, "left_semi")

    def create(self, fact: DataFrame) -> None:
        """Write existing fact rows partitioned by year. The target table must not exist yet."""
        if self.table.exists():
            raise FileExistsError(self.table.location)
        years = {None, *self.table.keys_of(self.years)}
        self.table.rewrite(years, lambda _: lookup_join(fact, self.years, DATE.key))

    def refresh(self, year: int, sales: DataFrame) -> None:
        """Overwrite a year's partition with the totals of its keyed sales, even if there are none.

        The new partition is written beside the old one, which stays readable if the refresh fails.
        """
        year_sales = lookup_join(
            sales, self.years.filter(col(YEAR_COLUMN) == year), DATE.key, "inner"
        )
        self.table.rewrite(
            {year},
            lambda _: year_sales.groupBy(YEAR_COLUMN, *GRAIN).agg(*measure_sums()),
        )

    def read(self) -> DataFrame:
        """Return all fact rows, including the year column."""
        return self.table.read()
