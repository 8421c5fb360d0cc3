"""Export a star schema as standard catalog tables for downstream tools."""

from starlot.functions.sales import with_unit_price
from starlot.parallel import run_in_parallel
from starlot.sources.catalog import create_namespace, save_table
from starlot.star import FACT_TABLE, Star


def export_star(
    star: Star, namespace: str, location: str, table_format: str = "parquet"
) -> Star:
    """Create or overwrite five external tables under `location`, and read them from the catalog.

    `table_format` can be any format the session can write: 'parquet' and 'orc' are built in, while
    'delta' requires its package. The exported fact table also includes `revenue_per_unit_sold`,
    which gold does not store.
    """
    spark = star.fact.sparkSession
    tables = {dim.table: dim_df for dim, dim_df in star.dimensions.items()}
    tables[FACT_TABLE] = with_unit_price(star.fact)

    def export_table(name: str) -> None:
        save_table(
            tables[name], f"{namespace}.{name}", f"{location}/{name}", table_format
        )

    create_namespace(spark, namespace, location)
    run_in_parallel(spark, export_table, tables)
    exported = {name: spark.table(f"{namespace}.{name}") for name in tables}
    return Star(
        {dim: exported[dim.table] for dim in star.dimensions}, exported[FACT_TABLE]
    )
