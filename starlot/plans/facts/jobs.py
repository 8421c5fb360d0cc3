"""Fact table jobs: initial load, upserts, additive merges, backfill, identity keys, migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starlot.functions.sales import with_unit_price
from starlot.operators.dedupe import current_sales, latest_per_key
from starlot.operators.facts import (
    compare_grains,
    filter_changed_grains,
    assign_sale_ids,
)
from starlot.operators.star_join import (
    get_keyed_current_sales,
    resolve_surrogate_keys,
    with_dimension_attributes,
)
from starlot.schemas import DOUBLE, FACT_KEYS_SCHEMA, INT, struct_of
from starlot.sources.folders import overwrite_folder, query_folders
from starlot.sources.inputs import (
    INITIAL_BATCH,
    input_path,
    read_input,
    read_sales,
    read_stored_star,
    stored_star_paths,
)
from starlot.sources.scratch import create_workspace, stage
from starlot.star import DATE, DIMENSIONS, MEASURES, NATURAL_IDS, VERSION_ORDER
from starlot.warehouse.export import export_star
from starlot.warehouse.gold import GoldStar, add_to_fact, merge_fact
from starlot.warehouse.named import NameKeyedStar
from starlot.warehouse.rekeying import RekeyedStar
from starlot.warehouse.yearly import YearlyFact

# Schema of the transaction fact table: one row per sale rather than one per grain.
SALE_LINES_SCHEMA = struct_of(
    struct_of(revenue=INT, units_sold=INT, revenue_per_unit_sold=DOUBLE),
    FACT_KEYS_SCHEMA,
)


def fact_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a fact table with one row per sale; ids with no dimension match get a null key.

    The stored dimensions are not updated, and sales are not aggregated by grain.
    """
    return _load_sale_lines(spark, data_dir, how="left")


def fact_matched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a fact table without null keys, using only sales that match all four dimensions."""
    return _load_sale_lines(spark, data_dir, how="inner")


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales into the stored fact, replacing matched grains; run twice to show idempotency.

    Returns the full fact table. Rows of other grains are unchanged, including duplicates.
    """
    gold = _load_stored_gold(spark, data_dir)
    sales = stage(
        get_keyed_current_sales(read_sales(spark, data_dir), gold.read_dimensions())
    )
    for _ in range(2):
        merge_fact(gold.fact, sales)
    return with_unit_price(gold.fact.read())


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact merge: the grains it would insert or update, with old and new measures.

    A grain with multiple stored rows counts as an update even if its totals are unchanged.
    """
    star = read_stored_star(spark, data_dir)
    sales = get_keyed_current_sales(read_sales(spark, data_dir), star.dimensions)
    return filter_changed_grains(compare_grains(star.fact, sales))


def fact_additive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sales first seen after the initial load to the stored totals, exactly once.

    The batch is submitted twice with the same `delivery_id` to simulate a retry after a crash.
    """
    gold = _load_stored_gold(spark, data_dir)
    raw_sales = read_sales(spark, data_dir).select(
        "sale_ref", *VERSION_ORDER, *NATURAL_IDS, *MEASURES
    )
    sales = latest_per_key(
        raw_sales, ["sale_ref"], VERSION_ORDER, first_batch=F.min("batch_no")
    )
    new_sales = sales.filter(col("first_batch") > INITIAL_BATCH).select(
        *NATURAL_IDS, *MEASURES
    )
    batch = resolve_surrogate_keys(
        new_sales, gold.read_dimensions(), skewed_like=raw_sales
    )
    for _ in range(2):
        add_to_fact(gold.fact, batch, delivery_id=f"after-batch-{INITIAL_BATCH}")
    return with_unit_price(gold.fact.read())


def fact_year_refresh(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Partition the fact table by year and backfill one year, leaving the others unchanged.

    The partition is overwritten with that year's aggregated sales. Returns the full fact table.
    """
    star = read_stored_star(spark, data_dir)
    raw_sales = read_sales(spark, data_dir)
    fact = YearlyFact(
        create_workspace(spark) / "gold/fact_sales", star.dimensions[DATE]
    )
    fact.create(star.fact)
    sales = fact.sales_of(year, current_sales(raw_sales, *NATURAL_IDS, *MEASURES))
    fact.refresh(
        year, resolve_surrogate_keys(sales, star.dimensions, skewed_like=raw_sales)
    )
    return fact.read()


def fact_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic `sale_id` to every stored fact row and write the result.

    Ids are ordered by the date, branch, dealer and model keys, then by the measures, nulls first.
    """
    fact = read_input(spark, data_dir, "stored_fact")
    row_position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    fact_with_ids = assign_sale_ids(fact, tie_breaker=row_position_hash)
    return overwrite_folder(fact_with_ids, create_workspace(spark) / "gold/fact_sales")


def identity_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a name-keyed star schema whose fact has an identity column and only fully matched sales.

    Returns the fact table, with `sale_id` assigned sequentially from 1 in sale number order.
    """
    workspace = create_workspace(spark)
    star = NameKeyedStar(spark, workspace / "gold", f"{workspace.prefix}gold")
    columns = [
        "sale_ref",
        "branch_name",
        "dealer_name",
        "model_id",
        "date_id",
        *MEASURES,
    ]
    star.load_sales(current_sales(read_sales(spark, data_dir), *columns), load_no=1)
    return star.table("fact_sales").drop("added_in_load")


def star_rekey_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored star schema from sparse to dense keys, and return the rewritten fact.

    Fact rows still reference the same dimension members. Orphaned foreign keys become null.
    """
    rekeyed = RekeyedStar(spark, create_workspace(spark) / "gold")
    rekeyed.publish(read_stored_star(spark, data_dir))
    return rekeyed.read().fact


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalized table partitioned by year, for reporting tools.

    All fact rows are included; an orphaned foreign key gives nulls for that dimension.
    """
    dimension_cols = [
        name for dim in DIMENSIONS for name in (dim.natural_id, *dim.attributes)
    ]
    enriched = with_dimension_attributes(_load_stored_gold(spark, data_dir).read())
    denormalized = with_unit_price(enriched.select(*dimension_cols, *MEASURES))
    return overwrite_folder(
        denormalized, create_workspace(spark) / "extract", partition_by="sale_year"
    )


def star_table_export(
    spark: SparkSession, data_dir: str, table_format: str = "orc"
) -> DataFrame:
    """Export the star schema as five catalog tables in `table_format`, and return the fact."""
    star = read_stored_star(spark, data_dir)
    workspace = create_workspace(spark)
    return export_star(
        star, f"{workspace.prefix}export", workspace / "export", table_format
    ).fact


def _load_stored_gold(spark: SparkSession, data_dir: str) -> GoldStar:
    workspace = create_workspace(spark)
    gold = GoldStar(spark, workspace / "gold", f"{workspace.prefix}gold")
    gold.adopt(stored_star_paths(data_dir))
    return gold


def _load_sale_lines(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    gold = _load_stored_gold(spark, data_dir)
    silver = query_folders(
        spark,
        "SELECT * FROM IDENTIFIER(:silver)",
        silver=input_path(data_dir, "car_sales"),
    )
    table = gold.table("fact_sale_lines", SALE_LINES_SCHEMA)
    table.publish(
        with_unit_price(get_keyed_current_sales(silver, gold.read_dimensions(), how))
    )
    return spark.table(table.name)
