"""Jobs for the four dimensions: initial load, SCD Type 1 merges, calendar and change audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from starlot.functions.sales import explode_dimensions
from starlot.operators.dedupe import current_sales
from starlot.operators.dimensions import resolve_dates_by_majority
from starlot.operators.joins import union_all
from starlot.operators.ordering import with_row_number
from starlot.reports import dealers, dimension_audits
from starlot.sources.folders import overwrite_folder
from starlot.sources.inputs import (
    read_deliveries,
    read_sales,
    read_stored_dimensions,
    stored_star_paths,
)
from starlot.sources.scratch import create_workspace
from starlot.star import BRANCH, DATE, DEALER, MODEL, Dimension
from starlot.warehouse.gold import GoldStar, merge_dimension
from starlot.warehouse.named import (
    BRANCH_NAME_DIMENSION,
    DEALER_NAME_DIMENSION,
    NameKeyedStar,
)


def dims_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four dimensions from scratch, keyed from 1 in id order, and list their members.

    A member's `label` is its latest name, its model category or, for a date, null.
    """
    gold = _create_empty_gold(spark)
    gold.merge_dimensions(read_sales(spark, data_dir))
    return union_all(
        members.select(
            explode_dimensions([dimension]),
            col(dimension.key).alias("surrogate_key"),
            dimension_audits.label(dimension).alias("label"),
        )
        for dimension, members in gold.read_dimensions().items()
    )


def dim_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert branches into the stored dimension, taking the latest name and keeping existing keys.

    Keys for new ids continue from the maximum stored key. Returns the full dimension.
    """
    return _merge_dimension_twice(spark, data_dir, BRANCH)


def dim_dealer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert dealers into the stored dimension, taking the latest name and keeping existing keys.

    Keys for new ids continue from the maximum stored key. Returns the full dimension.
    """
    return _merge_dimension_twice(spark, data_dir, DEALER)


def dim_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert models into the stored dimension, deriving category and name from the id.

    Derived values overwrite manually entered ones. Returns the full dimension.
    """
    return _merge_dimension_twice(spark, data_dir, MODEL)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new date codes into the stored dimension, and return all codes with their keys.

    Each code becomes one member, even if it is malformed or its rows have conflicting dates.
    """
    return _merge_dimension_twice(spark, data_dir, DATE).select(
        DATE.key, DATE.natural_id
    )


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, resolving day, month and year by majority vote of current sales.

    Only valid dates count towards `votes`, and ties are broken by the earliest date.
    """
    sales = current_sales(read_sales(spark, data_dir), "date_id", *DATE.attributes)
    calendar = resolve_dates_by_majority(sales.filter(isnotnull("date_id")))
    dim_date = with_row_number(calendar, ["date_id"], DATE.key).select(
        DATE.key, *calendar.columns
    )
    return overwrite_folder(dim_date, create_workspace(spark) / f"gold/{DATE.table}")


def name_dims_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate name-keyed branch and dealer dimensions in two loads, appending only new names.

    Returns one row per name, with its `member_key` and the load that added it.
    """
    workspace = create_workspace(spark)
    seller_dims = (BRANCH_NAME_DIMENSION, DEALER_NAME_DIMENSION)
    star = NameKeyedStar(spark, workspace / "gold", f"{workspace.prefix}gold")
    initial_sales, _ = read_deliveries(spark, data_dir)
    star.append_names(seller_dims, initial_sales, load_no=1)
    star.append_names(seller_dims, read_sales(spark, data_dir), load_no=2)
    return union_all(
        star.table(dim.table).select(
            lit(dim.name).alias("dimension"),
            col(dim.natural_id).alias("member_name"),
            col(dim.key).alias("member_key"),
            "added_in_load",
        )
        for dim in seller_dims
    )


def dim_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct id and label pairs in the sales, before conflict resolution.

    An id with two names produces two rows, and null ids are included.
    """
    return dimension_audits.get_candidate_members(read_sales(spark, data_dir))


def dim_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the branch and dealer merges, classifying ids as new, renamed, unchanged or absent.

    Returns one row per id in the dimension or the sales, with both names. Nothing is written.
    """
    stored_dims = read_stored_dimensions(spark, data_dir)
    return dimension_audits.detect_seller_changes(
        read_sales(spark, data_dir), stored_dims
    )


def dim_key_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that each id in the sales has, or would get in the next merge."""
    stored_dims = read_stored_dimensions(spark, data_dir)
    return dimension_audits.preview_surrogate_keys(
        read_sales(spark, data_dir), stored_dims
    )


def dim_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's inserts and updates for the branch and dealer dimensions.

    Returns one row per dimension and batch, simulating in-order merges into empty dimensions.
    """
    return dimension_audits.simulate_seller_merges(read_sales(spark, data_dir))


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the SCD Type 2 history of the dealer names that Type 1 merges overwrite.

    Returns one row per validity interval of a name; `valid_to` is null for the current name.
    """
    return dealers.build_name_history(read_sales(spark, data_dir))


def _create_empty_gold(spark: SparkSession) -> GoldStar:
    workspace = create_workspace(spark)
    gold = GoldStar(spark, workspace / "gold", f"{workspace.prefix}gold")
    gold.register()
    return gold


def _merge_dimension_twice(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Return the stored dimension after running the same merge twice, which must be idempotent."""
    table = _create_empty_gold(spark).dimensions[dimension]
    table.adopt(stored_star_paths(data_dir)[dimension.table])
    for _ in range(2):
        merge_dimension(table, dimension, read_sales(spark, data_dir))
    return spark.table(table.name)
