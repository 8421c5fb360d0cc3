"""Dimension audits: candidate members, attribute conflicts, merge previews and surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
)

from starlot.functions.sales import model_category, explode_dimensions
from starlot.operators.dedupe import latest_per_key
from starlot.operators.dimensions import (
    get_max_key,
    extract_members,
    assign_surrogate_keys,
)
from starlot.operators.joins import union_all
from starlot.parallel import run_in_parallel
from starlot.star import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    MODEL,
    ROW_ORDER,
    SELLERS,
    Dimension,
    Star,
)

# Sales columns that should be functionally dependent on each dimension's natural key.
DEPENDENT_COLUMNS = {
    BRANCH: ["branch_name"],
    DEALER: ["dealer_name"],
    MODEL: ["product_name"],
    DATE: DATE.attributes,
}


def label(dimension: Dimension) -> Column:
    """Return the dimension's label column: the seller name, the model category or null."""
    if dimension in SELLERS:
        return col(dimension.name_column)
    return model_category() if dimension == MODEL else lit(None).cast("string")


def get_candidate_members(sales: DataFrame) -> DataFrame:
    """Return the distinct (natural key, label) pairs for each dimension, including nulls."""
    return sales.select(explode_dimensions(DIMENSIONS, label=label)).distinct()


def find_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Find natural keys with conflicting `DEPENDENT_COLUMNS`, treating null as a distinct value.

    `minority_rows` counts the rows that differ from the key's most frequent value.
    """
    variants = union_all(
        sales.filter(isnotnull(dimension.natural_id))
        .groupBy(dimension.natural_id, *columns)
        .agg(count("*").alias("copies"))
        .select(explode_dimensions([dimension]), "copies")
        for dimension, columns in DEPENDENT_COLUMNS.items()
    )
    return (
        variants.groupBy("dimension", "natural_id")
        .agg(
            count("*").alias("variant_count"),
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - F.max("copies")).alias("minority_rows"),
        )
        .filter(col("variant_count") > 1)
    )


def detect_seller_changes(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Classify each branch and dealer as 'new', 'changed', 'unchanged' or 'absent' from sales."""
    return union_all(
        _detect_dimension_changes(sales, dimensions[dim], dim) for dim in SELLERS
    )


def preview_surrogate_keys(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Map each natural key in sales to its existing or, if `is_new`, proposed `surrogate_key`."""
    return union_all(
        run_in_parallel(
            sales.sparkSession,
            lambda dim: _preview_dimension_keys(sales, dimensions[dim], dim),
            dimensions,
        )
    )


def simulate_seller_merges(sales: DataFrame) -> DataFrame:
    """Count the members that merging each batch in order would insert, update or leave unchanged.

    This is a dry run: members are deduplicated to one row per batch, and a running maximum over
    those few rows gives each member's name before and after each batch.
    """
    seller_names = sales.select(explode_dimensions(SELLERS, name=label), *ROW_ORDER)
    latest_per_batch = latest_per_key(
        seller_names, ["dimension", "natural_id", "batch_no"], ROW_ORDER
    )

    incoming_version = struct(*ROW_ORDER, "name")
    member_window = Window.partitionBy("dimension", "natural_id").orderBy("batch_no")
    prior_version = F.max(incoming_version).over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merge_action = (
        when(isnull("natural_id"), "no_member")
        .when(isnull("held"), "inserted")
        .when(
            (incoming_version > col("held")) & ~equal_null("name", "held.name"),
            "updated",
        )
        .otherwise("unchanged")
    )
    action_counts = [
        count_if(merge_action == action).alias(f"{action}_members")
        for action in ("inserted", "updated", "unchanged")
    ]
    cumulative_window = Window.partitionBy("dimension").orderBy("batch_no")
    return (
        latest_per_batch.withColumn("held", prior_version)
        .groupBy("dimension", "batch_no")
        .agg(*action_counts)
        .withColumn("member_count", F.sum("inserted_members").over(cumulative_window))
    )


def audit_surrogate_keys(star: Star) -> DataFrame:
    """Report each dimension's key range, next key, gap count and unreferenced member count."""
    return union_all(_audit_dimension_keys(star, dim) for dim in star.dimensions)


def _detect_dimension_changes(
    sales: DataFrame, stored_members: DataFrame, dimension: Dimension
) -> DataFrame:
    incoming = extract_members(sales, dimension).toDF("natural_id", "incoming_name")
    existing = stored_members.select(*dimension.schema.names).toDF(
        "surrogate_key", "natural_id", "stored_name"
    )
    change_kind = (
        when(isnull("surrogate_key"), "new")
        .when(isnull("is_offered"), "absent")
        .when(equal_null("stored_name", "incoming_name"), "unchanged")
        .otherwise("changed")
    )
    return existing.join(
        incoming.withColumn("is_offered", lit(True)), "natural_id", "full"
    ).select(
        lit(dimension.name).alias("dimension"),
        "natural_id",
        "surrogate_key",
        "stored_name",
        "incoming_name",
        change_kind.alias("change_kind"),
    )


def _preview_dimension_keys(
    sales: DataFrame, stored_members: DataFrame, dimension: Dimension
) -> DataFrame:
    key = dimension.key
    natural_id = dimension.natural_id
    incoming_ids = sales.select(natural_id).dropna().distinct()
    ids_with_keys = incoming_ids.join(
        stored_members.select(key, natural_id), natural_id, "left"
    )
    max_key = get_max_key(stored_members, key)
    return assign_surrogate_keys(ids_with_keys, dimension, max_key).select(
        explode_dimensions([dimension]),
        col(key).alias("surrogate_key"),
        (col(key) > max_key).alias("is_new"),
    )


def _audit_dimension_keys(star: Star, dimension: Dimension) -> DataFrame:
    key = col(dimension.key)
    member_keys = star.dimensions[dimension].select(key)
    keys_with_successor = member_keys.select(
        try_subtract(key, lit(1)).alias(dimension.key), lit(True).alias("followed")
    )
    referenced_keys = star.fact.select(key).distinct().withColumn("used", lit(True))
    # Subtract 1 because the maximum key has no successor but does not start a gap.
    gap_count = greatest(count_if(isnull("followed")) - 1, lit(0))
    return (
        member_keys.join(keys_with_successor, dimension.key, "left")
        .join(referenced_keys, dimension.key, "left")
        .agg(
            lit(dimension.name).alias("dimension"),
            count("*").alias("member_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            (coalesce(F.max(key), lit(0)) + 1).alias("next_key"),
            gap_count.alias("gap_count"),
            count_if(isnull("used")).alias("unused_members"),
        )
    )
