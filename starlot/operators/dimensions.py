"""Dimension member extraction and SCD Type 1 merges, with dense, deterministic surrogate keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starlot.functions.dates import utc_literal
from starlot.functions.sales import (
    date_parts,
    model_parts,
    explode_dimensions,
    sale_date,
)
from starlot.operators.dedupe import latest_per_key
from starlot.operators.ordering import with_row_number
from starlot.schemas import BRONZE_SALES_SCHEMA
from starlot.sources.scratch import stage
from starlot.star import DATE, MODEL, ROW_ORDER, Dimension

# Number of low bits of `batch_no` and `sale_ref` that fit in a decimal alongside the timestamp.
_BATCH_BITS, _REF_BITS = 14, 48
_RANKS_PER_MICROSECOND = 1 << (_BATCH_BITS + _REF_BITS)


def with_row_order(dimension: Dimension) -> Dimension:
    """Extend a seller dimension with the `ROW_ORDER` columns of each name's source row.

    Increments can then be loaded in any order, because late-arriving older rows are ignored.
    """
    key, natural_id, *attributes = dimension.schema.fields
    order_fields = [BRONZE_SALES_SCHEMA[column] for column in ROW_ORDER]
    return Dimension(
        dimension.name, StructType([key, natural_id, *order_fields, *attributes])
    )


def extract_members(
    sales: DataFrame, dimension: Dimension, order_by: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Return exactly one row of attributes for each non-null natural id in the sales.

    Sellers take the name from their latest row by `order_by`, models parse their attributes from
    the id, and date codes take their most frequent date.
    """
    sales = sales.filter(isnotnull(dimension.natural_id))
    columns = [dimension.natural_id, *dimension.attributes]
    if dimension == MODEL:
        members = sales.select("model_id").distinct().withColumns(model_parts())
    elif dimension == DATE:
        members = resolve_dates_by_majority(sales)
    else:
        projected = sales.select(*dict.fromkeys([*columns, *order_by]))
        members = latest_per_key(projected, [dimension.natural_id], order_by)
    return members.select(*columns)


def extract_members_single_pass(
    sales: DataFrame, dimensions: Sequence[Dimension], ignore_null_names: bool = False
) -> list[DataFrame]:
    """Compute `extract_members` for every dimension in a single scan, for large inputs.

    With `ignore_null_names`, sellers take their latest non-null name.
    Seller attributes must be strings.
    """

    def get_date_candidate(dim: Dimension) -> Column:
        return struct(*DATE.attributes) if dim == DATE else lit(None)

    def restrict_to_sellers(
        build_column: Callable[[Dimension], Column],
    ) -> Callable[[Dimension], Column]:
        return lambda dim: lit(None) if dim in (MODEL, DATE) else build_column(dim)

    candidates = explode_dimensions(
        dimensions,
        date=get_date_candidate,
        counts=restrict_to_sellers(
            lambda dim: isnotnull(dim.name_column) | (not ignore_null_names)
        ),
        texts=restrict_to_sellers(lambda dim: array(*dim.attributes)),
        band=restrict_to_sellers(lambda _: col("_band")),
        rank=restrict_to_sellers(lambda _: col("_rank")),
    )
    # Deduplicate with a hash aggregation first, so that only distinct candidates are sorted.
    distinct_candidates = (
        sales.withColumns(_packed_row_order())
        .select(candidates)
        .filter(isnotnull("natural_id"))
        .groupBy("dimension", "natural_id", "date", "counts", "texts", "band")
        .agg(F.max("rank").alias("rank"), count("date").alias("row_count"))
    )
    latest = F.max(struct("counts", *_unpacked_row_order("band", "rank"), "texts"))
    hash_prefix = F.hash("natural_id").alias("lead")
    aggregated = stage(
        distinct_candidates.groupBy(hash_prefix, "dimension", "natural_id", "date").agg(
            latest["texts"].alias("texts"), F.sum("row_count").alias("row_count")
        )
    )

    def select_members(dim: Dimension) -> DataFrame:
        dim_rows = aggregated.filter(col("dimension") == dim.name)
        dim_rows = dim_rows.withColumnRenamed("natural_id", dim.natural_id)
        if dim == DATE:
            return _select_majority_dates(
                dim_rows.select("date_id", "date.*", "row_count")
            )
        attributes = {
            name: col("texts")[index] for index, name in enumerate(dim.attributes)
        }
        return dim_rows.withColumns(model_parts() if dim == MODEL else attributes)

    return [
        select_members(dim).select(dim.natural_id, *dim.attributes)
        for dim in dimensions
    ]


def _packed_row_order() -> dict[str, Column]:
    """Pack `ROW_ORDER` into a numeric `_rank` that preserves the order within each `_band`.

    Spark uses a hash aggregation for the max of a number, but sorts all rows for that of a struct.
    The band holds what does not fit in the number: null indicators and high bits that rarely vary.
    """

    def get_low_bits(column: str, num_bits: int) -> Column:
        return coalesce(column, lit(0)).cast("bigint").bitwiseAND((1 << num_bits) - 1)

    epoch_seconds = (col("modified_at") - utc_literal("1970-01-01")).cast(
        "decimal(19, 6)"
    )
    epoch_micros = coalesce(epoch_seconds * 1_000_000, lit(0)).cast("decimal(19, 0)")
    batch = get_low_bits("batch_no", _BATCH_BITS)
    ref = get_low_bits("sale_ref", _REF_BITS)
    band = struct(
        isnotnull("modified_at").alias("timed"),
        shiftright("batch_no", _BATCH_BITS).alias("batch"),
        shiftright("sale_ref", _REF_BITS).alias("ref"),
    )
    rank = epoch_micros * _RANKS_PER_MICROSECOND + (shiftleft(batch, _REF_BITS) + ref)
    return {"_band": band, "_rank": rank}


def _unpacked_row_order(band: str, rank: str) -> list[Column]:
    """Unpack a band and rank into sort columns that preserve `ROW_ORDER` across all bands."""
    high_bits = col(band)
    low_bits = pmod(rank, _RANKS_PER_MICROSECOND).cast("bigint")
    time = col(rank) - low_bits
    batch = shiftright(low_bits, _REF_BITS)
    return [
        high_bits["timed"],
        time,
        high_bits["batch"],
        batch,
        high_bits["ref"],
        low_bits,
    ]


def resolve_dates_by_majority(sales: DataFrame) -> DataFrame:
    """Return the most frequent valid date for each date code, choosing the earliest on ties.

    `votes` is the number of rows with that date, and `sale_count` is the total for the code.
    """
    date_counts = sales.groupBy("date_id", *DATE.attributes).agg(
        count("*").alias("row_count")
    )
    return _select_majority_dates(date_counts)


def _select_majority_dates(date_counts: DataFrame) -> DataFrame:
    date_counts = date_counts.withColumn("sale_date", sale_date())
    votes = when(isnotnull("sale_date"), col("row_count")).otherwise(0)
    majority_dates = date_counts.groupBy("date_id").agg(
        min_by("sale_date", struct(-votes, "sale_date")).alias("sale_date"),
        F.max(votes).alias("votes"),
        F.sum("row_count").alias("sale_count"),
    )
    return majority_dates.withColumns(date_parts("sale_date")).select(
        "date_id", *DATE.attributes, "votes", "sale_count"
    )


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum key value, or 0 if there is none."""
    max_row = rows.select(key).dropna().orderBy(desc(key)).first()
    return 0 if max_row is None else max_row[key]


def compute_dimension_changes(
    stored: DataFrame, members: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    """Return the SCD Type 1 upserts: changed members with their existing keys, and new members."""
    key = dimension.key
    natural_id = dimension.natural_id
    attributes = struct(*dimension.attributes)
    changed = (
        members.select(natural_id, attributes.alias("incoming"))
        .join(
            stored.select(natural_id, key, attributes.alias("stored")),
            natural_id,
            "left",
        )
        .filter(isnull(key) | _should_update(dimension, col("incoming"), col("stored")))
        .select(key, natural_id, "incoming.*")
    )
    return assign_surrogate_keys(changed, dimension, last_key)


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    """Assign sequential surrogate keys after `last_key` to members that have none.

    Keys are assigned in natural id order, so the result is deterministic.
    """
    order_by = [asc_nulls_first(dimension.key), dimension.natural_id]
    numbered = with_row_number(members, order_by, "_issued", last_key)
    return numbered.withColumn(dimension.key, coalesce(dimension.key, "_issued")).drop(
        "_issued"
    )


def _should_update(dimension: Dimension, incoming: Column, stored: Column) -> Column:
    if dimension == DATE:
        # A code's date is immutable: a few dirty rows in a small increment must not overwrite it.
        return stored["sale_year"].isNull() & incoming["sale_year"].isNotNull()
    if tuple(dimension.attributes[: len(ROW_ORDER)]) == ROW_ORDER:
        return incoming > stored
    return incoming != stored
