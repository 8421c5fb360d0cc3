"""Dimension lookups that map between natural ids and surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.dedupe import current_sales
from starlot.operators.joins import lookup_join
from starlot.sizes import estimate_size_bytes, fits_broadcast
from starlot.sources.scratch import stage
from starlot.star import MEASURES, NATURAL_IDS, Dimension, Star

# Ids and keys compress better than names, so their size may be only this fraction of the estimate.
_MIN_KEY_FRACTION = 1 / 3


def resolve_surrogate_keys(
    sales: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace each natural id with the surrogate key of its dimension member.

    With `how="left"` a null or unmatched id gives a null key; with `"inner"` the sale is dropped.
    The join never fans out: if a dimension has duplicate ids, the minimum key is used.
    Hot keys are detected in `sales`; pass `skewed_like` as a proxy if it is expensive to compute.
    """
    skew_source = sales if skewed_like is None else skewed_like
    # Join small dimensions first, so any shuffle for a large one carries numeric keys, not strings.
    for dimension, members in sorted(
        dimensions.items(), key=lambda item: estimate_size_bytes(item[1])
    ):
        natural_id = dimension.natural_id
        key_lookup = members.groupBy(natural_id).agg(
            F.min(dimension.key).alias(dimension.key)
        )
        sales = lookup_join(
            sales,
            _stage_for_broadcast(key_lookup),
            natural_id,
            how,
            skewed_like=skew_source,
        ).drop(natural_id)
    return sales


def get_keyed_current_sales(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame], how: str = "left"
) -> DataFrame:
    """Return the measures and the four surrogate keys for the latest version of each sale."""
    latest_sales = current_sales(sales, *NATURAL_IDS, *MEASURES)
    return resolve_surrogate_keys(latest_sales, dimensions, how, skewed_like=sales)


def with_dimension_attributes(star: Star) -> DataFrame:
    """Join natural ids and dimension attributes to every fact row; unmatched keys give nulls."""
    fact = star.fact
    for dimension, members in star.dimensions.items():
        fact = lookup_join(fact, members, dimension.key, skewed_like=star.fact)
    return fact


def with_natural_ids(star: Star) -> DataFrame:
    """Join only natural ids to the fact; these may fit a broadcast when full dimensions do not."""
    id_lookups = {
        dimension: _stage_for_broadcast(
            members.select(dimension.key, dimension.natural_id)
        )
        for dimension, members in star.dimensions.items()
    }
    return with_dimension_attributes(Star(id_lookups, star.fact))


def _stage_for_broadcast(key_lookup: DataFrame) -> DataFrame:
    """Stage the lookup if its estimated size rules out a broadcast but its actual size may fit."""
    is_borderline = not fits_broadcast(key_lookup) and fits_broadcast(
        key_lookup, _MIN_KEY_FRACTION
    )
    return stage(key_lookup) if is_borderline else key_lookup
