"""Streaming jobs that merge into silver and gold.

A micro-batch can be replayed after a crash. Every merge used here is idempotent, so the tables end
up as if each row had been processed exactly once.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starlot.operators.star_join import resolve_surrogate_keys
from starlot.star import MEASURES, NATURAL_IDS, Dimension
from starlot.warehouse.live import RunningTotals
from starlot.warehouse.merged_silver import MergedSilver


def merge_each_delivery(
    sales: DataFrame, merge: Callable[[DataFrame], None], checkpoint: str
) -> DataStreamWriter:
    """Call `merge`, for example `LiveWarehouse.merge`, on each micro-batch of the stream."""
    return sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch_df, _: merge(batch_df)
    )


def merge_into_fact(
    delivery: DataFrame,
    silver: MergedSilver,
    fact: RunningTotals,
    dimensions: Mapping[Dimension, DataFrame],
) -> None:
    """Merge a delivery into silver and the fact table. Dimensions are maintained elsewhere."""
    silver.merge(delivery)
    fact.catch_up(
        silver,
        lambda changes_df: resolve_surrogate_keys(
            changes_df.select(*NATURAL_IDS, *MEASURES, "sign"), dimensions
        ),
    )
