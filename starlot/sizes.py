"""DataFrame size estimates from query plan statistics, without executing the plan."""

from pyspark.sql import DataFrame


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate. It uses file sizes and ignores filter selectivity."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame, fraction: float = 1) -> bool:
    """Whether a share of its estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = table._jdf.sparkSession().sessionState().conf()
    return (
        estimate_size_bytes(table) * fraction <= sql_conf.autoBroadcastJoinThreshold()
    )
