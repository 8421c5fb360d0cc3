"""Stage, filter and sample tables with large rows while avoiding unnecessary shuffles."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starlot.llm.common.columns import text_or_empty
from starlot.sources.scratch import stage

# With a few numeric columns per row, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame and delete the shuffle files created while computing it."""
    with freeing_shuffle_files(rows.sparkSession):
        return stage(rows)


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join `docs` with materialised numeric keys, or anti-join if `how` is "left_anti".

    Triggers a count of `keys`. Small key sets are broadcast to avoid shuffling the document text.
    """
    join_keys = broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return docs.join(
        join_keys, [docs[name] == keys[name] for name in keys.columns], how
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning `doc_id`, `text` and `label`.

    `labels` has columns `doc_id` and `label`. Null ids and labels other than 0 and 1 are ignored.
    Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    valid = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    sampled_labels = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
