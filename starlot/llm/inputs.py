"""Input readers, train/holdout splits and row size estimates for the built-in corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from starlot.llm.common.columns import text_bytes
from starlot.sources.inputs import input_path

# Per-row storage overhead in a shard, on top of the text.
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(input_path(data_dir, name))


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of `doc_id` as a string; null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def is_toxicity_holdout() -> Column:
    """Return whether a document is in the 20% holdout set for toxicity evaluation."""
    return assign_fold(5).eqNullSafe(0)


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels as `doc_id` and `label`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return labels.select("doc_id", col("toxic").alias("label"))


def stored_size() -> Column:
    """Estimate a document's size in a shard as its text bytes plus the row overhead."""
    return length(text_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES
