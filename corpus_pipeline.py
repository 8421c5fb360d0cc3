"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage but the last preserves its input columns,
regardless of their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--progress FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from starlot.llm.common.stages import run_stages
from starlot.llm.contamination.search import find_contamination
from starlot.llm.inputs import read_table, stored_size, read_toxicity_training_labels
from starlot.llm.jaccard.join import drop_near_duplicates
from starlot.llm.mixing import cyclic_weights, mix_documents
from starlot.llm.sharding import write_shards
from starlot.llm.toxicity.model import score_toxicity, train_toxicity_model
from starlot.session import build_session
from starlot.sources.scratch import create_workspace

MAX_TOXICITY = 0.5
SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of `MAX_TOXICITY` or higher.

    The model is trained on the labelled documents in `sf_dir`, so a document's score does not
    depend on the other rows in `docs`. Null text is scored as an empty string.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity_model(
        training_docs, read_toxicity_training_labels(spark, sf_dir)
    )
    scored_docs = score_toxicity(_wrap_rows(docs), model)
    return scored_docs.filter(col("toxicity") < MAX_TOXICITY).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps the lowest id in each connected component, and one copy of duplicate rows. Rows with no
    words or a null id are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; keep rows with null text."""
    flagged_docs = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter(~col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2 and 3 (null source last).

    The total word count is roughly preserved, and each document is sampled at most three times.
    """
    return mix_documents(docs, cyclic_weights(docs))


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Shuffle documents into `SHARDS` shards of equal byte size, adding `shard` and `slot`.

    Every row gets a unique slot, including all-null rows. Shard assignment depends on id and text,
    and copies of a document are spread across their shard so that a model does not see them
    consecutively. The output is deterministic. Files are written to a new `folder`, which defaults
    to a temporary directory that lasts until the application ends.
    """
    sort_keys = [xxhash64("doc_id", "text")]
    folder = folder or create_workspace(spark) / "shards"
    return write_shards(docs, folder, SHARDS, sort_keys, stored_size(), scatter=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next.

    Rerunning with the same `progress_dir` resumes a failed run after its last completed stage;
    see `run_stages`. The shards always require a new `folder`.
    """
    docs = run_stages(
        read_table(spark, sf_dir, "documents"), STAGES[:-1], sf_dir, progress_dir
    )
    return shard(spark, docs, sf_dir, folder)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--progress", help="a folder from which a failed run can be continued"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output, arguments.progress)
