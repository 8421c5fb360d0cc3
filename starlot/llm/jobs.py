"""Predefined corpus jobs. Each takes `(spark, data_dir)` and returns a result for every row.

`data_dir` contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`. Where
a job's result, or some of its columns, can be expressed in SQL, `<job>.sql` next to this module
holds the equivalent DuckDB query.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    xxhash64,
)

from starlot.llm.common.columns import text_bytes, word_count
from starlot.llm.contamination.search import find_contamination
from starlot.llm.inputs import (
    assign_fold,
    is_toxicity_holdout,
    read_table,
    stored_size,
    read_toxicity_training_labels,
)
from starlot.llm.jaccard.join import JaccardJoin
from starlot.llm.mixing import cyclic_weights, plan_mix
from starlot.llm.ngrams.scoring import score_documents
from starlot.llm.ngrams.training import train_language_model
from starlot.llm.quality.rules import apply_quality_rules, learn_quality_rules
from starlot.llm.sharding import write_shards
from starlot.llm.substrings.dedup import remove_duplicate_substrings
from starlot.llm.token_files import read_token_files, write_token_files
from starlot.llm.toxicity.model import score_toxicity, train_toxicity_model
from starlot.llm.urls.rules import ALLOW, BLOCK, apply_url_rules
from starlot.sources.scratch import create_workspace, stage

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the quality labels and report whether each document is kept, and why."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, learn_quality_rules(docs, labels)).select(
        "doc_id",
        *(f"statistics.{name}" for name in count_columns),
        "base_failed",
        "kept",
        "rule",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    components = JaccardJoin(docs, words=4, threshold=0.85).components()
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights cycling through 1, 2, 3 and report each document's contribution."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count().alias("size")))
    sampled_size = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(doc_sizes, cyclic_weights(doc_sizes))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.value.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and summarize what remains of each document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 byte-balanced shards, keeping identical texts adjacent, and list their rows."""
    docs = read_table(spark, data_dir, "documents")
    sort_keys = [xxhash64(text_bytes()), col("doc_id")]
    return write_shards(
        docs, create_workspace(spark) / "shards", 40, sort_keys, stored_size()
    ).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_id_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token ids, read the files back, and return each document's checksum.

    The tokenizer is loaded from the local directory `tokenizer_dir` (default: `$TOKENIZER_DIR`).
    """
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs = read_table(spark, data_dir, "documents")
    folder = create_workspace(spark) / "tokens"
    write_token_files(
        docs, folder, f"file:{tokenizer_path.resolve()}", end_id=1, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the toxicity labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_toxicity_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages matching no rule are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
