"""Learn interpretable quality filters and apply them without Python UDFs or a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from starlot.llm.common.columns import optimization_barrier, text_or_empty
from starlot.llm.common.tables import sample_labelled_docs
from starlot.llm.quality.decision_list import DecisionList, learn_decision_list
from starlot.llm.quality.statistics import rule_features, text_statistics

# Thresholds for the base check, which a document must pass before learned rules are evaluated.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 10_000
) -> DecisionList:
    """Learn rules to reject low-quality documents that pass the base check.

    `labels` has `doc_id` and `label` (1 for good, 0 for low quality). The rules are fitted on the
    statistics of at most `max_training_rows` labelled documents; see `sample_labelled_docs` for
    null and duplicate id handling. No rules are learned unless both classes are present.
    """
    sample = _with_base_check(sample_labelled_docs(docs, labels, max_training_rows))
    features = rule_features(col("statistics"))
    training_docs = sample.filter(~col("base_failed")).withColumns(features)
    rows = sorted(training_docs.select("doc_id", "label", *features).collect())
    examples = {name: np.array([row[name] for row in rows]) for name in features}
    return learn_decision_list(
        examples, np.array([row.label == 0 for row in rows], bool)
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `statistics`, `base_failed`, `rule` (the first rule to reject the row) and `kept`.

    Results depend only on each row's text, so duplicate rows get the same result and ids may be
    null. A null or empty text has all-zero counts and fails the base check.
    """
    matched_rule = rules.first_match(rule_features(col("statistics")))
    evaluated = _with_base_check(docs).withColumn(
        "rule", when(~col("base_failed"), matched_rule)
    )
    return evaluated.withColumn("kept", ~col("base_failed") & isnull("rule"))


def _with_base_check(docs: DataFrame) -> DataFrame:
    n_words = col("statistics.n_words")
    n_repeated = col("statistics.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    with_stats = docs.withColumn(
        "statistics", optimization_barrier(text_statistics(text_or_empty()))
    )
    return with_stats.withColumn("base_failed", base_failed)
