import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col, lit

from starlot.llm.common.words import WHITESPACE_TOKEN_PATTERN
from starlot.llm.inputs import assign_fold, read_table
from starlot.llm.quality.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from starlot.llm.quality.rules import apply_quality_rules, learn_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    table,
    collect_row_counts,
    add_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL_RATIO_RULE = Rule((Condition("symbols_per_word", True, 0.5),))
UPPERCASE_RATIO_RULE = Rule(
    (Condition("capital_share", True, 0.5), Condition("words", False, 100))
)


def reference_quality_counts(text):
    text = text or ""
    words = re.findall(WHITESPACE_TOKEN_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_TOKEN_PATTERN, line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n"], k=size)) for size in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 100_000)} {generate_text(1, 50)}",
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(texts)), DecisionList(())
    )
    stats_df = result_df.select(
        "doc_id", *(f"statistics.{name}" for name in COUNT_COLUMNS)
    )
    assert collect_row_counts(stats_df) == Counter(
        (n, *reference_quality_counts(text)) for n, text in enumerate(texts)
    )


def test_applies_base_check_then_first_matching_rule(spark):
    both_rules_text = generate_text(3, 40).upper().replace(" ", "# ")
    texts = [
        generate_text(1, 20),
        generate_text(1, 19),
        None,
        generate_text(2, 40).upper(),
        both_rules_text,
        generate_text(4, 101).upper(),
    ]
    docs = documents(spark, [*enumerate(texts), (None, both_rules_text), (0, texts[0])])
    result_df = apply_quality_rules(
        docs, DecisionList((SYMBOL_RATIO_RULE, UPPERCASE_RATIO_RULE))
    )
    assert collect_row_counts(
        result_df.select("doc_id", "base_failed", "rule", "kept")
    ) == {
        (0, False, None, True): 2,
        (1, True, None, False): 1,
        (2, True, None, False): 1,
        (3, False, "capital_share > 0.5 AND words <= 100", False): 1,
        (4, False, "symbols_per_word > 0.5", False): 1,
        (5, False, None, True): 1,
        (None, False, "symbols_per_word > 0.5", False): 1,
    }
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4000) for name in "abcd"} for _ in range(2)
    )

    def compute_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    model = learn_decision_list(
        train_features, compute_labels(train_features) ^ (rng.random(4000) < 0.03)
    )
    predictions = np.any([rule.covers(test_features) for rule in model.rules], axis=0)
    assert (predictions == compute_labels(test_features)).mean() > 0.99
    assert sum(len(rule.conditions) for rule in model.rules) <= 6


def test_learned_rules_agree_with_held_out_labels(spark, data_dirs):
    docs = read_table(spark, data_dirs["larger"], "documents")
    labels = read_table(spark, data_dirs["larger"], "labels").withColumnRenamed(
        "quality", "label"
    )
    model = learn_quality_rules(
        add_conflicting_columns(docs), labels.filter(assign_fold(4) != 0)
    )
    held_out_df = apply_quality_rules(docs, model).join(
        labels.filter(assign_fold(4) == 0), "doc_id"
    )
    is_correct = (col("kept") == (col("label") == 1)).cast("int")
    assert model.rules and held_out_df.agg(avg(is_correct)).first()[0] > 0.95


def test_learns_no_rules_without_usable_labels_or_rows(spark):
    labels = table(
        spark, [(1, None), (None, 0), (2, 1), (2, 1), (3, 7)], "doc_id long, label int"
    )
    docs = documents(
        spark, [(doc_id, generate_text(1, 30)) for doc_id in (1, 2, 2, 3, None)]
    )
    assert not learn_quality_rules(docs, labels).rules
    model = learn_quality_rules(docs.limit(0), labels)
    assert apply_quality_rules(docs.limit(0), model).count() == 0


def test_overwrites_output_columns_and_preserves_other_columns(spark):
    docs = add_conflicting_columns(documents(spark, [(1, generate_text(1, 30))]))
    result_df = apply_quality_rules(
        docs.withColumn("kept", lit("old")), DecisionList((SYMBOL_RATIO_RULE,))
    )
    assert preserves_conflicting_columns(result_df) and result_df.first().kept is True
