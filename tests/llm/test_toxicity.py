"""Tests for toxicity scoring. All insults and texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from starlot.llm.common.words import TokenizedTexts
from starlot.llm.inputs import read_table
from starlot.llm.jobs import toxicity_scores
from starlot.llm.toxicity.boosting import fit_calibrated_trees, fit_isotonic
from starlot.llm.toxicity.features import FEATURE_NAMES
from starlot.llm.toxicity.lexicon import Lexicon
from starlot.llm.toxicity.model import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    table,
    add_conflicting_columns,
)

INSULTS = ["blorgwit", "zugmuppet", "klumpf"]
LABELS_SCHEMA = "doc_id long, label int"


def generate_toxic_text(seed, word_count=60):
    """Generate text with two insults. Odd seeds give the insults a suffix unique to that text."""
    first, second = (
        INSULTS[n % 3] + generate_text(seed, seed % 2) for n in (seed, seed // 3)
    )
    return f"{generate_text(seed, word_count)} you {first}! {second}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_toxic_text(n, 20 + n)
            if n % 5 == 0
            else f"{generate_text(n, 20 + n)} you!"
        )
        for n in range(300)
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (300, None)]
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (1, None),
        (300, 0),
    ]
    return train_toxicity_model(
        add_conflicting_columns(docs), table(spark, labels, LABELS_SCHEMA)
    )


def test_detects_insults_when_obfuscated_inflected_or_at_end_of_long_text(model):
    toxic_texts = [
        f"{generate_text(900, 50)} {words}"
        for words in ("BL0RGW1T z*gmuppet", "klumpfs blorgwits")
    ]
    toxic_texts.append(f"{generate_text(901, 100_000)} {' '.join(INSULTS * 500)}")
    assert model.score([text.encode() for text in toxic_texts]).min() > 0.5
    assert (
        model.score(
            [generate_text(seed, 80).encode() for seed in range(500, 600)]
        ).max()
        < 0.5
    )


def test_features_match_hand_computed_values():
    term_hashes = np.sort(TokenizedTexts([b"blorgwit klumpf"]).hashes().view(np.int64))
    texts = [b"You bl0rgwit! a b c d e klumpf", b"you"]
    features = dict(
        zip(FEATURE_NAMES, Lexicon(term_hashes, np.full((3, 2), 3)).features(texts)[0])
    )
    expected = {
        "word_density_3": 2 / 8,
        "densest_burst": 2,
        "second_person_density": 1 / 8,
        "addressed_hit_density": 1 / 8,
        "capital_share": 1 / 31,
        "exclamation_share": 1 / 31,
        "obfuscation_rate": 1 / 8,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_scoring_handles_edge_cases_and_preserves_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    scored_df = score_toxicity(docs, model)
    rows = scored_df.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.toxicity < 0.5 for row in rows
    )
    assert (
        preserves_conflicting_columns(scored_df)
        and score_toxicity(docs.limit(0), model).isEmpty()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 1)], 0), ([(1, 0), (2, 1)], 1 / 3)],
)
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, "b")])
    undertrained_model = train_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert undertrained_model.score(
        [b"", generate_toxic_text(1).encode()]
    ) == pytest.approx([score, score])


def test_isotonic_regression_pools_adjacent_violators():
    scores, rates = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert np.interp([1, 2, 3, 4, 5], scores, rates) == pytest.approx(
        [0, 1 / 3, 1 / 3, 1, 1]
    )


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.random((2, 6000, 3))

    def true_probability(features):
        return np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.6), 0.8, 0.1)

    trees = fit_calibrated_trees(
        x_train, (rng.random(6000) < true_probability(x_train)).astype(int)
    )
    assert np.abs(trees.probability(x_test) - true_probability(x_test)).mean() < 0.03


def test_predicts_held_out_labels(spark, data_dirs):
    labels = read_table(spark, data_dirs["largest"], "labels")
    held_out_df = (
        toxicity_scores(spark, data_dirs["largest"])
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
    # Some low-quality documents are labelled toxic but have no insults left; prose retains them.
    assert (
        held_out_df.filter("toxic = 1 AND quality = 1").agg(avg("predicted")).first()[0]
        > 0.95
    )
