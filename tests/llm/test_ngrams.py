import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlot.llm.common.elias_fano import EliasFano
from starlot.llm.jobs import language_model_scores
from starlot.llm.ngrams import scoring
from starlot.llm.ngrams.model import LanguageModel
from starlot.llm.ngrams.routing import Routing, distinct_ngrams
from starlot.llm.ngrams.scoring import score_documents
from starlot.llm.ngrams.training import train_language_model
from starlot.llm.ngrams.trie import (
    PROBABILITY_BY_CODE,
    Smoothing,
    Trie,
    build_trie,
    quantise,
)
from starlot.llm.ngrams.vocabulary import FIRST_WORD, IdRuns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)

START, END = "<text start>", "<text end>"


class ReferenceNgramModel:
    """Dictionary-based reference n-gram model with the same smoothing as `LanguageModel`."""

    def __init__(
        self, texts, order, stored=lambda value: PROBABILITY_BY_CODE[quantise(value)]
    ):
        self.order = order
        self.stored = stored
        self.after = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.steps(text):
                for context in [(), *contexts]:
                    self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def steps(self, text):
        tokens = [START, *tokenize_words(text), END]
        for i in range(1, len(tokens)):
            lengths = range(1, min(self.order - 1, i) + 1)
            yield [tuple(tokens[i - length : i]) for length in lengths], tokens[i]

    def probability(self, contexts, token):
        smoothing, unigrams = Smoothing(), self.after[()]
        prob = (unigrams[token] + 1) / (self.totals[()] + len(unigrams) + 1)
        for context in filter(self.totals.get, contexts):
            counts = self.after[context]
            total = self.totals[context]
            backoff_weight = smoothing.leftover(len(counts), total)
            prob *= self.stored(backoff_weight) if len(context) > 1 else backoff_weight
            if token in counts:
                prob += self.stored(smoothing.probability(counts[token], total))
        return prob

    def row(self, text):
        steps = list(self.steps(text))
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            sum(math.log10(self.probability([], token)) for _, token in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
        )


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 1 << 20), (3, 300), (5, 2000)])
def test_scores_match_reference_model(spark, order, shard_tokens):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 70, seed, 12) for seed in range(90)),
    ]
    texts = [
        *train_texts,
        *(generate_text(seed, 40, 16) for seed in range(100, 120)),
        generate_text(0, 30_000, 14),
    ]
    train_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in train_texts])
    )
    model = train_language_model(train_df, order, shard_tokens=shard_tokens)
    scored_df = score_documents(
        add_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    reference_model = ReferenceNgramModel(train_texts, order)
    for row, text in zip(sorted(scored_df.collect()), texts, strict=True):
        assert row[1:] == pytest.approx(reference_model.row(text))


def test_words_outside_broadcast_vocabulary_keep_exact_counts(spark):
    train_texts = [
        *(generate_text(seed, 50, 300) for seed in range(30)),
        *["a b c"] * 40,
    ]
    texts = [*train_texts, generate_text(99, 200, 600)]
    model = train_language_model(documents(spark, enumerate(train_texts)), max_words=6)
    assert len(model.vocabulary.value.hashes) <= 6
    scored_rows = sorted(
        score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    reference_model = ReferenceNgramModel(train_texts, 3)
    for row, text in zip(scored_rows, texts, strict=True):
        assert (
            row[1:4] == pytest.approx(reference_model.row(text)[:3]) and row.score < 0
        )


@pytest.mark.parametrize(("order", "max_words"), [(2, 6), (3, 0), (3, 6), (8, 1000)])
def test_scores_are_exact_regardless_of_broadcast_size_or_key_capacity(
    spark, order, max_words
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 50, 400) for seed in range(30)),
        *["a b c"] * 40,
    ]
    texts = [*train_texts, generate_text(99, 200, 800)]
    train_df = documents(spark, enumerate(train_texts))
    model = train_language_model(train_df, order, max_words=max_words, shard_tokens=500)
    assert len(model.vocabulary.value.hashes) <= max_words
    scored_rows = sorted(
        score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    reference_model = ReferenceNgramModel(train_texts, order)
    for row, text in zip(scored_rows, texts, strict=True):
        assert row[1:] == pytest.approx(reference_model.row(text))


@pytest.mark.parametrize(("order", "bits"), [(3, 22), (8, 31), (3, 40), (2, 63)])
def test_ngrams_with_wide_ids_do_not_collide(order, bits):
    rng = np.random.default_rng(bits)
    routing = Routing(
        order, 1, IdRuns(np.array([0, 1 << bits], np.uint64), np.ones(1, np.uint32))
    )
    ids = rng.integers(FIRST_WORD, 1 << bits, 9, routing.id_type)
    input_ngrams = routing.ngrams(rng.choice(ids, 500), np.array([200, 1, 299]))
    ngrams, inverse_indices = distinct_ngrams(input_ngrams)
    assert list(zip(*ngrams.tolist())) == sorted(set(zip(*input_ngrams.tolist())))
    assert np.array_equal(
        routing.unpack(routing.pack(ngrams))[:, inverse_indices], input_ngrams
    )


def test_trie_distinguishes_ids_that_differ_only_in_upper_32_bits():
    train_ngrams = np.array([[5], [6 + (1 << 32)]], np.uint64)
    trie = Trie(
        build_trie(train_ngrams, np.ones(1, np.int64), np.ones_like, Smoothing())
    )
    seen_prob, unseen_prob = PROBABILITY_BY_CODE[
        trie.codes(np.hstack([train_ngrams, train_ngrams % (1 << 32)]))[0]
    ]
    assert seen_prob > unseen_prob == 0


def test_ngrams_with_common_prefix_share_lookups(monkeypatch):
    input_ngrams = np.random.default_rng(0).integers(
        FIRST_WORD, FIRST_WORD + 5, (3, 5000), np.uint32
    )
    ngrams, inverse_indices = distinct_ngrams(input_ngrams)
    get_word_counts = np.bincount(input_ngrams[0]).take
    trie = Trie(
        build_trie(ngrams, np.bincount(inverse_indices), get_word_counts, Smoothing())
    )
    expected_codes = np.hstack([trie.codes(ngram[:, None]) for ngram in ngrams.T])
    lookup_counts = []
    original_successor = EliasFano.successor

    def successor_spy(sequence, targets):
        lookup_counts.append(len(targets))
        return original_successor(sequence, targets)

    monkeypatch.setattr(EliasFano, "successor", successor_spy)
    assert np.array_equal(trie.codes(ngrams), expected_codes)
    assert lookup_counts == [5, 25, 125]
    assert np.array_equal(
        scoring._lookup_codes(trie, input_ngrams), expected_codes[:, inverse_indices]
    )
    assert lookup_counts == [5, 25, 125] * 2
    monkeypatch.setattr(scoring, "SEARCH_NGRAMS", 7)
    assert np.array_equal(
        scoring._lookup_codes(trie, input_ngrams), expected_codes[:, inverse_indices]
    )


def test_reloaded_model_gives_same_scores_with_multiple_tasks_per_shard(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, [(seed, generate_text(seed, 50, 40)) for seed in range(30)])
    trained_model = train_language_model(docs, max_words=20, folder=str(tmp_path))
    expected = sorted(score_documents(docs, trained_model).collect())
    monkeypatch.setattr(scoring, "QUESTIONS_PER_TASK", 100)
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert sorted(score_documents(docs, loaded_model).collect()) == expected


def test_smoothed_probabilities_sum_to_one_and_quantisation_error_is_small():
    texts = [generate_text(seed, 200, 9) for seed in range(20)]
    exact = ReferenceNgramModel(texts, 3, stored=float)
    quantised = ReferenceNgramModel(texts, 3)
    tokens = [*exact.after[()], "unseen"]
    for contexts, _ in exact.steps(generate_text(50, 30, 11)):
        assert sum(
            exact.probability(contexts, token) for token in tokens
        ) == pytest.approx(1)
        assert (
            abs(sum(quantised.probability(contexts, token) for token in tokens) - 1)
            < 0.03
        )
    values = np.logspace(-11, 0, 999)
    assert np.abs(np.log10(PROBABILITY_BY_CODE[quantise(values)] / values)).max() < 0.05


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_dirs):
    held_out_df = language_model_scores(spark, data_dirs["larger"]).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_handles_empty_input_and_duplicate_or_null_ids(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df)
    assert score_documents(empty_df, model).isEmpty()
    scored_df = score_documents(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), model
    )
    assert Counter(map(tuple, scored_df.collect())) == {
        (1, 3, 0, 0, 0): 2,
        (None, 1, 0, 0, 0): 1,
    }
