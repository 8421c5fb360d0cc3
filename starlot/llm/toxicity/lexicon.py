"""A graded, language-agnostic lexicon of offensive terms, learned from labelled texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, pmod, sqrt

from starlot.llm.common.arrays import distinct, find_in_sorted
from starlot.llm.common.tables import settle
from starlot.llm.common.tasks import flat_map_texts
from starlot.llm.toxicity.features import DeobfuscatedWords, dense_features

MAX_TERMS = 50_000
# Minimum lift for each grade. Lift is the lower confidence bound on a term's toxic rate, rescaled
# so that the overall toxic rate is 0 and a rate of 100% is 1.
GRADE_LIFTS = (0.2, 0.45, 0.75)

_CONFIDENCE_Z = 2.0
_HASH_FILTER_SLOTS = 1 << 20
_UNSEEN = 2


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes and their grades for clean, toxic and unseen texts.

    The first two are leave-one-out grades for training texts. They exclude the text's own
    contribution to avoid target leakage, so its features resemble those of an unseen text.
    """

    terms: np.ndarray
    grades: np.ndarray

    def features(
        self, texts: list[bytes], own_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute dense features for unseen texts, or for training texts given `own_labels`."""
        normalized = DeobfuscatedWords(texts)
        labels = np.full(len(texts), _UNSEEN) if own_labels is None else own_labels
        terms = normalized.terms()
        word_labels = np.repeat(labels, normalized.words.counts)
        hash_filter = _build_hash_filter(self.terms)

        def get_grades(hashes: np.ndarray) -> np.ndarray:
            candidates = np.flatnonzero(_might_contain(hash_filter, hashes))
            indices = find_in_sorted(self.terms, hashes[candidates])
            matched = candidates[indices >= 0]
            grades = np.zeros(len(hashes), np.uint8)
            grades[matched] = self.grades[word_labels[matched], indices[indices >= 0]]
            return grades

        return dense_features(
            normalized, terms, [get_grades(h.view(np.int64)) for h in terms]
        )


def learn_lexicon(sample: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn the `max_terms` most predictive terms from materialized `text` and `label` rows."""
    toxic, clean = col("toxic"), col("clean")
    n_toxic, n_texts = sample.agg(count_if(col("label") == 1), count("*")).first()
    prior = (n_toxic + 1) / (n_texts + 2)

    def compute_grade(toxic: Column, clean: Column) -> Column:
        lift = (_wilson_lower_bound(toxic, clean) - prior) / (1 - prior)
        return sum((lift >= min_lift).cast("int") for min_lift in GRADE_LIFTS)

    grades = {
        "if_clean": compute_grade(toxic, greatest(clean - 1, lit(0))),
        "if_toxic": compute_grade(toxic - 1, clean),
        "if_unseen": compute_grade(toxic, clean),
    }
    # A term must occur in at least two toxic texts to be graded, so skip the rest in clean texts.
    candidates = settle(
        _document_frequencies(sample.filter("label = 1"), "toxic").filter(toxic > 1)
    )
    slots = candidates.select(pmod("term", _HASH_FILTER_SLOTS)).distinct()
    hash_filter = _build_hash_filter(slots.toArrow()[0].to_numpy())
    top_terms = (
        candidates.join(
            _document_frequencies(sample.filter("label = 0"), "clean", hash_filter),
            "term",
            "left",
        )
        .fillna(0)
        .filter(grades["if_clean"] > 0)
        .orderBy(_wilson_lower_bound(toxic, clean).desc(), "term")
        .limit(max_terms)
        .withColumns(grades)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        top_terms["term"].to_numpy(), np.array([top_terms[c] for c in grades], np.uint8)
    )


def _document_frequencies(
    sample: DataFrame, output_col: str, hash_filter: np.ndarray | None = None
) -> DataFrame:
    """Count the texts containing each `term`, optionally only for terms passing `hash_filter`."""

    def count_terms(_: pa.RecordBatch, texts: list[bytes]) -> dict[str, np.ndarray]:
        normalized = DeobfuscatedWords(texts)
        by_text = np.split(
            np.column_stack(normalized.terms()).view(np.int64),
            normalized.words.bounds[1:-1],
        )
        filtered = (
            h.ravel() if hash_filter is None else h[_might_contain(hash_filter, h)]
            for h in by_text
        )
        terms, counts = np.unique(
            np.concatenate([*map(distinct, filtered)]), return_counts=True
        )
        return {"term": terms, "texts": counts}

    partial_counts = flat_map_texts(
        sample.select("text"), count_terms, "term long, texts long"
    )
    return partial_counts.groupBy("term").agg(F.sum("texts").alias(output_col))


def _build_hash_filter(terms: np.ndarray) -> np.ndarray:
    """Build a single-hash Bloom filter that matches all these terms, with few false positives."""
    hash_filter = np.zeros(_HASH_FILTER_SLOTS, bool)
    hash_filter[terms & (_HASH_FILTER_SLOTS - 1)] = True
    return hash_filter


def _might_contain(hash_filter: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return hash_filter[terms & (_HASH_FILTER_SLOTS - 1)]


def _wilson_lower_bound(toxic: Column, clean: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a term's toxic rate."""
    total, z = toxic + clean, _CONFIDENCE_Z
    margin = z * sqrt(toxic * clean / greatest(total, lit(1)) + z * z / 4)
    return (toxic + z * z / 2 - margin) / (total + z * z)
