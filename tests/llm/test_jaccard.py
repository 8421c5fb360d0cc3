from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starlot.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from starlot.llm.jaccard.shingles import shingle_sets
from starlot.llm.jaccard.tiles import Tile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    collect_row_counts,
    add_conflicting_columns,
    tokenize_words,
)


def reference_shingles(text, size):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_similar_pairs(sets, threshold):
    return {
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def reference_connected_components(num_nodes, edges):
    components = list(range(num_nodes))
    for src, dst, *_ in edges:
        min_label, max_label = sorted([components[src], components[dst]])
        components = [
            min_label if label == max_label else label for label in components
        ]
    return components


def generate_near_duplicate_corpus():
    """Generate near-duplicates above and below the threshold, chains, boilerplate and exact duplicates."""
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    footer = generate_text(3, 60)
    chain_words = generate_text(4, 400).split()
    return [
        *(replace_random_words(base_text, seed % 4, seed) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(150, 0, -6)),
        *(" ".join(chain_words[-length:]) for length in range(1, 60)),
        *(f"{generate_text(100 + length, length)} {footer}" for length in range(25)),
        *[long_text, replace_random_words(long_text, 100, 1), base_text.upper()],
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    ("words", "threshold", "cell_shingles"), [(4, "0.85", 1 << 20), (5, "0.8", 1500)]
)
def test_pairs_and_components_match_brute_force_comparison(
    spark, words, threshold, cell_shingles
):
    texts = generate_near_duplicate_corpus()
    sets = [reference_shingles(text, words) for text in texts]
    pairs = reference_similar_pairs(sets, Fraction(threshold))
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        canonical_ids,
        reference_connected_components(len(sets), pairs),
    )

    join = JaccardJoin(
        documents(spark, enumerate(texts)), words, float(threshold), cell_shingles
    )
    assert collect_row_counts(join.components()) == Counter(expected)
    assert collect_row_counts(join.pairs()) == Counter(
        pair for pair in pairs if {*pair[:2]} <= {*canonical_ids}
    )


def test_signatures_prune_candidates_and_each_near_duplicate_is_compared_once(
    monkeypatch,
):
    texts = [
        replace_random_words(generate_text(1, 300), 1, seed) for seed in range(200)
    ]
    texts += [generate_text(seed, 300) for seed in range(2, 100)]
    sets = shingle_sets([text.encode() for text in texts], 5)
    comparisons, original_compare = [], Tile._compare
    monkeypatch.setattr(
        Tile,
        "_compare",
        lambda *args: comparisons.append(args) or original_compare(*args),
    )
    tile = Tile(sets, np.arange(len(sets)), np.ones(len(sets), bool), Fraction(4, 5))
    assert set(tile.merged_labels()) == {(label, 0) for label in range(1, 200)}
    assert len(comparisons) == 199


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (1, text),
        (4, other_text),
        (5, None),
        (6, None),
        (7, ""),
        (None, text),
        (4, generate_text(3, 9)),
    ]
    duplicates = [
        (1, text),
        (2, replace_random_words(text, 1, 0)),
        (3, text),
        (3, text),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, expected + duplicates))
    )
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        expected
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_empty_input_produces_empty_results(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.components().isEmpty()
        and join.pairs().isEmpty()
        and join.members().isEmpty()
    )
