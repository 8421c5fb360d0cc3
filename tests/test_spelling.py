"""Fuzzy matching, checked against a brute-force pairwise comparison in Python."""

from collections import Counter
from random import Random

import pytest

from starlot.operators.spelling import find_fuzzy_matches
from starlot.plans.cleansing.jobs import suggest_product_aliases
from tests.support import collect_multiset, create_df, read_table


def edit_distance(source: str, target: str) -> int:
    previous_row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(current_row[-1] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matching_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = Random(max_edits)
    texts, known_names = (
        {
            "".join(rng.choices("abé\N{AUTOMOBILE}", k=rng.randrange(9)))
            for _ in range(count)
        }
        for count in (400, 60)
    )
    pairs = [
        (text, name, edit_distance(text, name))
        for text in texts
        for name in known_names
    ]

    matches_df = find_fuzzy_matches(
        create_df(spark, "text string", zip(texts)),
        "text",
        create_df(spark, "name string", zip(known_names)),
        "name",
        max_edits,
    )

    assert collect_multiset(matches_df) == collect_multiset(
        pair for pair in pairs if pair[2] <= max_edits
    )


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_suggests_closest_standard_name_for_unmapped_spellings(
    spark, data_dirs, tables
):
    def normalize(text: str | None) -> str:
        return (text or "").strip(" ").lower()

    data_dir = data_dirs[tables]
    aliases = [
        a
        for a in read_table(data_dir, "product_aliases")
        if a["standard_name"] is not None
    ]
    standard_names = {alias["standard_name"] for alias in aliases}
    spelling_counts = Counter(
        normalize(row["product_name"]) for row in read_table(data_dir, "car_sales")
    )
    expected = []
    for spelling in spelling_counts.keys() - {
        "",
        *(normalize(alias["spelling"]) for alias in aliases),
    }:
        distance, name = min(
            (edit_distance(spelling, normalize(name)), name) for name in standard_names
        )
        suggestion = (name, distance) if distance <= 2 else (None, None)
        expected.append((spelling, spelling_counts[spelling], *suggestion))

    assert collect_multiset(
        suggest_product_aliases(spark, data_dir)
    ) == collect_multiset(expected)
