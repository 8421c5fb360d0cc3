import numpy as np
import pytest

from starlot.llm.common.words import ALPHANUMERIC_TOKEN_PATTERN, TokenizedTexts
from starlot.llm.contamination.search import find_contamination
from starlot.llm.contamination.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    table,
    add_conflicting_columns,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination_search(text, items, window):
    words = tokenize_words(text, ALPHANUMERIC_TOKEN_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, ALPHANUMERIC_TOKEN_PATTERN)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(("window", "max_block_bytes"), [(10, 1 << 20), (4, 300)])
def test_contamination_matches_brute_force_search(spark, window, max_block_bytes):
    passage = generate_text(1, 30)
    items = [(n, generate_text(n, 8 + n, 2)) for n in range(8, 13)]
    items += [
        (1, passage),
        (2, passage),
        (2, "Word"),
        (None, "b a b"),
        (3, "?!"),
        (4, None),
    ]
    fragments = " ".join(passage.split()[:3]), " ".join(passage.split()[3:12])
    texts = [
        *(generate_text(seed, 300, 2) for seed in range(100, 110)),
        *[
            *fragments,
            passage.upper().replace(" ", ",\n"),
            f"{generate_text(5, 30_000)} {passage}",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = add_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    result_df = find_contamination(
        docs, table(spark, items, ITEMS_SCHEMA), window, max_block_bytes
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and preserves_conflicting_columns(result_df)
    for row in rows:
        assert row[-4:] == reference_contamination_search(row.text, items, window)
    assert "Exchange" not in get_physical_plan(result_df)


def test_multi_block_benchmark_scans_documents_once_without_staging_them(spark):
    items = table(
        spark, [(n, generate_text(n, 20)) for n in range(12)] * 2, ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [
            (1, f"{generate_text(11, 20)} {generate_text(0, 20)}"),
            (2, generate_text(99, 20)),
        ],
    )
    result_df = find_contamination(docs, items, max_block_bytes=100)
    plan = get_physical_plan(result_df)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert set(result_df.inputFiles()) == set(docs.inputFiles())
    assert dict(result_df.select("doc_id", "item_ids").collect()) == {
        1: ["0", "11"],
        2: [],
    }
    assert (
        find_contamination(documents(spark, []), items, max_block_bytes=100).collect()
        == []
    )


def test_empty_inputs_produce_no_matches(spark):
    docs = documents(spark, [(1, "a b")])
    items = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs, items.limit(0)).first()[-4:] == (2, [], [], False)
    assert find_contamination(docs.limit(0), items).isEmpty()


def test_wu_manber_skips_most_positions(monkeypatch):
    matcher = WuManber(
        TokenizedTexts([generate_text(1, 500).encode()]), np.arange(491), 10
    )
    tokens = TokenizedTexts([generate_text(2, 50_000).encode()])
    probes = []
    original_slot = matcher._slot
    monkeypatch.setattr(
        matcher, "_slot", lambda *args: probes.extend(args[1]) or original_slot(*args)
    )
    assert not len(matcher.find(tokens, tokens.hashes())[0])
    assert len(probes) < len(tokens) / 6


def test_hash_collision_does_not_produce_a_match():
    pattern = TokenizedTexts([b"one two three"])
    non_matching = TokenizedTexts([b"one six three"])
    matcher = WuManber(pattern, np.array([0]), 3)
    assert len(matcher.find(pattern, pattern.hashes())[0]) == 1
    assert len(matcher.find(non_matching, pattern.hashes())[0]) == 0
