from collections import Counter

import pytest

import corpus_pipeline
from starlot.llm.inputs import read_table
from starlot.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    table,
    collect_row_counts,
    add_conflicting_columns,
)

CLEAN = set(range(120))
TOXIC = set(range(200, 230))
COPIES, LEAKS = {300, 301}, {400}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with a fake toxic word, two duplicates and a leaked benchmark passage."""
    corpus_dir = tmp_path_factory.mktemp("planted")
    passage = generate_text(999, 20)
    texts = {n: generate_text(n, 150) for n in CLEAN}
    texts |= {n: f"{generate_text(n, 150)} blorgwit blorgwit" for n in TOXIC}
    texts |= {
        300: texts[1],
        301: replace_random_words(texts[2], 1, 0),
        400: f"{generate_text(400, 150)} {passage}",
    }
    tables = {
        "documents": documents(
            spark, [(n, text, "abc"[n % 3]) for n, text in texts.items()]
        ),
        "labels": table(
            spark, [(n, int(n in TOXIC)) for n in texts], "doc_id long, toxic int"
        ),
        "benchmark": table(spark, [(1, passage)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def iter_stage_outputs(spark, docs, data_dir):
    for _, apply_stage in corpus_pipeline.STAGES:
        docs = stage(apply_stage(spark, docs, data_dir))
        yield docs


def test_each_stage_removes_only_its_target_documents(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents")
    *filtered_dfs, mixed_df, sharded_df = iter_stage_outputs(spark, docs, data_dir)
    retained_ids = [{row.doc_id for row in df.collect()} for df in filtered_dfs]
    assert retained_ids == [CLEAN | COPIES | LEAKS, CLEAN | LEAKS, CLEAN]
    assert all(df.dtypes == docs.dtypes for df in [*filtered_dfs, mixed_df])
    assert Counter(row.source for row in mixed_df.collect()) == {
        "a": 20,
        "b": 40,
        "c": 60,
    }
    assert collect_row_counts(sharded_df.select(*docs.columns)) == collect_row_counts(
        mixed_df
    )
    assert collect_row_counts(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/shards")
    ) == collect_row_counts(sharded_df)


@pytest.mark.parametrize("apply_stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, apply_stage):
    texts = [text for text in EDGE_CASE_TEXTS if text != "Word"] + [
        generate_text(1, 100_000)
    ]
    rows = [*enumerate(texts), (None, "no id"), (50, "twice"), (50, "twice")]
    docs = add_conflicting_columns(documents(spark, [(*row, None) for row in rows]))
    result_df = stage(apply_stage(spark, docs, data_dir))
    expected = set(rows) if apply_stage is corpus_pipeline.drop_near_copies else rows
    assert collect_row_counts(result_df.select("doc_id", "text")) == Counter(expected)
    assert preserves_conflicting_columns(result_df)
    empty_result_df = apply_stage(spark, stage(docs.limit(0)), data_dir)
    assert empty_result_df.isEmpty() and empty_result_df.columns == result_df.columns
