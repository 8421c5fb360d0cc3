import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starlot.llm.mixing import cyclic_weights, mix_documents, plan_mix
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    table,
    collect_row_counts,
    add_conflicting_columns,
)

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def test_excess_is_redistributed_until_no_source_exceeds_upsampling_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 90,
        None: 400,
        "big": 400,
        "unweighted": 100,
        "hollow": None,
    }
    sizes_df = table(
        spark, [(n, *entry) for n, entry in enumerate(sizes.items())], SIZED
    )
    weights = [
        ("tiny", 1.0),
        ("small", 1.0),
        (None, 0.5),
        (None, 1.0),
        ("big", 0.5),
        ("hollow", 1.0),
    ]
    weights_df = table(
        spark, [*weights, ("unweighted", None), ("absent", 9.0)], WEIGHTS
    )
    targets = dict(plan_mix(sizes_df, weights_df).select("source", "target").collect())
    expected = {
        "tiny": 30,
        "small": 270,
        None: 525,
        "big": 175,
        "unweighted": 0,
        "hollow": 0,
    }
    assert targets == pytest.approx(expected)


@pytest.mark.parametrize("seed", [0, 1])
def test_sampled_size_per_source_is_within_one_document_of_target(spark, seed):
    rng = random.Random(seed)
    sources = rng.choices(["hot", "a", "b", None], [30, 8, 1, 4], k=3000)
    rows = [
        (n, source, int(rng.paretovariate(1.5) * 20))
        for n, source in enumerate(sources)
    ]
    sizes_df = table(spark, rows + [(None, "a", 25)] * 1000, SIZED)
    plan_df = plan_mix(sizes_df, cyclic_weights(sizes_df), seed=seed)
    plan_rows = plan_df.collect()
    for source in set(sources):
        source_rows = [row for row in plan_rows if row.source == source]
        target = source_rows[0].target
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 3
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )
    repartitioned_plan_df = plan_mix(
        sizes_df.repartition(7), cyclic_weights(sizes_df), seed=seed
    )
    assert (
        collect_row_counts(repartitioned_plan_df) == Counter(map(tuple, plan_rows))
        and len(plan_rows) == 4000
    )
    assert not re.search("Window|Python", get_physical_plan(plan_df))


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    docs = documents(
        spark, [(1, "", source) for source in ["b", None, "é", "B", "a", "a"]]
    )
    assert dict(cyclic_weights(docs).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_upsampling_replicates_entire_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, long_text, "a"),
        (2, "x y", "a"),
        (2, "x y", "a"),
        (None, None, "a"),
        (3, "z", "b"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    weights = [("a", 1.0)]
    mixed_df = mix_documents(docs, table(spark, weights, WEIGHTS), total=2 * 100_004)
    assert collect_row_counts(mixed_df.select("doc_id", "text")) == {
        (1, long_text): 2,
        (2, "x y"): 4,
        (None, None): 2,
    }
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(mixed_df)


def test_heavily_duplicated_row_is_replicated_across_partitions(spark):
    docs = documents(spark, [(1, "x y")] * 15_000 + [(2, "z")])
    mixed_df = mix_documents(docs, cyclic_weights(docs), total=2 * 30_001)
    partition_counts = (
        mixed_df.groupBy("doc_id", spark_partition_id()).count().collect()
    )
    copies = {
        n: [count for doc_id, _, count in partition_counts if doc_id == n]
        for n in (1, 2)
    }
    assert sum(copies[1]) == 30_000 and max(copies[1]) < 10_000 and copies[2] == [2]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert mix_documents(docs, cyclic_weights(docs)).isEmpty()
