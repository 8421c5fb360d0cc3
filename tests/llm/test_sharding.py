import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from starlot.llm.inputs import read_table, stored_size
from starlot.llm.jobs import byte_balanced_shards
from starlot.llm.sharding import write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    table,
    collect_row_counts,
    add_conflicting_columns,
)


def collect_rows_by_shard(sharded_df):
    """Collect each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(("count", "tolerance"), [(3, 0.001), (11, 0)])
def test_clustered_keys_are_range_partitioned_into_byte_balanced_shards(
    spark, tmp_path, count, tolerance
):
    rng = random.Random(0)
    keys = [None, -(2**63), *range(-500, 2000), *range(2**40, 2**40 + 2000), 2**63 - 1]
    df = table(
        spark, [(key, rng.randint(1, 50)) for key in keys], "key long, size long"
    )
    sharded_df = write_shards(
        df, f"{tmp_path}/out", count, [col("key")], col("size"), tolerance
    )
    shards = collect_rows_by_shard(sharded_df)
    assert [row.key for shard in shards.values() for row in shard] == keys
    end_offsets = list(
        accumulate(
            sum(row.size for row in shards[shard_id]) for shard_id in range(count)
        )
    )
    target_size = end_offsets[-1] / count
    assert all(
        abs(end - n * target_size) <= max(25, tolerance * target_size)
        for n, end in enumerate(end_offsets, 1)
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == count


def test_skewed_key_is_split_across_shards(spark, tmp_path):
    key = when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("key")
    df = spark.range(6000, numPartitions=20).select(key)
    shards = collect_rows_by_shard(
        write_shards(df, f"{tmp_path}/out", 10, [col("key")], lit(1))
    )
    assert all(abs(len(shards[shard_id]) - 600) <= 100 for shard_id in range(10))


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS * 2, generate_text(1, 200_000)]]
)
def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark, tmp_path, texts):
    rows = [(doc_id, text) for text in texts for doc_id in (None, 1)]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "slot", lit("old")
    )
    sharded_df = write_shards(
        docs, f"{tmp_path}/out", 40, [xxhash64("text")], stored_size()
    )
    assert set(collect_rows_by_shard(sharded_df)) <= set(range(40))
    assert collect_row_counts(sharded_df.select("doc_id", "text")) == Counter(rows)
    assert not rows or preserves_conflicting_columns(sharded_df)


def test_job_assigns_all_documents_to_balanced_shards(spark, data_dirs):
    shards = collect_rows_by_shard(byte_balanced_shards(spark, data_dirs["larger"]))
    docs = read_table(spark, data_dirs["larger"], "documents").collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 16, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert sorted(row[:3] for shard in shards.values() for row in shard) == sorted(
        expected
    )
    sizes = [size for _, size, _ in expected]
    for shard_id in range(40):
        assert abs(sum(row.size for row in shards[shard_id]) - sum(sizes) / 40) <= max(
            sizes
        )


def test_scatter_separates_duplicates_deterministically(spark, tmp_path):
    df = table(spark, [(n,) for n in range(1000) for _ in range(3)], "n long")
    first_df, rerun_df = (
        write_shards(
            input_df, f"{tmp_path}/{name}", 2, [col("n")], lit(1), scatter=True
        )
        for name, input_df in [("first", df), ("again", df.coalesce(1))]
    )
    assignments = sorted(first_df.select("shard", "slot", "n").collect())
    assert assignments == sorted(rerun_df.select("shard", "slot", "n").collect())
    assert sorted(row.n for row in assignments) == sorted([*range(1000)] * 3)
    for shard_id in (0, 1):
        slots = [row.slot for row in assignments if row.shard == shard_id]
        assert slots == list(range(len(slots))) and abs(len(slots) - 1500) <= 3
    assert (
        sum(row.n == next_row.n for row, next_row in zip(assignments, assignments[1:]))
        < 50
    )
