"""Distributed row numbering and the operators built on it, checked against pure Python."""

from collections import defaultdict
from itertools import accumulate, groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, desc, lit, xxhash64

from starlot.operators.facts import assign_sale_ids
from starlot.operators.medians import with_group_median
from starlot.operators.ordering import (
    ROWS_PER_CHUNK,
    with_row_number,
    compute_running_total,
    with_adjacent_value,
)
from starlot.operators.runs import compute_value_runs
from starlot.schemas import FACT_SALES_SCHEMA
from tests.support import LARGE_DATA_CONF, collect_multiset, configured, create_df


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize("size", [0, 1, 3, 1000])
def test_row_numbers_are_consecutive_and_follow_sort_order(spark, size):
    rng = Random(size)
    values = [rng.choice([None, 5, rng.randrange(200)]) for _ in range(size)]
    numbered_df = with_row_number(
        create_df(spark, "value int", zip(values)), ["value"], "number", after=2**40
    )
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    assert collect_multiset(numbered_df, "number", "value") == collect_multiset(
        enumerate(sorted_values, 2**40 + 1)
    )


def test_running_total_continues_across_partitions(spark):
    amounts = [
        None if position % 7 == 0 else position * (-1) ** position
        for position in range(500)
    ]
    df = create_df(spark, "place int, amount int", enumerate(amounts))

    running_df, grand_total = compute_running_total(
        df, [desc("place")], "amount", "total", "number"
    )

    expected_totals = list(accumulate(amount or 0 for amount in reversed(amounts)))
    assert collect_multiset(running_df, "number", "total") == collect_multiset(
        enumerate(expected_totals, 1)
    )
    assert grand_total == expected_totals[-1]


@pytest.mark.parametrize("step", [1, -1])
@pytest.mark.parametrize("rows_per_chunk", [1, 4])
def test_lead_and_lag_cross_chunk_boundaries(spark, step, rows_per_chunk):
    result_df = with_adjacent_value(
        spark.range(1, 20), "id", step, col("id"), "other", rows_per_chunk
    )
    expected = [(n, n + step if 1 <= n + step < 20 else None) for n in range(1, 20)]
    assert collect_multiset(result_df) == collect_multiset(expected)


def test_duplicate_fact_rows_are_numbered_across_partitions(spark):
    constant_cols = [
        lit(1).cast("bigint").alias(name) for name in FACT_SALES_SCHEMA.names
    ]
    numbered_df = assign_sale_ids(
        spark.range(8000).select("id", *constant_cols), tie_breaker=xxhash64("id")
    )
    assert len(numbered_df.inputFiles()) == 8
    assert collect_multiset(numbered_df, "sale_id") == collect_multiset(
        zip(range(1, 8001))
    )


def test_medians_are_exact_for_skewed_group_sizes(spark):
    rng = Random(4)
    groups = ["hot"] * 3000 + ["one", "two", "two"]
    groups += [f"g{rng.randrange(9)}" for _ in range(200)]
    rows = [(n, g, rng.choice([7.0, rng.random() * 14])) for n, g in enumerate(groups)]
    values_by_group = defaultdict(list)
    for _, group, value in rows:
        values_by_group[group].append(value)

    result_df = with_group_median(
        create_df(spark, "n int, g string, v double", rows), "g", "v", "n"
    )

    medians = {group: median(values) for group, values in values_by_group.items()}
    expected = [
        (n, len(values_by_group[group]), medians[group]) for n, group, _ in rows
    ]
    assert collect_multiset(
        result_df, "n", "group_size", "group_median"
    ) == collect_multiset(expected)


def test_medians_are_exact_within_one_bin_and_across_distant_bins(spark):
    values_by_group = {
        "one bin": [1000 + step / 10_000 for step in range(500)],
        "far apart": [-1e300, -3.0, 5e200, 1e300],
        "around zero": [-1e-9, 0.0, 0.0, 1e-9, 2.0],
        "all equal": [7.0] * 400,
    }
    rows = [
        (n, group, value)
        for group in values_by_group
        for n, value in enumerate(values_by_group[group])
    ]

    result_df = with_group_median(
        create_df(spark, "n int, g string, v double", rows), "g", "v", "n"
    )

    expected = {
        (group, median(values)): len(values)
        for group, values in values_by_group.items()
    }
    assert collect_multiset(result_df, "g", "group_median") == expected


def test_value_runs_span_multiple_chunks(spark):
    rng = Random(5)
    long_run = [("hot", "A", time) for time in range(2 * ROWS_PER_CHUNK + 5)]
    random_rows = [
        (rng.choice(["a", "hot", "hot", "z"]), rng.choice(["A", "A", "B", None]), time)
        for time in range(len(long_run), len(long_run) + 3000)
    ]
    expected = []
    for key, history in groupby(
        sorted(long_run + random_rows, key=lambda row: row[::2]), lambda r: r[0]
    ):
        runs = [list(run) for _, run in groupby(history, lambda row: row[1])]
        end_times = [run[0][2] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, run_number, run[0][1], run[0][2], end_time, len(run)))

    df = create_df(spark, "key string, name string, time int", long_run + random_rows)
    assert collect_multiset(
        compute_value_runs(df, "key", "name", ["time"])
    ) == collect_multiset(expected)
