"""Tests that loads avoid unnecessary shuffles, sorts and writes of full rows."""

from datetime import datetime
from functools import partial
from itertools import product

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starlot.operators import dimensions, joins, runs, star_join
from starlot.operators.dedupe import current_sales, current_stored_sales
from starlot.operators.facts import (
    apply_grain_changes,
    compare_grains,
    filter_changed_grains,
)
from starlot.plans.loads.jobs import warehouse_csv_accumulate
from starlot.schemas import (
    BRANCH_DETAILS_SCHEMA,
    DEALER_DETAILS_SCHEMA,
    FACT_SALES_SCHEMA,
)
from starlot.sizes import estimate_size_bytes
from starlot.sources import partitioned
from starlot.sources.scratch import stage
from starlot.star import DEALER, DIMENSIONS, GRAIN, ROW_ORDER, Star
from starlot.streaming.inbox import backfill
from starlot.streaming.merging import merge_each_delivery
from starlot.warehouse.batch import LoadStep, Warehouse
from starlot.warehouse.live import LiveWarehouse, create_running_fact
from starlot.warehouse.merged_silver import MergedSilver
from starlot.warehouse.silver import SalesCleanser
from tests.support import (
    LARGE_DATA_CONF,
    collect_multiset,
    configured,
    day,
    get_final_plan,
    create_df,
    make_sale,
    sales,
    write_tables,
)

INITIAL_ROWS = [make_sale(ref) for ref in range(0, 600, 2)]
CORRECTIONS = [
    make_sale(ref, revenue=7, modified_at=day(3), batch_no=2) for ref in (10, 11, 500)
]
INCREMENTAL_ROWS = [
    *(make_sale(ref, modified_at=day(2), batch_no=2) for ref in range(1, 600, 2)),
    *CORRECTIONS,
]
EXPECTED_REVENUE_COUNTS = {(100,): 597, (7,): 3}
SMALL_ROW_COUNT = 30


def get_executed_plan_nodes(df: DataFrame):
    """Execute the DataFrame and yield the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
            yield node


def count_shuffled_rows(df: DataFrame, column: str = "product_name") -> int:
    """Execute the DataFrame and count the rows written by shuffles that include the column."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_plan_nodes(df)
        if node.nodeName() == "Exchange" and column in node.schema().catalogString()
    )


@pytest.fixture
def whole_sales_shuffled(monkeypatch) -> list[int]:
    """Record the number of full sales rows shuffled by each Parquet write."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        if "product_name" in writer._df.columns:
            shuffle_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffle_counts


def test_silver_merge_shuffles_only_conflicting_sales(
    spark, tmp_path, whole_sales_shuffled
):
    silver = MergedSilver(spark, str(tmp_path))
    with configured(spark, LARGE_DATA_CONF):
        for batch_rows in (INITIAL_ROWS, INCREMENTAL_ROWS, INCREMENTAL_ROWS):
            silver.merge(sales(spark, *batch_rows))

        assert (
            collect_multiset(silver.read(), "revenue") == EXPECTED_REVENUE_COUNTS
            and silver.version() == 2
        )
        assert (
            sum(whole_sales_shuffled) + count_shuffled_rows(silver.read())
            < len(INITIAL_ROWS) + SMALL_ROW_COUNT
        )


def test_saturated_join_prefilter_does_not_change_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_SLOT_BITS", 1)
    null_ref_rows = [make_sale(None), make_sale(None, modified_at=day(2))]
    incremental_rows = [
        *INCREMENTAL_ROWS,
        *INCREMENTAL_ROWS[:20],
        *INITIAL_ROWS[:20],
        *null_ref_rows,
    ]
    all_sales_df = sales(spark, *INITIAL_ROWS, *incremental_rows)
    silver = MergedSilver(spark, str(tmp_path))
    with configured(spark, LARGE_DATA_CONF):
        for batch_rows in (INITIAL_ROWS, incremental_rows):
            silver.merge(sales(spark, *batch_rows))
        expected = collect_multiset(current_sales(all_sales_df))
        assert collect_multiset(silver.read(), *all_sales_df.columns) == expected
        assert collect_multiset(current_stored_sales(all_sales_df)) == expected


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_sparse_lookup_join_matches_lookup_join(spark, how, null_safe):
    df = create_df(
        spark, "n int, key int", [(1, 1), (1, 1), (2, -2), (3, None), (4, 9)]
    )
    lookup_df = create_df(spark, "key bigint", zip([1, 1, -2, 2**40, None]))
    with configured(spark, LARGE_DATA_CONF):
        result_df = joins.sparse_lookup_join(
            df, lookup_df, ["key"], how, null_safe=null_safe
        )
        assert collect_multiset(result_df) == collect_multiset(
            joins.lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe)
        )


def test_silver_rebuild_shuffles_only_duplicate_sales(
    spark, tmp_path, prefix, whole_sales_shuffled
):
    warehouse = Warehouse(spark, str(tmp_path), prefix)
    warehouse.load(
        sales(spark, *INITIAL_ROWS, *INCREMENTAL_ROWS),
        incremental=False,
        stop_after=LoadStep.SILVER,
    )

    assert (
        collect_multiset(warehouse.silver.read(), "revenue") == EXPECTED_REVENUE_COUNTS
    )
    assert sum(whole_sales_shuffled) < SMALL_ROW_COUNT


def test_first_rewrite_of_large_table_writes_each_row_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "SMALL_TABLE_BYTES", 100)
    df = create_df(spark, "day int, n int", [(1, 1), (2, 2), (None, 3)])
    df.write.parquet(f"{tmp_path}/adopted")
    for name, days in {"some": {1, None}, "all": {1, 2, None}}.items():
        table = partitioned.PartitionedTable(
            spark, f"{tmp_path}/{name}", df.schema, "day"
        )
        table.adopt(f"{tmp_path}/adopted")

        table.rewrite(days, lambda existing_df: existing_df)

        written_df = spark.read.parquet(*map(str, (tmp_path / name).rglob("*.parquet")))
        assert (
            collect_multiset(written_df)
            == collect_multiset(table.read())
            == collect_multiset(df)
        )


def test_streaming_merge_shuffles_only_conflicting_sales(
    spark, tmp_path, whole_sales_shuffled
):
    warehouse = LiveWarehouse(spark, f"{tmp_path}/warehouse")
    warehouse.silver.merge(sales(spark, *INITIAL_ROWS))
    whole_sales_shuffled.clear()

    job = partial(
        merge_each_delivery, merge=warehouse.merge, checkpoint=f"{tmp_path}/state"
    )
    backfill([sales(spark, *INCREMENTAL_ROWS)], f"{tmp_path}/inbox", job)

    assert collect_multiset(warehouse.fact.read(), "sale_count", "revenue") == {
        (600, 59_721): 1
    }
    assert sum(whole_sales_shuffled) < SMALL_ROW_COUNT


def test_cleansing_shuffles_only_duplicate_sales(
    spark, tmp_path, prefix, whole_sales_shuffled
):
    cleanser = SalesCleanser(
        create_df(spark, BRANCH_DETAILS_SCHEMA, [{"branch_id": "B1", "city": "Lund"}]),
        create_df(spark, DEALER_DETAILS_SCHEMA, [{"dealer_id": "D1"}]),
    )
    warehouse = Warehouse(spark, str(tmp_path), prefix)
    source_df = sales(
        spark, *INITIAL_ROWS, *INCREMENTAL_ROWS, make_sale(-1, dealer_id=" ")
    )

    warehouse.load(
        source_df, incremental=False, cleansing=cleanser, stop_after=LoadStep.SILVER
    )

    assert (
        collect_multiset(warehouse.silver.read().filter("city = 'Lund'"), "revenue")
        == EXPECTED_REVENUE_COUNTS
    )
    assert collect_multiset(
        warehouse.quarantine.read(), "raw.sale_ref", "raw.dealer_id"
    ) == {(-1, " "): 1}
    assert sum(whole_sales_shuffled) < SMALL_ROW_COUNT
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_unchanged_fact_rows_are_not_shuffled(spark):
    unchanged_rows = [(branch, 1, 1, 1, 100, 1) for branch in range(300)]
    existing_df = create_df(
        spark, FACT_SALES_SCHEMA, [*unchanged_rows, (None, 1, 1, 1, 100, 1)]
    )
    upsert_rows = [(None, 1, 1, 1, 7, 1), (1, 2, 1, 1, 8, 1)]
    changes_df = stage(
        filter_changed_grains(
            compare_grains(
                existing_df, create_df(spark, FACT_SALES_SCHEMA, upsert_rows)
            )
        )
    )
    with configured(spark, LARGE_DATA_CONF):
        merged_df = apply_grain_changes(existing_df, changes_df)
        assert collect_multiset(merged_df) == collect_multiset(
            [*unchanged_rows, *upsert_rows]
        )
        assert count_shuffled_rows(merged_df, "revenue") < SMALL_ROW_COUNT


def test_extracts_dimension_members_without_sorting_sales(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        dimensions, "stage", lambda df: plans.append(get_final_plan(df)) or stage(df)
    )

    dimensions.extract_members_single_pass(sales(spark, *INITIAL_ROWS), DIMENSIONS)

    pre_shuffle_plan = plans[0].rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_selects_latest_name_at_sort_key_boundary_values(spark):
    # The two March timestamps fall inside and just after the session time zone's DST gap.
    timestamps = [
        None,
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
    ]
    timestamps += [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3), datetime.max]
    batch_numbers = [None, -1, 0, 2**14 - 1, 2**14]
    refs = [None, -(2**63), -1, 0, 2**48 - 1, 2**48, 2**63 - 1]
    sort_keys = list(product(timestamps, batch_numbers, refs))
    pairs = [
        pair
        for offset in (1, 2, 5, 6, 8, 27, 34)
        for pair in zip(sort_keys, sort_keys[offset:])
    ]
    rows = [
        make_sale(0, dealer_id=f"D{index}", dealer_name=name)
        | dict(zip(ROW_ORDER, sort_key))
        for index, pair in enumerate(pairs)
        for name, sort_key in zip(["older", "newer"], pair)
    ]

    _, dealers_df, *_ = dimensions.extract_members_single_pass(
        sales(spark, *rows), DIMENSIONS
    )

    assert collect_multiset(dealers_df, DEALER.name_column) == {("newer",): len(pairs)}


def test_sort_parallelism_scales_with_history_size(spark, monkeypatch):
    monkeypatch.setattr(runs, "ROWS_PER_TASK", 500, raising=False)
    history_df = spark.range(20_000).selectExpr(
        "id < 0 AS key", "id < 0 AS name", "id AS time"
    )

    partial_runs_df = runs._compute_partial_runs(history_df, "key", "name", ["time"])

    row_counts = [partial_run["_rows"] for partial_run in partial_runs_df.collect()]
    assert sum(row_counts) == 20_000 and max(row_counts) < 1000


def test_accumulating_history_load_shuffles_only_duplicate_sales(
    spark, tmp_path, whole_sales_shuffled
):
    data_dir = write_tables(
        tmp_path,
        {"car_sales": [*INITIAL_ROWS, *INCREMENTAL_ROWS], "sales_file_lines": []},
    )

    assert collect_multiset(warehouse_csv_accumulate(spark, data_dir), "revenue") == {
        (59_721,): 1
    }
    assert sum(whole_sales_shuffled) < SMALL_ROW_COUNT


def test_first_silver_merge_shuffles_only_duplicate_sales(
    spark, tmp_path, whole_sales_shuffled
):
    silver = MergedSilver(spark, str(tmp_path))

    silver.merge(sales(spark, *INITIAL_ROWS, *INCREMENTAL_ROWS))

    assert collect_multiset(silver.read(), "revenue") == EXPECTED_REVENUE_COUNTS
    assert sum(whole_sales_shuffled) < SMALL_ROW_COUNT


@pytest.mark.parametrize("sales_of_hot_grain", [0, 10_000])
def test_large_running_fact_shuffles_each_grain_once(
    spark, tmp_path, monkeypatch, sales_of_hot_grain
):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        if "sale_count" in writer._df.columns:
            shuffle_counts.append(count_shuffled_rows(writer._df, GRAIN[0]))
        original_write(writer, *args, **kwargs)

    def add_surrogate_keys(changes_df: DataFrame) -> DataFrame:
        key_exprs = [
            "greatest(sale_ref, -1)",
            "1L",
            "bigint(NULL)",
            "greatest(sale_ref, -1) % 3",
        ]
        return changes_df.selectExpr("*", *map("{} AS {}".format, key_exprs, GRAIN))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(partitioned, "SMALL_TABLE_BYTES", 0)
    silver = MergedSilver(spark, f"{tmp_path}/silver")
    fact = create_running_fact(spark, f"{tmp_path}/f")
    hot_key_rows = [
        make_sale(-1 - index, revenue=0) for index in range(sales_of_hot_grain)
    ]
    for batch_rows, grain_count in ([*INITIAL_ROWS, *hot_key_rows], 300), (
        INCREMENTAL_ROWS,
        600,
    ):
        shuffle_counts.clear()
        silver.merge(sales(spark, *batch_rows))
        fact.catch_up(silver, add_surrogate_keys)
        assert sum(shuffle_counts) < grain_count + SMALL_ROW_COUNT

    assert collect_multiset(fact.read(), "revenue") == EXPECTED_REVENUE_COUNTS | (
        {(0,): 1} if hot_key_rows else {}
    )
    assert fact.table.version().number == 2 and "part=2" in fact.table.version().folders


def test_long_names_do_not_prevent_broadcasting_ids_and_keys(spark):
    members_df = spark.range(0, 5000, 1, 1).selectExpr(
        "id", "'D' || id", "sha1(string(id))"
    )
    dimension_dfs = {DEALER: stage(members_df.toDF(*DEALER.schema.names))}
    sales_df = stage(sales(spark, *INITIAL_ROWS).select("dealer_id", "revenue"))
    broadcast_threshold = str(estimate_size_bytes(dimension_dfs[DEALER]) // 3)

    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        keyed_df = star_join.resolve_surrogate_keys(sales_df, dimension_dfs)
        assert count_shuffled_rows(keyed_df, "revenue") == 0
        enriched_df = star_join.with_natural_ids(Star(dimension_dfs, keyed_df))
        assert count_shuffled_rows(enriched_df, "revenue") == 0

    assert collect_multiset(enriched_df, DEALER.key, "dealer_id", "revenue") == {
        (1, "D1", 100): len(INITIAL_ROWS)
    }
