"""Tests for scans and shuffles in physical plans, since they dominate cost on large tables."""

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence

from starlot.operators import dimensions
from starlot.operators.dedupe import current_sales
from starlot.operators.star_join import with_dimension_attributes
from starlot.sources.inputs import read_sales, read_stored_star
from starlot.sources.scratch import stage
from starlot.star import DIMENSIONS
from tests.support import (
    LARGE_DATA_CONF,
    collect_multiset,
    configured,
    get_final_plan,
    make_sale,
    sales,
)


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \S*\[(.*?)\] Batched", plan)
    return {column for scan in scans for column in re.findall(r"(\w+)#", scan)}


def test_salted_star_joins_prune_unused_columns(spark, data_dirs):
    with configured(spark, LARGE_DATA_CONF):
        enriched_df = with_dimension_attributes(
            read_stored_star(spark, data_dirs["generated"])
        )
        scanned_cols = get_scanned_columns(
            get_final_plan(enriched_df.select("branch_id", "revenue"))
        )
    assert (
        "branch_id" in scanned_cols
        and not {"branch_name", "dealer_name", "model_name"} & scanned_cols
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    duplicates_df = sales(spark, make_sale(1)).withColumn(
        "copy", explode(sequence(lit(1), lit(999)))
    )
    plan = get_final_plan(current_sales(duplicates_df, "revenue"))
    assert "partial_max" in plan.partition("Exchange hashpartitioning(sale_ref")[2]


def test_all_dimension_members_are_extracted_in_single_scan(
    spark, data_dirs, monkeypatch
):
    sales_df = read_sales(spark, data_dirs["awkward"])
    plans = []
    monkeypatch.setattr(
        dimensions, "stage", lambda df: plans.append(get_final_plan(df)) or stage(df)
    )

    member_dfs = dimensions.extract_members_single_pass(sales_df, DIMENSIONS)

    assert [plan.count("FileScan") for plan in plans] == [1]
    for dimension, actual_df in zip(DIMENSIONS, member_dfs):
        assert not set(actual_df.inputFiles()) & set(sales_df.inputFiles())
        assert collect_multiset(actual_df) == collect_multiset(
            dimensions.extract_members(sales_df, dimension)
        )
