"""Tests comparing sketch estimates with exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starlot.plans.models import jobs
from starlot.reports.estimates import (
    PRICE_QUANTILES,
    estimate_distinct_counts,
    build_distinct_sketches,
)
from starlot.sources.inputs import read_sales
from tests.support import collect_multiset, get_latest_sales, read_table


@pytest.fixture(params=["larger", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


def test_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = read_table(data_dir, "car_sales")
    batch_sizes = Counter(row["batch_no"] for row in rows)
    estimates = jobs.approx_distinct_members(spark, data_dir).collect()

    assert len(estimates) == 3 * len(batch_sizes)
    for batch_no, column, row_count, batch_estimate, cumulative_estimate in estimates:
        batch_values = {row[column] for row in rows if row["batch_no"] == batch_no} - {
            None
        }
        cumulative_values = {
            row[column] for row in rows if row["batch_no"] <= batch_no
        } - {None}
        assert row_count == batch_sizes[batch_no]
        assert (batch_estimate, cumulative_estimate) == pytest.approx(
            (len(batch_values), len(cumulative_values)), rel=0.03
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark, data_dirs):
    def collect_estimates(df):
        return collect_multiset(
            estimate_distinct_counts(build_distinct_sketches(df, ["sale_ref"])).drop(
                "row_count"
            )
        )

    sales = read_sales(spark, data_dirs["larger"])
    assert collect_estimates(sales) == collect_estimates(
        sales.union(sales).repartition(5, "revenue")
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices = defaultdict(list)
    for row in get_latest_sales(read_table(data_dir, "car_sales")):
        if (row["revenue"] or 0) > 0 and (row["units_sold"] or 0) > 0:
            category = row["model_id"] and row["model_id"].split("-")[0]
            prices[category, row["sale_year"]].append(
                row["revenue"] / row["units_sold"]
            )
    groups = jobs.approx_price_quantiles(spark, data_dir).collect()

    assert collect_multiset(group[:3] for group in groups) == collect_multiset(
        (*key, len(p)) for key, p in prices.items()
    )
    for group in groups:
        sorted_prices = sorted(prices[group[:2]])
        tolerance = 0.002 * len(sorted_prices) + 1
        for name, quantile in PRICE_QUANTILES.items():
            min_rank = bisect_left(sorted_prices, group[name]) + 1
            max_rank = bisect_right(sorted_prices, group[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_prices)
                <= max_rank + tolerance
            )


def test_dominant_members_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    rows = read_table(data_dir, "car_sales")
    counts = Counter(
        (name, row[f"{name}_id"])
        for row in rows
        for name in ("branch", "dealer", "model")
    )
    expected = [
        (name, member, count)
        for (name, member), count in counts.items()
        if member is not None and count * 100 >= len(rows)
    ]
    assert collect_multiset(
        jobs.approx_dominant_members(spark, data_dir)
    ) == collect_multiset(expected)
