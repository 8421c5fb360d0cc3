"""Tests for model accuracy on holdout data and robustness to edge-case input."""

from collections import Counter, defaultdict
from math import isfinite
from statistics import mean, median

import numpy as np
import pytest

from starlot.learning.demand import forecast_units
from starlot.learning.segments import dealer_segments
from starlot.plans.models import jobs
from tests.support import (
    create_df,
    get_latest_sales,
    read_table,
    make_sale,
    sales,
    write_tables,
)

MONTHLY_UNITS_SCHEMA = "model_category string, month_no bigint, units bigint"


def read_positive_unit_sales(data_dir: str) -> list[dict]:
    """Return the current sales with positive units, adding the model category to each."""
    return [
        row | {"category": row["model_id"] and row["model_id"].split("-")[0]}
        for row in get_latest_sales(read_table(data_dir, "car_sales"))
        if (row["units_sold"] or 0) > 0
    ]


def test_revenue_imputation_beats_mean_price_baseline(spark, data_dirs):
    priced_sales = [
        row
        for row in read_positive_unit_sales(data_dirs["larger"])
        if (row["revenue"] or 0) > 0
    ]
    unit_prices = defaultdict(list)
    for row in (row for row in priced_sales if row["sale_ref"] % 5):
        for group in {row["model_id"], None}:
            unit_prices[group].append(row["revenue"] / row["units_sold"])
    mean_prices = {model_id: mean(values) for model_id, values in unit_prices.items()}
    holdout_rows = [row for row in priced_sales if row["sale_ref"] % 5 == 0]

    result_df = jobs.learned_revenue_imputation(spark, data_dirs["larger"])
    predictions = dict(result_df.select("sale_ref", "predicted_revenue").collect())

    def median_relative_error(predict) -> float:
        return median(abs(predict(row) / row["revenue"] - 1) for row in holdout_rows)

    baseline_error = median_relative_error(
        lambda row: row["units_sold"]
        * mean_prices.get(row["model_id"], mean_prices[None])
    )
    assert (
        median_relative_error(lambda row: predictions[row["sale_ref"]])
        < 0.9 * baseline_error
    )


def test_holdout_revenue_does_not_leak_into_predictions(spark, tmp_path, data_dirs):
    rows = read_table(data_dirs["awkward"], "car_sales")
    holdout_rows = [
        row for row in rows if row["sale_ref"] % 5 == 0 and (row["revenue"] or 0) > 0
    ]
    for row in holdout_rows:
        row["revenue"] = 1
    altered_dir = write_tables(tmp_path, {"car_sales": rows})

    before, after = (
        dict(
            jobs.learned_revenue_imputation(spark, data_dir)
            .drop("sale_role", "revenue")
            .collect()
        )
        for data_dir in (data_dirs["awkward"], altered_dir)
    )

    expected_rows = [
        row
        for row in read_positive_unit_sales(altered_dir)
        if row["revenue"] in (None, 1)
    ]
    assert before.keys() == {row["sale_ref"] for row in expected_rows}
    assert all(isfinite(value) and value > 0 for value in before.values())
    assert after == pytest.approx(before, rel=1e-12)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"car_sales": [make_sale(5), make_sale(6, revenue=None)]}
    )
    assert sorted(jobs.learned_revenue_imputation(spark, data_dir).collect()) == [
        (5, "holdout", 100, None),
        (6, "missing", None, None),
    ]


@pytest.mark.parametrize("tables", ["larger", "largest"])
def test_forecast_beats_prior_year_monthly_mean(spark, data_dirs, tables):
    monthly_units = Counter()
    for row in read_positive_unit_sales(data_dirs[tables]):
        if (
            row["category"] is not None
            and row["sale_year"]
            and row["sale_month"] in range(1, 13)
        ):
            monthly_units[
                row["category"], (row["sale_year"], row["sale_month"])
            ] += row["units_sold"]
    prior_year_units = Counter()
    for (category, month), units in monthly_units.items():
        if month < (2024, 7):
            prior_year_units[category] += units if month >= (2023, 7) else 0

    rows = jobs.learned_units_forecast(spark, data_dirs[tables]).collect()

    assert sorted(row[:4] for row in rows) == sorted(
        (category, 2024, month, monthly_units[category, (2024, month)])
        for category in prior_year_units
        for month in range(7, 13)
    )
    forecast_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    baseline_error = sum(
        abs(prior_year_units[row.model_category] / 12 - row.actual_units)
        for row in rows
    )
    assert forecast_error < 0.9 * baseline_error


def test_forecast_captures_seasonality_and_trend_without_lookahead(spark):
    history = [
        ("a", month, (100 + month % 12 * 10) * (10 + month // 12))
        for month in range(24)
    ]
    rows = [*history, ("a", 24, 10**9), ("unborn", 25, 5), ("retired", -50, 5)]

    forecast_df = forecast_units(
        create_df(spark, MONTHLY_UNITS_SCHEMA, rows), first_month=24, months=2
    )

    assert {row[:2]: row[2] for row in forecast_df.collect()} == pytest.approx(
        {("a", 24): 1210, ("a", 25): 1331, ("retired", 24): 0, ("retired", 25): 0}
    )


def test_forecast_does_not_treat_outlier_month_as_seasonality(spark):
    history = [(category, month, 100) for category in "ab" for month in range(24)]
    history[12] = ("a", 12, 5000)

    forecast_df = forecast_units(
        create_df(spark, MONTHLY_UNITS_SCHEMA, history), first_month=24, months=1
    )

    assert [row.forecast_units for row in forecast_df.collect()] == pytest.approx(
        [100, 100]
    )


def test_forecast_captures_seasonal_peak_under_exponential_growth(spark):
    history = [
        ("a", n, (300 if n % 12 == 1 else 100) * 2 ** (n // 12)) for n in range(36)
    ]
    forecast_df = forecast_units(
        create_df(spark, MONTHLY_UNITS_SCHEMA, history), first_month=36, months=3
    )
    assert [row[2] for row in sorted(forecast_df.collect())] == pytest.approx(
        [800, 2400, 800]
    )


def test_forecast_uses_old_history_without_inferring_growth_from_low_volume_months(
    spark,
):
    seasonal_rows = [("a", n, 300 if n in (0, 12, 24, 36) else 100) for n in range(60)]
    low_volume_rows = [("a", n, 1) for n in range(-12, 0)]
    forecast_df = forecast_units(
        create_df(spark, MONTHLY_UNITS_SCHEMA, seasonal_rows + low_volume_rows),
        first_month=60,
        months=1,
    )
    assert forecast_df.first().forecast_units == pytest.approx(300)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_forecast_is_finite_on_edge_case_input(spark, data_dirs, tables):
    rows = jobs.learned_units_forecast(spark, data_dirs[tables]).collect()
    assert all(isfinite(row.forecast_units) and row.forecast_units >= 0 for row in rows)


@pytest.mark.parametrize("tables", ["larger", "awkward"])
def test_dealers_are_assigned_to_nearest_centroid(spark, data_dirs, tables):
    category_mixes = defaultdict(Counter)
    for row in read_positive_unit_sales(data_dirs[tables]):
        if row["dealer_id"] is not None and row["category"] is not None:
            category_mixes[row["dealer_id"]][row["category"]] += row["units_sold"]

    rows = jobs.learned_dealer_segments(spark, data_dirs[tables]).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        (d, mix.total()) for d, mix in category_mixes.items()
    )
    categories = sorted(set().union(*category_mixes.values()))
    profiles = np.array(
        [
            [category_mixes[r.dealer_id][c] / r.units_sold for c in categories]
            for r in rows
        ]
    )
    segments = np.array([row.segment_no for row in rows]) - 1
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.centre_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99


@pytest.mark.parametrize("kinds", [0, 1, 3, 4])
def test_rare_profiles_get_separate_segments(spark, kinds):
    categories = "a" * 200 + "bcd"
    rows = [
        make_sale(n, dealer_id=f"{category}{n}", model_id=category, units_sold=n + 1)
        for n, category in enumerate(categories)
        if category in "abcd"[:kinds]
    ]
    assignments = {
        (r.dealer_id[0], r.segment_no)
        for r in dealer_segments(sales(spark, *rows)).collect()
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


@pytest.mark.parametrize("dealers", [1, 2, 3])
def test_mixed_profiles_are_separated_with_fewer_dealers_than_segments(spark, dealers):
    rows = [
        make_sale(
            10 * dealer + n,
            dealer_id=f"D{dealer}",
            model_id=category,
            units_sold=dealer * n + 1,
        )
        for dealer in range(dealers)
        for n, category in enumerate("abcde")
    ]
    assignments = dealer_segments(sales(spark, *rows)).collect()
    assert len({row.segment_no for row in assignments}) == len(assignments) == dealers


def test_profiles_remain_distinct_with_high_cardinality_categories(spark):
    dealer_by_category = {0: "first", 1: "second", 2**16: "last"}
    rows = [
        make_sale(n, dealer_id=dealer_by_category.get(n, "rest"), model_id=f"{n:06}")
        for n in range(2**16 + 1)
    ]
    assignments = dealer_segments(sales(spark, *rows)).collect()
    assert sorted(row.segment_no for row in assignments) == [1, 2, 3, 4]
