"""KPI and audit tests on a star schema and sales data small enough to verify by hand."""

import pytest

from starlot.operators.cleansing import fill_with_means, recovered_ids
from starlot.reports import dimension_audits, load_audits, star_kpis
from starlot.reports.sales_kpis import compute_location_rollup
from starlot.schemas import BRANCH_DETAILS_SCHEMA, FACT_SALES_SCHEMA
from starlot.star import BRANCH, DATE, DEALER, MODEL, Star
from tests.support import collect_multiset, day, create_df, make_sale, sales

DIMENSION_ROWS = {
    BRANCH: [(1, "B1", "North"), (2, "B2", "South"), (5, "B5", "Idle")],
    DEALER: [(1, "D1", "Acme"), (2, "D2", "Zed"), (3, "D3", "Idle")],
    MODEL: [(1, "Van-M1", "Van", "M1"), (2, "Van-M2", "Van", "M2")],
    DATE: [(1, "DT0", 1, 1, 2023), (2, "DT1", 1, 1, 2024), (3, "DT2", 1, 2, 2024)],
}
# Branch, dealer, model and date keys, revenue and units. -1 and 9 are orphan foreign keys.
FACT_ROWS = [
    (1, 1, 1, 1, 100, 1),
    (1, 2, 1, 2, 300, 2),
    (2, 1, 2, 3, 200, 4),
    (-1, 9, 2, 2, 200, 1),
    (None, None, None, 2, 100, None),
    (9, -1, 9, None, 100, 2),
]
LOCATION_ROWS = [("B1", "Oslo", "East", None), ("B2", "Moss", "East", None)]
# Sale 1 is reassigned to another dealer, sale 2 is redelivered, and sale 3 arrives two days late.
SALES_ROWS = [
    make_sale(1, modified_at=day(2)),
    make_sale(2, modified_at=day(3), revenue=600, units_sold=3),
    make_sale(
        1, modified_at=day(4), batch_no=2, dealer_id="D7", revenue=70, date_id="DT9"
    ),
    make_sale(2, modified_at=day(3), batch_no=2, revenue=600, units_sold=3),
    make_sale(3, modified_at=day(1), batch_no=2, branch_id=None, dealer_name="Old"),
    make_sale(
        4, modified_at=day(5), batch_no=2, branch_name="Nord", revenue=200, units_sold=4
    )
    | {"date_id": "DT2"},
]


@pytest.fixture(scope="module")
def star(spark) -> Star:
    dimensions = {
        dim: create_df(spark, dim.schema, rows) for dim, rows in DIMENSION_ROWS.items()
    }
    return Star(dimensions, create_df(spark, FACT_SALES_SCHEMA, FACT_ROWS))


@pytest.fixture(scope="module")
def rows(spark):
    return sales(spark, *SALES_ROWS)


def test_yearly_active_counts_exclude_orphan_keys(star):
    assert collect_multiset(star_kpis.kpis_by_year(star)) == collect_multiset(
        [
            (2023, 1, 100, 1, 1, 1, 100),
            (2024, 4, 800, 7, 2, 2, 800 / 7),
            (None, 1, 100, 2, 0, 0, 50),
        ]
    )


def test_branch_kpis_group_unmatched_keys_into_one_row(star):
    assert collect_multiset(star_kpis.kpis_by_branch(star)) == collect_multiset(
        [
            ("B1", "North", 2, 400, 3, 400 / 3, 2),
            ("B2", "South", 1, 200, 4, 50, 1),
            (None, None, 3, 400, 3, 400 / 3, 2),
        ]
    )


def test_dealer_ranking_handles_ties_and_includes_dealers_without_sales(star):
    assert collect_multiset(
        star_kpis.rank_dealers(star).drop("dealer_name")
    ) == collect_multiset(
        [("D1", 2, 300, 5, 0.5, 1), ("D2", 1, 300, 2, 0.5, 1), ("D3", 0, 0, 0, 0, 3)]
    )


def test_model_kpis_include_share_of_category_revenue(star):
    assert collect_multiset(
        star_kpis.kpis_by_model(star).drop(*MODEL.attributes)
    ) == collect_multiset(
        [("Van-M1", 400, 3, 400 / 3, 0.5), ("Van-M2", 400, 5, 80, 0.5)]
    )


def test_monthly_kpis_include_ytd_totals_and_yoy_growth(star):
    assert collect_multiset(star_kpis.kpis_by_month(star)) == collect_multiset(
        [
            (2023, 1, 100, 1, 100, 1, None, None),
            (2024, 1, 600, 3, 600, 3, 100, 5),
            (2024, 2, 200, 4, 800, 7, None, None),
        ]
    )


def test_each_breakdown_sums_to_grand_total(star):
    overview_df = star_kpis.kpi_overview(star)
    totals_df = overview_df.groupBy("breakdown").sum(
        "fact_rows", "revenue", "units_sold"
    )
    assert collect_multiset(totals_df) == collect_multiset(
        (name, 6, 1000, 10) for name in [*star_kpis.BREAKDOWNS, "total"]
    )
    dealers_df = overview_df.filter("breakdown = 'dealer'")
    assert collect_multiset(dealers_df, "dealer_id", "revenue") == collect_multiset(
        [("D1", 300), ("D2", 300), (None, 400)]
    )


def test_top_models_exclude_facts_without_region(spark, star):
    top_models_df = star_kpis.find_top_models(
        star, create_df(spark, BRANCH_DETAILS_SCHEMA, LOCATION_ROWS), places=1
    )
    assert collect_multiset(top_models_df) == collect_multiset(
        [("East", 2023, 1, "Van-M1", 100, 1), ("East", 2024, 1, "Van-M2", 200, 4)]
    )


def test_surrogate_key_audit_finds_gaps_and_unused_members(star):
    assert collect_multiset(
        dimension_audits.audit_surrogate_keys(star)
    ) == collect_multiset(
        [
            ("branch", 3, 1, 5, 6, 1, 1),
            ("dealer", 3, 1, 3, 4, 0, 1),
            ("model", 2, 1, 2, 3, 0, 0),
            ("date", 3, 1, 3, 4, 0, 0),
        ]
    )


def test_reports_candidate_members_and_attribute_conflicts(rows):
    candidates_df = dimension_audits.get_candidate_members(rows).filter(
        "dimension = 'branch'"
    )
    assert collect_multiset(candidates_df.drop("dimension")) == collect_multiset(
        [("B1", "North"), ("B1", "Nord"), (None, "North")]
    )
    assert collect_multiset(
        dimension_audits.find_attribute_conflicts(rows)
    ) == collect_multiset([("branch", "B1", 2, 5, 1), ("dealer", "D1", 2, 5, 1)])


def test_merge_preview_reports_changes_and_new_surrogate_keys(rows, star):
    changes_df = dimension_audits.detect_seller_changes(rows, star.dimensions)
    absent = dict.fromkeys(["B2", "B5", "D2", "D3"], "absent")
    expected = {"B1": "changed", "D1": "unchanged", "D7": "new", **absent}
    assert dict(changes_df.select("natural_id", "change_kind").collect()) == expected
    new_keys_df = dimension_audits.preview_surrogate_keys(rows, star.dimensions).filter(
        "is_new"
    )
    assert collect_multiset(
        new_keys_df, "natural_id", "surrogate_key"
    ) == collect_multiset([("D7", 4), ("DT9", 4)])


def test_simulated_merges_ignore_late_arriving_names(rows):
    assert collect_multiset(
        dimension_audits.simulate_seller_merges(rows)
    ) == collect_multiset(
        [
            ("branch", 1, 1, 0, 0, 1),
            ("branch", 2, 0, 1, 0, 1),
            ("dealer", 1, 1, 0, 0, 1),
            ("dealer", 2, 1, 0, 1, 2),
        ]
    )


def test_redelivered_rows_count_as_late_but_not_as_lost_versions(rows):
    columns = [
        "batch_no",
        "prior_mark",
        "late_rows",
        "lost_versions",
        "max_lag_seconds",
    ]
    assert collect_multiset(load_audits.late_rows(rows), *columns) == collect_multiset(
        [(1, None, 0, 0, None), (2, day(3), 2, 1, 2 * 24 * 3600)]
    )


def test_batch_summary_counts_new_corrected_reassigned_and_duplicate_sales(rows):
    assert collect_multiset(
        load_audits.summarize_delivery_changes(rows)
    ) == collect_multiset([(1, 2, 0, 0, 0, 700, 0), (2, 2, 1, 1, 1, 300, -30)])


def test_reconciles_daily_totals_with_fact_table(rows, star):
    reconciliation_df = load_audits.reconcile_daily_totals(rows, star)
    assert collect_multiset(
        reconciliation_df, "date_id", "source_revenue", "fact_revenue", "outcome"
    ) == collect_multiset(
        [
            (None, 0, 100, "fact_only"),
            ("DT0", 0, 100, "fact_only"),
            ("DT1", 700, 600, "differs"),
            ("DT2", 200, 200, "equal"),
            ("DT9", 70, 0, "source_only"),
        ]
    )


def test_join_coverage_flags_dimensions_with_unmatched_sales(rows, star):
    coverage_df = load_audits.compute_join_coverage(rows, star.dimensions)
    assert collect_multiset(coverage_df.drop("units_sold")) == collect_multiset(
        [
            (True, True, True, True, 2, 800, 0.5),
            (False, True, True, True, 1, 100, 0.25),
            (True, False, True, False, 1, 70, 0.25),
        ]
    )


def test_location_rollup_counts_distinct_dealers_per_subtotal(spark, rows):
    rollup_df = compute_location_rollup(
        rows, create_df(spark, BRANCH_DETAILS_SCHEMA, LOCATION_ROWS)
    )
    assert collect_multiset(
        rollup_df, "breakdown", "sales_region", "city", "revenue", "dealer_count"
    ) == collect_multiset(
        [
            ("city", "East", "Oslo", 870, 2),
            ("city", None, None, 100, 1),
            ("region", "East", None, 870, 2),
            ("region", None, None, 100, 1),
            ("total", None, None, 970, 2),
        ]
    )


def test_imputes_nulls_with_group_mean_and_falls_back_to_global_mean(spark):
    input_rows = [
        ("a", 10),
        ("a", 20),
        ("a", None),
        ("b", None),
        (None, 60),
        (None, None),
    ]
    revenue_df = create_df(spark, "model_id string, revenue int", input_rows)
    imputed_df = fill_with_means(
        revenue_df, revenue_df, "model_id", {"revenue": "filled"}
    )
    assert collect_multiset(
        imputed_df.filter("filled").drop("filled")
    ) == collect_multiset([("a", 15), ("b", 30), (None, 30)])


def test_recovers_missing_id_only_from_unambiguous_name(spark):
    with_ids = [("D1", "Acme"), (" d1", "ACME"), ("D2", "Zed"), ("D3", "Zed")]
    without_ids = [(None, " acme"), ("", "Zed"), (None, None)]
    input_rows = [
        make_sale(n, dealer_id=id_, dealer_name=name)
        for n, (id_, name) in enumerate(with_ids + without_ids)
    ]
    assert collect_multiset(
        recovered_ids(sales(spark, *input_rows)).drop("dimension")
    ) == collect_multiset([(4, 1, "D1"), (5, 2, None), (6, 0, None)])
