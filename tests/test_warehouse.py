"""End-to-end load tests: a worked example, restarts, corrections and validation checks."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from starlot.errors import LoadModeError, ReconciliationError
from starlot.operators.quality import require_row_counts_match
from starlot.operators.star_join import with_dimension_attributes
from starlot.reports.sales_kpis import yearly_units_by_branch_name
from starlot.schemas import (
    BRANCH_DETAILS_SCHEMA,
    DEALER_DETAILS_SCHEMA,
    PARTNER_FEED_SCHEMA,
    SALE_FIELDS_SCHEMA,
    SALE_HEADER,
)
from starlot.sources.plain_sales import as_sale_fields
from starlot.star import DATE, DEALER, GRAIN, MODEL
from starlot.warehouse import accumulating, batch
from starlot.warehouse.accumulating import AccumulatingWarehouse
from starlot.warehouse.batch import LoadStep, Warehouse
from starlot.warehouse.consolidated import ConsolidatedWarehouse
from starlot.warehouse.live import LiveWarehouse
from starlot.warehouse.silver import SalesCleanser, rebuild_cleansed_silver
from tests.awkward_tables import CSV_HEADER
from tests.support import collect_multiset, day, create_df, make_sale, sales

# Synthetic data: a quoted comma, one date code shared by two days, and a model ID without a hyphen.
WEEKLY_FILE_LINES = [
    CSV_HEADER,
    'BR02,DL01,Van-M10,700,1,DT46,28,5,2020,Harbour,"Lund, Berg and Sons",Vanto',
    "BR01,DL02,Van-M12,2100,3,DT46,30,5,2020,Airport,Okoye Cars,Vanto",
    "XB09,XD09,ZM13,2400,3,DT47,31,5,2020,Uptown,New Wheels,Zeta",
]

INITIAL_ROWS = [
    make_sale(1),
    make_sale(2, dealer_id="D2"),
    make_sale(3, dealer_id=None),
]
INCREMENTAL_ROWS = [
    make_sale(
        2, dealer_id="D0", dealer_name="Zed", revenue=70, modified_at=day(2), batch_no=2
    ),
    make_sale(4, dealer_name="Acme Ltd", modified_at=day(2), batch_no=2),
]


@pytest.fixture
def reopen(spark, tmp_path, prefix):
    """Return a factory that reopens the same warehouse, simulating a separate process."""
    return lambda: Warehouse(spark, f"{tmp_path}/warehouse", prefix)


def collect_revenue_by_dealer(warehouse: Warehouse | LiveWarehouse):
    return collect_multiset(
        with_dimension_attributes(warehouse.read()),
        DEALER.key,
        "dealer_name",
        "revenue",
    )


def rename_to_header_columns(df):
    return df.select(*SALE_FIELDS_SCHEMA.names).toDF(*SALE_HEADER)


def crash(*_arguments, **_notes):
    raise OSError("storage is away")


def test_weekly_file_loads_into_star_schema_idempotently(spark, reopen):
    lines_df = create_df(
        spark,
        "file_name string, line_text string",
        [("w.csv", x) for x in WEEKLY_FILE_LINES],
    )
    assert collect_multiset(reopen().load_lines(lines_df, "week-22"), "old_rows") == {
        (None,): 3
    }
    assert collect_multiset(reopen().load_lines(lines_df, "week-22"), "old_rows") == {
        (1,): 3
    }

    star = reopen().gold.read()
    assert collect_multiset(star.fact, *GRAIN, "revenue") == collect_multiset(
        [(2, 1, 1, 1, 700), (1, 2, 2, 1, 2100), (3, 3, 3, 2, 2400)]
    )
    assert collect_multiset(star.dimensions[MODEL]) == collect_multiset(
        [
            (1, "Van-M10", "Van", "M10"),
            (2, "Van-M12", "Van", "M12"),
            (3, "ZM13", "ZM13", None),
        ]
    )
    assert collect_multiset(star.dimensions[DATE]) == collect_multiset(
        [(1, "DT46", 28, 5, 2020), (2, "DT47", 31, 5, 2020)]
    )
    assert (1, "DL01", "Lund, Berg and Sons") in collect_multiset(
        star.dimensions[DEALER]
    )


def test_load_restarted_after_each_step_matches_uninterrupted_load(spark, reopen):
    reopen().load(sales(spark, *INITIAL_ROWS), incremental=False)
    initial_revenue = collect_revenue_by_dealer(reopen())
    source_df = sales(spark, *INITIAL_ROWS, *INCREMENTAL_ROWS)

    for step in LoadStep:
        assert reopen().bronze.marks.read().first()["high_mark"] == day(1)
        reopen().load(source_df, incremental=True, stop_after=step)
        if step in (LoadStep.BRONZE, LoadStep.SILVER):
            assert collect_revenue_by_dealer(reopen()) == initial_revenue

    warehouse = reopen()
    assert warehouse.bronze.read().count() == 5
    assert warehouse.bronze.marks.read().first()["high_mark"] == day(2)
    assert collect_revenue_by_dealer(warehouse) == collect_multiset(
        [(1, "Acme Ltd", 200), (3, "Zed", 70), (None, None, 100)]
    )


def test_incremental_load_merges_only_affected_dates(spark, reopen, monkeypatch):
    initial_rows = [
        make_sale(n, date_id=code)
        for n, code in enumerate(["DT1", "DT2", "DT2", "DT3", None])
    ]
    updated_rows = [
        make_sale(n, date_id="DT3", modified_at=day(2), batch_no=2) for n in (1, 4)
    ]
    reopen().load(sales(spark, *initial_rows), incremental=False)
    original_merge = batch.merge_fact
    merged_date_keys = []

    def merge_spy(table, df, *args, **kwargs):
        merged_date_keys.extend(row[DATE.key] for row in df.collect())
        original_merge(table, df, *args, **kwargs)

    monkeypatch.setattr(batch, "merge_fact", merge_spy)
    reopen().load(sales(spark, *initial_rows, *updated_rows), incremental=True)

    assert sorted(merged_date_keys) == [2, 3, 3, 3]
    assert collect_multiset(
        reopen().read().fact, DATE.key, "revenue"
    ) == collect_multiset([(1, 100), (2, 100), (3, 300)])


def test_load_without_new_rows_leaves_table_versions_unchanged(spark, reopen):
    source_df = sales(spark, *INITIAL_ROWS)
    reopen().load(source_df, incremental=False)
    initial_versions = [table.version() for table in reopen().tables]

    reopen().load(source_df, incremental=True)

    assert [table.version() for table in reopen().tables] == initial_versions


def test_rows_ingested_between_loads_are_merged_into_fact(spark, reopen):
    reopen().load(sales(spark, make_sale(1)), incremental=False)
    reopen().bronze.ingest(
        sales(spark, make_sale(1, date_id="DT2", modified_at=day(2)))
    )

    reopen().load(
        sales(spark, make_sale(2, date_id="DT3", modified_at=day(3))), incremental=True
    )

    assert collect_multiset(
        reopen().read().fact, DATE.key, "revenue"
    ) == collect_multiset([(2, 100), (3, 100)])


def test_merge_is_fully_rerun_after_reconciliation_failure(spark, reopen, monkeypatch):
    reopen().load(sales(spark, make_sale(1)), incremental=False)
    updates_df = sales(spark, make_sale(1, date_id="DT2", modified_at=day(2)))
    original_merge = batch.merge_fact

    def merge_with_duplicates(table, df, *_args, **kwargs):
        original_merge(table, df.union(df), **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(batch, "merge_fact", merge_with_duplicates)
        reopen().load(updates_df, incremental=True)
    reopen().load(updates_df, incremental=True)

    assert collect_multiset(reopen().read().fact, DATE.key, "revenue") == {(2, 100): 1}


def test_date_code_load_ingests_only_later_dates_and_recovers_from_crash(
    spark, reopen, monkeypatch
):
    initial_rows = [
        make_sale(1, date_id="DT9"),
        make_sale(2, date_id="DT9"),
        make_sale(3, date_id="soon"),
    ]
    incremental_rows = [
        make_sale(4, date_id="DT9"),
        make_sale(5, date_id="DT10", dealer_name="Acme Ltd", revenue=7),
    ]
    source_df = rename_to_header_columns(sales(spark, *initial_rows, *incremental_rows))
    reopen().load_days(rename_to_header_columns(sales(spark, *initial_rows)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(batch, "merge_fact", crash)
        reopen().load_days(source_df)

    reopen().load_days(source_df)

    assert collect_revenue_by_dealer(reopen()) == collect_multiset(
        [(1, "Acme Ltd", 200), (1, "Acme Ltd", 7)]
    )
    silver_df = spark.read.parquet(f"{reopen().root}/silver/days")
    assert collect_multiset(silver_df, "extraction", "model_name") == {
        (1, "M1"): 2,
        (2, "M1"): 1,
    }


def test_date_code_load_accounts_for_all_rows_and_quarantines_outlier_code(
    spark, reopen, caplog
):
    def make_dated_sale(date_code: str | None, sale_day: int, revenue: int) -> dict:
        return make_sale(revenue, date_id=date_code, sale_day=sale_day, revenue=revenue)

    valid_rows = [
        make_dated_sale("DT01245", 5, 1),
        make_dated_sale("DT01246", 6, 2),
        make_dated_sale("DT01246", 32, 4),
    ]
    invalid_rows = [
        make_dated_sale("DT91246", 6, 8),
        make_dated_sale(None, 6, 16),
        make_dated_sale("soon", 6, 32),
    ]
    late_row = make_dated_sale("DT01245", 5, 64)
    next_day_row = make_dated_sale("DT01247", 7, 128)

    assert reopen().load_days(sales(spark, *valid_rows, *invalid_rows)) == (3, 3, 0)
    assert reopen().load_days(
        sales(spark, *valid_rows, *invalid_rows, late_row, next_day_row)
    ) == (1, 3, 4)

    assert "at least 1 skipped rows came late" in caplog.text
    assert collect_multiset(reopen().read().fact, "revenue") == collect_multiset(
        zip([1, 6, 128])
    )
    assert collect_multiset(
        reopen().day_bronze.quarantined(2), "revenue", "reason"
    ) == collect_multiset(
        [(8, "unconfirmed_code"), (16, "unreadable_code"), (32, "unreadable_code")]
    )


def test_cleansed_load_normalizes_ids_and_quarantines_incomplete_sales(
    spark, reopen, prefix
):
    cleanser = SalesCleanser(
        create_df(spark, BRANCH_DETAILS_SCHEMA, [("B1", "Oslo", "North", None)]),
        create_df(
            spark,
            DEALER_DETAILS_SCHEMA,
            [("D1", "fleet", None), ("d2", "flagship", None)],
        ),
    )
    initial_rows = [
        make_sale(1),
        make_sale(2, dealer_id="d2"),
        make_sale(3, dealer_id="D3", modified_at=day(5)),
    ]
    incremental_rows = [
        make_sale(
            4,
            dealer_id=" d1\t",
            date_id="dt1",
            dealer_name=" ",
            modified_at=day(2),
            batch_no=2,
        ),
        make_sale(3, dealer_id=" d3", revenue=None, modified_at=day(6), batch_no=2),
    ]
    reopen().load(sales(spark, *initial_rows), incremental=False, cleansing=cleanser)
    reopen().load(
        sales(spark, *incremental_rows),
        incremental=True,
        cleansing=cleanser,
        is_delivery=True,
    )

    columns = ["dealer_id", "dealer_name", "dealer_type", "city", "revenue"]
    assert collect_multiset(
        with_dimension_attributes(reopen().read()), *columns
    ) == collect_multiset(
        [("D1", "Acme", "fleet", "Oslo", 200), ("D2", "Acme", None, "Oslo", 100)]
    )
    quarantine_df = spark.table(f"{prefix}silver.quarantined_sales")
    assert collect_multiset(quarantine_df, "raw.dealer_id", "missing_columns") == {
        (" d3", "revenue"): 1
    }
    with pytest.raises(LoadModeError, match="begun with cleansing"):
        reopen().load(sales(spark), incremental=True)


def test_files_accumulate_exactly_once_after_crash(
    spark, tmp_path, prefix, monkeypatch
):
    def create_lines_df(file_name: str, revenue: int, dealer_name: str):
        # Synthetic data: a header, a valid line and a truncated line.
        lines = [
            CSV_HEADER,
            f"B1,D1,Van-M1,{revenue},1,DT1,1,1,2024,North,{dealer_name},Vanto",
            "B1,",
        ]
        return create_df(
            spark, "file_name string, line_text string", [(file_name, x) for x in lines]
        )

    warehouse = AccumulatingWarehouse(spark, str(tmp_path), prefix)
    warehouse.add_files(create_lines_df("a.csv", 700, "Acme"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(accumulating, "add_to_fact", crash)
        warehouse.add_files(create_lines_df("b.csv", 50, "Acme Ltd"))
    AccumulatingWarehouse(spark, str(tmp_path), prefix).add_files(
        create_lines_df("a.csv", 700, "Acme")
    )

    assert collect_multiset(spark.table(f"{prefix}gold.fact_sales_priced")) == {
        (1, 1, 1, 1, 750, 2, 375.0): 1
    }
    assert collect_multiset(spark.table(f"{prefix}gold.dim_dealer")) == {
        (1, "D1", "Acme Ltd"): 1
    }
    silver_df = spark.table(f"{prefix}silver.car_sales")
    assert collect_multiset(
        silver_df, "run", "revenue", "model_name"
    ) == collect_multiset([(1, 700, "M1"), (2, 50, "M1")])
    quarantine_df = spark.read.parquet(f"{tmp_path}/bronze/added_sales").filter(
        "verdict = 'quarantine'"
    )
    assert collect_multiset(quarantine_df, "line_text", "reason") == {
        ("B1,", "field_count"): 2
    }


def test_consolidated_sources_share_dimensions_and_preserve_raw_rejected_rows(
    spark, tmp_path, prefix
):
    base_message = {
        "dealer_id": " d1",
        "units_text": "2",
        "sale_date_text": "01-jan-2024",
    }
    valid_message, invalid_message = (
        {**base_message, "feed_id": n, "revenue_text": x}
        for n, x in enumerate(["0.505", "?"])
    )
    feed_df = create_df(
        spark, PARTNER_FEED_SCHEMA, [valid_message, valid_message, invalid_message]
    )
    warehouse = ConsolidatedWarehouse(spark, str(tmp_path), prefix)
    warehouse.load(sales(spark), feed_df)

    sales_df = sales(
        spark, make_sale(1), make_sale(2, dealer_id="A0"), make_sale(3, sale_month=13)
    )
    rejected_df = warehouse.load(sales_df, feed_df).rejected

    assert collect_multiset(
        warehouse.read().fact, "origin", DEALER.key, DATE.key, "revenue"
    ) == collect_multiset(
        [
            ("database", 1, 1, 100),
            ("database", 2, 1, 100),
            ("feed", 1, 1, Decimal("0.51")),
        ]
    )
    reasons = dict(rejected_df.select("origin", "reason").collect())
    assert reasons == {"database": "sale_date", "feed": "revenue"}
    assert (
        json.loads(rejected_df.filter("origin = 'feed'").first().raw) == invalid_message
    )


def test_plain_source_allows_column_case_and_wider_types_but_rejects_missing_fields(
    spark,
):
    source_df = rename_to_header_columns(sales(spark, make_sale(1)))
    source_df = source_df.toDF(*(name.upper() for name in source_df.columns))
    bigint_df = source_df.withColumn("REVENUE", source_df["REVENUE"].cast("bigint"))
    result_df = as_sale_fields(bigint_df)

    assert result_df.dtypes == sales(spark).select(*SALE_FIELDS_SCHEMA.names).dtypes
    assert result_df.first().asDict() == {
        name: make_sale(1)[name] for name in SALE_FIELDS_SCHEMA.names
    }
    with pytest.raises(AnalysisException, match="dealer_name"):
        as_sale_fields(source_df.drop("DealerName"))
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        as_sale_fields(
            bigint_df.withColumn("REVENUE", bigint_df["REVENUE"] * 2**31)
        ).collect()


def test_merge_load_ingests_late_row_within_lookback_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        make_sale(1, modified_at=day(10)),
        make_sale(2, modified_at=day(10)),
    ]
    late_row = make_sale(3, dealer_name="Old Name", modified_at=day(9), batch_no=2)
    too_late_row = make_sale(4, modified_at=day(8), batch_no=2)
    updated_row = make_sale(
        2,
        dealer_id="D2",
        dealer_name="Zed",
        revenue=70,
        modified_at=day(11),
        batch_no=2,
    )
    source_df = sales(spark, *initial_rows, late_row, too_late_row, updated_row)
    lookback = timedelta(days=2)
    warehouse, failing_warehouse = (
        LiveWarehouse(spark, str(tmp_path)) for _ in range(2)
    )
    monkeypatch.setattr(failing_warehouse.fact, "catch_up", crash)
    warehouse.load(sales(spark, *initial_rows))
    with pytest.raises(OSError, match="away"):
        failing_warehouse.load(source_df, lookback)

    warehouse.load(source_df, lookback)

    assert collect_revenue_by_dealer(warehouse) == collect_multiset(
        [(1, "Acme", 200), (2, "Zed", 70)]
    )


def test_load_mode_must_match_warehouse_state(spark, reopen):
    with pytest.raises(LoadModeError, match="run a full load"):
        reopen().load(sales(spark), incremental=True)
    reopen().set_up()
    reopen().load(sales(spark, *INITIAL_ROWS), incremental=False)
    with pytest.raises(LoadModeError, match="run an incremental load"):
        reopen().load(sales(spark), incremental=False)


def test_set_up_registers_existing_tables_in_new_catalog(spark, reopen, prefix):
    original_warehouse = reopen()
    original_warehouse.set_up()
    original_warehouse.gold.dimensions[DEALER].publish(
        create_df(spark, DEALER.schema, [(1, "D1", "Acme")])
    )

    reopened_warehouse = Warehouse(spark, original_warehouse.root, f"{prefix}other_")
    reopened_warehouse.set_up()

    assert collect_multiset(spark.table(f"{prefix}other_gold.dim_dealer")) == {
        (1, "D1", "Acme"): 1
    }
    assert reopened_warehouse.gold.fact.version().number == 1


def test_fact_reconciliation_failure_does_not_advance_watermarks(
    spark, reopen, monkeypatch
):
    original_merge = batch.merge_fact
    monkeypatch.setattr(
        batch,
        "merge_fact",
        lambda table, df, *args, **kwargs: original_merge(table, df.limit(1)),
    )
    with pytest.raises(ReconciliationError, match="300"):
        reopen().load(sales(spark, *INITIAL_ROWS), incremental=False)
    assert not reopen().bronze.marks.exists()


def test_incomplete_correction_quarantines_sale(spark, tmp_path):
    correction = make_sale(1, dealer_id=" \t", revenue=None, modified_at=day(2))
    sales(
        spark, make_sale(1), correction, make_sale(2, dealer_id=" d2 ")
    ).write.parquet(f"{tmp_path}/bronze")

    result = rebuild_cleansed_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")

    assert collect_multiset(result.accepted, "sale_ref", "dealer_id") == {(2, "D2"): 1}
    assert collect_multiset(result.rejected, "sale_ref", "missing_columns") == {
        (1, "dealer_id,revenue"): 1
    }


def test_row_count_mismatch_raises_reconciliation_error(spark):
    require_row_counts_match("sales", spark.range(5), spark.range(2), spark.range(3))
    with pytest.raises(ReconciliationError, match="5 sales went in, but 4"):
        require_row_counts_match(
            "sales", spark.range(5), spark.range(2), spark.range(2)
        )


def test_yearly_report_sorts_branches_by_units_sold_descending(spark):
    rows = [
        (2024, "A", 1),
        (2024, "B", 2),
        (2024, "B", 3),
        (2024, "C", None),
        (None, "A", 1),
    ]
    report_df = yearly_units_by_branch_name(
        create_df(spark, "sale_year int, branch_name string, units_sold int", rows)
    )
    assert report_df.collect() == [
        (None, "A", 1),
        (2024, "B", 5),
        (2024, "A", 1),
        (2024, "C", None),
    ]
