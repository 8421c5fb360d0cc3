"""Tests for merges into the gold dimension and fact tables."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlot.errors import ReconciliationError
from starlot.operators.dimensions import with_row_order
from starlot.operators.star_join import with_dimension_attributes
from starlot.schemas import FACT_SALES_SCHEMA
from starlot.sources.inputs import read_stored_star, stored_star_paths
from starlot.sources.scratch import stage
from starlot.sources.versioned import VersionedTable
from starlot.star import DATE, DEALER, MEASURES, NATURAL_IDS, Star
from starlot.warehouse.export import export_star
from starlot.warehouse.gold import (
    FactTable,
    GoldStar,
    add_to_fact,
    merge_dimension,
    merge_fact,
)
from starlot.warehouse.named import NameKeyedStar
from starlot.warehouse.rekeying import RekeyedStar
from starlot.warehouse.yearly import YearlyFact
from tests.support import (
    collect_multiset,
    day,
    get_final_plan,
    create_df,
    make_sale,
    sales,
)

DEALERS = st.tuples(
    st.sampled_from([None, "", "D1", "d1", "D2", "É"]),
    st.sampled_from([None, "", "A", "B"]),
)
DEALER_BATCHES = st.lists(st.lists(DEALERS, max_size=8), min_size=2, max_size=3)


@pytest.fixture
def gold(spark, tmp_path, prefix) -> GoldStar:
    star = GoldStar(spark, f"{tmp_path}/gold", f"{prefix}gold")
    star.register()
    return star


def create_versioned_table(spark, folder, schema, rows) -> VersionedTable:
    table = VersionedTable(spark, f"{folder}/{uuid4().hex}", schema)
    table.publish(create_df(spark, schema, rows))
    return table


def create_fact_table(spark, folder, rows) -> FactTable:
    table = FactTable(spark, str(folder))
    table.publish(create_df(spark, FACT_SALES_SCHEMA, rows))
    return table


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(deliveries=DEALER_BATCHES)
def test_dimension_merge_matches_in_memory_reference(
    spark, tmp_path_factory, deliveries
):
    expected = {"D2": (2**40, "stored"), "gone": (3, "kept")}
    existing_rows = [(key, dealer, name) for dealer, (key, name) in expected.items()]
    table = create_versioned_table(
        spark, tmp_path_factory.getbasetemp(), DEALER.schema, existing_rows
    )

    for batch in deliveries:
        rows = [
            make_sale(n, dealer_id=d, dealer_name=name)
            for n, (d, name) in enumerate(batch)
        ]
        merge_dimension(table, DEALER, sales(spark, *rows))

        latest_names = {dealer: name for dealer, name in batch if dealer is not None}
        for dealer in sorted(latest_names):
            next_key = max(key for key, _ in expected.values()) + 1
            expected[dealer] = (
                expected.get(dealer, (next_key,))[0],
                latest_names[dealer],
            )
        assert collect_multiset(table.read()) == collect_multiset(
            (key, d, name) for d, (key, name) in expected.items()
        )


def test_repeated_dimension_merge_writes_no_new_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DEALER.schema)
    sales_df = sales(spark, make_sale(1), make_sale(2, dealer_id="", dealer_name=None))
    for _ in range(2):
        merge_dimension(table, DEALER, sales_df)
    assert table.version().number == 1


def test_new_surrogate_keys_can_skip_orphaned_fact_keys(spark, gold):
    gold.dimensions[DEALER].publish(create_df(spark, DEALER.schema, [(1, "D0", "Old")]))
    gold.fact.publish(create_df(spark, FACT_SALES_SCHEMA, [(1, 2, 1, 1, 50, 1)]))
    for batch_df in (sales(spark), sales(spark, make_sale(1))):
        gold.merge_dimensions(batch_df, above_fact_keys=True)
    assert collect_multiset(gold.read().dimensions[DEALER]) == collect_multiset(
        [(1, "D0", "Old"), (3, "D1", "Acme")]
    )


def test_late_arriving_row_does_not_overwrite_newer_name(spark, tmp_path):
    dealer_dimension = with_row_order(DEALER)
    table = VersionedTable(spark, str(tmp_path), dealer_dimension.schema)
    for day_of_month, name in [(1, None), (5, None), (3, "Late")]:
        row = make_sale(day_of_month, modified_at=day(day_of_month), dealer_name=name)
        merge_dimension(table, dealer_dimension, sales(spark, row))
    assert collect_multiset(table.read(), *DEALER.schema.names) == {(1, "D1", None): 1}


def test_date_merge_preserves_known_dates_and_fills_nulls_by_majority(spark, tmp_path):
    existing_rows = [(1, "DT1", 9, 1, 2024), (2, "DT2", None, None, None)]
    table = create_versioned_table(spark, tmp_path, DATE.schema, existing_rows)
    valid_rows = [
        make_sale(n, date_id="DT2", sale_day=sale_day)
        for n, sale_day in enumerate([4, 5, 5])
    ]
    invalid_rows = [make_sale(n, date_id="DT2", sale_day=32) for n in range(3, 7)]
    merge_dimension(table, DATE, sales(spark, make_sale(9), *valid_rows, *invalid_rows))
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, "DT1", 9, 1, 2024), (2, "DT2", 5, 1, 2024)]
    )


def test_fact_merge_upserts_deletes_and_preserves_unmatched_rows(spark, tmp_path):
    updated_key, unchanged_key, deleted_key, inserted_key = [
        (1, None, 1, date_key) for date_key in (1, 2, 3, None)
    ]
    existing_rows = [
        (*updated_key, 5, 1),
        (*updated_key, 6, 1),
        (*unchanged_key, 7, 1),
        (*unchanged_key, 7, 1),
        (*deleted_key, 8, 1),
    ]
    table = create_fact_table(spark, tmp_path, existing_rows)
    incoming_df = create_df(
        spark,
        FACT_SALES_SCHEMA,
        [(*updated_key, None, 2), (*inserted_key, 3, 1), (*inserted_key, 4, None)],
    )
    deletes_df = create_df(
        spark,
        FACT_SALES_SCHEMA,
        [(*deleted_key, 0, 0), (*updated_key, 0, 0), (9, 9, 9, 9, 0, 0)],
    )

    for _ in range(2):
        merge_fact(table, incoming_df, vacated=deletes_df)

    assert collect_multiset(table.read()) == {
        (*updated_key, None, 2): 1,
        (*inserted_key, 7, 1): 1,
        (*unchanged_key, 7, 1): 2,
    }
    assert table.version().number == 2


@pytest.mark.parametrize(
    ("merge", "revenue"),
    [(merge_fact, 9), (partial(add_to_fact, delivery_id="monday"), 14)],
)
def test_fact_merge_does_not_rewrite_other_date_partitions(spark, gold, merge, revenue):
    other_date_rows = [(1, 1, 1, date_key, 5, 1) for date_key in (None, 1, 1001)]
    add_to_fact(
        gold.fact,
        create_df(spark, FACT_SALES_SCHEMA, [*other_date_rows, (1, 1, 1, 1000, 5, 1)]),
        "history",
    )
    gold.fact.lay_out()
    files_before = set(gold.fact.read().inputFiles())

    merge(gold.fact, create_df(spark, FACT_SALES_SCHEMA, [(1, 1, 1, 1000, 9, None)]))

    catalog_df = spark.table(gold.fact.name)
    assert collect_multiset(catalog_df, DATE.key, "revenue") == collect_multiset(
        [(None, 5), (1, 5), (1001, 5), (1000, revenue)]
    )
    assert len(files_before & set(catalog_df.inputFiles())) == len(other_date_rows)


def test_merge_into_existing_star_writes_only_affected_date(spark, gold, data_dirs):
    gold.adopt(stored_star_paths(data_dirs["larger"]))
    existing_df = gold.fact.read()
    date_key = existing_df.dropna().first()[DATE.key]

    merge_fact(
        gold.fact, create_df(spark, FACT_SALES_SCHEMA, [(-7, -7, -7, date_key, 9, 2)])
    )

    merged_df = gold.fact.read()
    assert set(existing_df.inputFiles()) < set(merged_df.inputFiles())
    written_df = spark.read.parquet(
        *set(merged_df.inputFiles()) - set(existing_df.inputFiles())
    )
    assert collect_multiset(written_df.select(DATE.key).distinct()) == {(date_key,): 1}
    assert collect_multiset(spark.table(gold.fact.name)) == collect_multiset(
        existing_df
    ) + collect_multiset([(-7, -7, -7, date_key, 9, 2)])
    priced_df = spark.table(gold.fact.priced_name).filter("dim_dealer_key = -7")
    assert priced_df.first()["revenue_per_unit_sold"] == 4.5


def test_date_filter_on_registered_fact_prunes_partitions(spark, gold):
    gold.fact.publish(
        create_df(
            spark, FACT_SALES_SCHEMA, [(1, 1, 1, key, 5, 1) for key in (None, 7, 2**40)]
        )
    )
    gold.fact.lay_out()
    # Corrupt the other date partitions so that reading them fails the test.
    for file in gold.fact.read_keys({None, 2**40}).inputFiles():
        Path(urlparse(file).path).write_text("not Parquet")

    filtered_df = spark.table(gold.fact.name).filter("dim_date_key BETWEEN 5 AND 9")

    assert collect_multiset(filtered_df) == {(1, 1, 1, 7, 5, 1): 1}
    assert "PartitionFilters: []" not in get_final_plan(filtered_df)


def test_first_additive_merge_aggregates_duplicate_keys_in_all_dates(spark, tmp_path):
    table = create_fact_table(spark, tmp_path, [(1, 1, 1, 1, 5, 1)] * 2)
    add_to_fact(
        table, create_df(spark, FACT_SALES_SCHEMA, [(1, 1, 1, 2, 7, 1)]), "monday"
    )
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, 1, 1, 1, 10, 2), (1, 1, 1, 2, 7, 1)]
    )


def test_additive_merge_is_idempotent_when_earlier_batch_is_replayed(spark, tmp_path):
    table = create_fact_table(spark, tmp_path, [(1, None, 1, 1, 100, None)])
    batch_df = create_df(spark, FACT_SALES_SCHEMA, [(1, None, 1, 1, 10, None)])
    for delivery_id in ("monday", "tuesday", "monday"):
        reopened_table = FactTable(spark, table.location)
        add_to_fact(reopened_table, batch_df, delivery_id)
    assert collect_multiset(table.read()) == {(1, None, 1, 1, 120, None): 1}


@pytest.fixture
def yearly(spark, tmp_path) -> YearlyFact:
    dates = create_df(
        spark, DATE.schema, [(1, "DT1", 1, 1, 2021), (2, "DT2", 1, 1, 2022)]
    )
    fact = YearlyFact(f"{tmp_path}/fact", dates)
    fact.create(
        create_df(
            spark,
            FACT_SALES_SCHEMA,
            [(1, 1, 1, date_key, 5, 1) for date_key in (1, 2, 9)],
        )
    )
    return fact


def test_refreshing_year_with_no_sales_clears_only_that_partition(
    spark, tmp_path, yearly
):
    def get_other_year_mtimes() -> dict:
        files = set(tmp_path.rglob("*.parquet")) - set(
            tmp_path.glob("fact/*/part=2022/*")
        )
        return {file: file.stat().st_mtime_ns for file in files}

    mtimes_before = get_other_year_mtimes()

    yearly.refresh(2022, create_df(spark, FACT_SALES_SCHEMA, [(1, 1, 1, 1, 99, 1)]))

    assert collect_multiset(yearly.read(), "sale_year", "revenue") == collect_multiset(
        [(2021, 5), (None, 5)]
    )
    assert len(mtimes_before) == 2 and get_other_year_mtimes() == mtimes_before


def test_refresh_write_failure_preserves_existing_partition(spark, yearly):
    rows_before = collect_multiset(yearly.read())
    new_sales_df = stage(create_df(spark, FACT_SALES_SCHEMA, [(1, 1, 1, 2, 99, 1)]))
    with pytest.raises(Exception, match="is not true"):
        yearly.refresh(2022, new_sales_df.filter("assert_true(revenue < 0) IS NULL"))
    assert collect_multiset(yearly.read()) == rows_before


def test_rekeying_publishes_no_dimensions_when_fact_write_fails(
    spark, tmp_path, data_dirs
):
    star = read_stored_star(spark, data_dirs["awkward"])
    expected = collect_multiset(
        with_dimension_attributes(star), *NATURAL_IDS, *MEASURES
    )
    rekeyed = RekeyedStar(spark, str(tmp_path))
    rekeyed.publish(star)

    reduced_dimensions = {
        dimension: dimension_df.limit(1)
        for dimension, dimension_df in star.dimensions.items()
    }
    with pytest.raises(Exception, match="is not true"):
        rekeyed.publish(
            Star(
                reduced_dimensions, star.fact.filter("assert_true(revenue < 0) IS NULL")
            )
        )

    assert (
        collect_multiset(
            with_dimension_attributes(rekeyed.read()), *NATURAL_IDS, *MEASURES
        )
        == expected
    )
    assert rekeyed.key_map(DEALER).count() == star.dimensions[DEALER].count()


def test_identity_keys_increment_across_loads_and_constraints_are_checked(
    spark, tmp_path, prefix
):
    star = NameKeyedStar(spark, str(tmp_path), f"{prefix}gold")
    star.load_sales(
        sales(spark, make_sale(7), make_sale(8, model_id="no hyphen")), load_no=1
    )
    for _ in range(2):
        star.load_sales(sales(spark, make_sale(3, dealer_name="Abel")), load_no=2)
    assert collect_multiset(
        star.table("fact_sales"), "sale_id", "dealer_key"
    ) == collect_multiset([(1, 1), (2, 2)])

    spark.sql(
        f"INSERT INTO {prefix}gold.fact_sales VALUES (3, 1, 99, 1, 1, 1.00, 1, 2)"
    )
    with pytest.raises(ReconciliationError, match="in no dimension.*99"):
        star.load_sales(sales(spark, make_sale(9)), load_no=3)
    assert star.table("fact_sales").count() == 3


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_export_overwrites_previous_export_and_round_trips(
    spark, tmp_path, prefix, data_dirs, table_format
):
    for dataset_name in ("generated", "awkward"):
        star = read_stored_star(spark, data_dirs[dataset_name])
        exported = export_star(star, f"{prefix}out", str(tmp_path), table_format)

    assert collect_multiset(
        exported.fact, *FACT_SALES_SCHEMA.names
    ) == collect_multiset(star.fact)
    for dimension, dimension_df in star.dimensions.items():
        assert collect_multiset(exported.dimensions[dimension]) == collect_multiset(
            dimension_df
        )
    assert list(tmp_path.glob(f"fact_sales/*.{table_format}"))
