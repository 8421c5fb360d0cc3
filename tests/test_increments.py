"""Silver merges, running totals and streams must not depend on input batching or order."""

from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from starlot.functions.sales import measure_sums
from starlot.operators.dedupe import current_sales
from starlot.operators.star_join import with_dimension_attributes
from starlot.schemas import BRONZE_SALES_SCHEMA
from starlot.sources.csv_files import stream_lines
from starlot.sources.versioned import VersionedTable
from starlot.star import DEALER, MEASURES, NATURAL_IDS
from starlot.streaming import landing, monitors
from starlot.streaming.inbox import backfill, drain, run_streams, watch_folder
from starlot.streaming.merging import merge_each_delivery
from starlot.warehouse.live import LiveWarehouse, monthly_dealer_summary
from starlot.warehouse.merged_silver import MergedSilver
from tests.awkward_tables import CSV_HEADER, generate_edge_case_tables
from tests.support import collect_multiset, day, create_df, make_sale, sales


def generate_random_batches(spark, num_batches: int):
    rows = generate_edge_case_tables(seed=3)["car_sales"]
    Random(num_batches).shuffle(rows)
    return sales(spark, *rows), [
        sales(spark, *rows[start::num_batches]) for start in range(num_batches)
    ]


def test_silver_merge_writes_only_changed_rows(spark, tmp_path):
    silver = MergedSilver(spark, str(tmp_path))
    silver.merge(
        sales(spark, *(make_sale(ref, modified_at=day(5)) for ref in (1, 11, 21)))
    )
    files_before = set(silver.table.read().inputFiles())
    batch_df = sales(
        spark,
        make_sale(1, revenue=1),
        make_sale(11, revenue=2, modified_at=day(6)),
        make_sale(12),
    )

    for _ in range(2):
        silver.merge(batch_df)

    assert collect_multiset(
        silver.read(), "sale_ref", "revenue", "merge_action"
    ) == collect_multiset(
        [(1, 100, "kept"), (11, 2, "updated"), (12, 100, "inserted"), (21, 100, "kept")]
    )
    changes_df = silver.changes_since(1)
    assert collect_multiset(
        changes_df, "sale_ref", "revenue", "sign"
    ) == collect_multiset([(11, 100, -1), (11, 2, 1), (12, 100, 1)])
    assert silver.version() == 2
    assert set(silver.table.read().inputFiles()) == files_before | set(
        changes_df.inputFiles()
    )


@pytest.mark.parametrize(("history", "keeps_base"), [(2, False), (30_000, True)])
def test_change_set_compaction_preserves_sales_and_totals(
    spark, tmp_path, history, keeps_base
):
    silver = MergedSilver(spark, f"{tmp_path}/silver", max_change_sets=2)
    summary = monthly_dealer_summary(spark, f"{tmp_path}/summary")
    silver.merge(sales(spark, *(make_sale(ref) for ref in range(history))))
    summary.catch_up(silver)
    base_files = set(silver.table.read().inputFiles())

    for version in (2, 3, 4):
        silver.merge(
            sales(spark, make_sale(1, revenue=version, modified_at=day(version)))
        )
    summary.catch_up(silver)

    assert len(silver.table.version().folders) == 2
    assert (base_files < set(silver.table.read().inputFiles())) == keeps_base
    assert collect_multiset(silver.read(), "revenue") == {(100,): history - 1, (4,): 1}
    assert collect_multiset(summary.read(), "sale_count", "revenue") == {
        (history, 100 * history - 96): 1
    }


def test_summary_catches_up_across_multiple_merges(spark, tmp_path):
    silver = MergedSilver(spark, f"{tmp_path}/silver")
    summary = monthly_dealer_summary(spark, f"{tmp_path}/summary")
    silver.merge(sales(spark, make_sale(1), make_sale(2, sale_year=2023)))
    summary.catch_up(silver)

    silver.merge(
        sales(
            spark,
            make_sale(1, revenue=None, modified_at=day(2)),
            make_sale(3, sale_year=None),
        )
    )
    silver.merge(
        sales(
            spark,
            *(make_sale(ref, dealer_id=None, modified_at=day(3)) for ref in (2, 3)),
        )
    )
    for _ in range(2):
        summary.catch_up(silver)

    assert collect_multiset(summary.read()) == collect_multiset(
        [("D1", 2024, 1, 1, None, 1), (None, 2024, 1, 2, 200, 2)]
    )


def test_streaming_warehouse_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    all_sales_df, batches = generate_random_batches(spark, 3)

    def ingest_batch(warehouse: LiveWarehouse, batch_df) -> None:
        job = partial(
            merge_each_delivery, merge=warehouse.merge, checkpoint=f"{tmp_path}/state"
        )
        backfill([batch_df], f"{tmp_path}/inbox", job)

    def raise_storage_error(*_args, **_kwargs):
        raise OSError("storage is away")

    healthy, failing = (LiveWarehouse(spark, f"{tmp_path}/warehouse") for _ in range(2))
    monkeypatch.setattr(failing.fact.table, "rewrite", raise_storage_error)
    ingest_batch(healthy, batches[0])
    initial_keys = collect_multiset(
        healthy.read().dimensions[DEALER], DEALER.key, "dealer_id"
    )
    with pytest.raises(StreamingQueryException, match="storage is away"):
        ingest_batch(failing, batches[1])
    ingest_batch(healthy, batches[2])

    expected_df = current_sales(all_sales_df).groupBy(*NATURAL_IDS).agg(*measure_sums())
    assert collect_multiset(
        with_dimension_attributes(healthy.read()), *NATURAL_IDS, *MEASURES
    ) == collect_multiset(expected_df)
    assert initial_keys <= collect_multiset(
        healthy.read().dimensions[DEALER], DEALER.key, "dealer_id"
    )


def test_stream_deduplicates_records_after_checkpoint_loss(spark, tmp_path):
    all_sales_df, batches = generate_random_batches(spark, 3)
    job = partial(landing.append_first_copies, folder=f"{tmp_path}/records")

    backfill(
        batches[:2], f"{tmp_path}/inbox", partial(job, checkpoint=f"{tmp_path}/lost")
    )
    backfill(
        batches[2:], f"{tmp_path}/inbox", partial(job, checkpoint=f"{tmp_path}/new")
    )

    expected_df = all_sales_df.drop("batch_no").distinct()
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/records").drop(landing.DAY_COLUMN)
    ) == collect_multiset(expected_df)


def test_late_record_lookup_reads_only_matching_day_partitions(spark, tmp_path):
    def make_records(*days: int):
        return sales(spark, *(make_sale(n, modified_at=day(n)) for n in days)).drop(
            "batch_no"
        )

    landing.append_new_records(make_records(*range(1, 10)), str(tmp_path))

    scanned_files = landing.read_matching_days(
        make_records(2, 9, 10), str(tmp_path)
    ).inputFiles()

    assert {file.split("/")[-2][-10:] for file in scanned_files} == {
        "2024-01-02",
        "2024-01-09",
    }


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    for ref in range(3):
        sales(spark, make_sale(ref)).write.parquet(f"{tmp_path}/inbox", mode="append")
    stream_df = watch_folder(
        spark, f"{tmp_path}/inbox", BRONZE_SALES_SCHEMA, max_batch_bytes=1
    )
    batch_sizes = []
    drain(
        merge_each_delivery(
            stream_df,
            lambda batch_df: batch_sizes.append(batch_df.count()),
            f"{tmp_path}/c",
        )
    )
    assert batch_sizes == [1, 1, 1]


def test_csv_files_are_streamed_into_silver_and_quarantine(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for week in (1, 2):
        # Synthetic input: a header, a valid line and a truncated line.
        lines = [
            CSV_HEADER,
            f"B1,D1,Van-M{week},9,2,DT1,1,1,2024,North,Acme,Vanto",
            "B1,D1",
        ]
        (tmp_path / "inbox" / f"week{week}.csv").write_bytes(
            "\r\n".join(lines).encode()
        )
        stream_df = stream_lines(spark, f"{tmp_path}/inbox")
        drain(
            landing.append_good_lines(
                stream_df, f"{tmp_path}/silver", f"{tmp_path}/state/good"
            ),
            landing.append_bad_lines(
                stream_df, f"{tmp_path}/bad", f"{tmp_path}/state/bad"
            ),
        )

    silver_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("silver", "bad")
    )
    assert collect_multiset(
        silver_df, "model_name", "revenue_per_unit_sold"
    ) == collect_multiset([("M1", 4.5), ("M2", 4.5)])
    assert collect_multiset(quarantine_df, "file_name", "reason") == collect_multiset(
        (f"week{n}.csv", "field_count") for n in (1, 2)
    )


def test_stream_failure_stops_concurrent_streams(spark, tmp_path):
    sales(spark, make_sale(1)).write.parquet(f"{tmp_path}/inbox")
    stream_df = watch_folder(spark, f"{tmp_path}/inbox", BRONZE_SALES_SCHEMA)
    streams = {
        "healthy": stream_df,
        "failing": stream_df.filter("assert_true(revenue < 0) IS NULL"),
    }
    writers = [
        landing.append_rows(df, f"{tmp_path}/{name}", f"{tmp_path}/state/{name}")
        for name, df in streams.items()
    ]
    with pytest.raises(StreamingQueryException, match="is not true"):
        run_streams("1 second", *writers)
    assert not spark.streams.active


def test_replayed_batch_does_not_double_count_unknown_members(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), monitors.UNKNOWN_MEMBERS_SCHEMA)
    dimensions = {DEALER: create_df(spark, DEALER.schema, [(1, "D1", "Acme")])}
    for batch_id in (0, 1, 1):
        batch_df = sales(
            spark,
            make_sale(1),
            make_sale(2, dealer_id="D9", modified_at=day(5 - batch_id)),
        )
        monitors.add_unknown_members(batch_df, str(batch_id), dimensions, table)
    assert collect_multiset(table.read()) == {("dealer", "D9", 2, day(4), day(5)): 1}


def test_first_batch_of_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    table = VersionedTable(
        spark, f"{tmp_path}/unknown", monitors.UNKNOWN_MEMBERS_SCHEMA
    )
    dimensions = {DEALER: create_df(spark, DEALER.schema, [])}
    job = partial(monitors.track_unknown_members, dimensions=dimensions, table=table)
    for dealer_id in ("D8", "D9"):
        batch_df = sales(spark, make_sale(1, dealer_id=dealer_id))
        run_dir = f"{tmp_path}/{dealer_id}"
        backfill(
            [batch_df], f"{run_dir}/inbox", partial(job, checkpoint=f"{run_dir}/state")
        )
    assert collect_multiset(table.read(), "natural_id") == collect_multiset(
        zip(["D8", "D9"])
    )
