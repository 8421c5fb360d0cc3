"""Tests for folder reads, versioned tables, scratch storage and the database source."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, when

from starlot.errors import ConcurrentWriteError, SchemaMismatchError
from starlot.schemas import BIGINT, INT, TEXT, struct_of
from starlot.sources import partitioned, scratch
from starlot.sources.catalog import create_namespace
from starlot.sources.folders import query_folders, read_validated_folder
from starlot.sources.partitioned import PartitionedTable
from starlot.sources.scratch import stage, staging_scope
from starlot.sources.versioned import VersionedTable
from tests.support import collect_multiset, configured, create_df

ID_SCHEMA = struct_of(id=BIGINT)


def get_input_file_paths(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_registered_table_can_be_overwritten_from_its_own_data(spark, tmp_path, prefix):
    create_namespace(spark, f"{prefix}gold", str(tmp_path))
    table = VersionedTable(
        spark, f"{tmp_path}/it's a table", ID_SCHEMA, f"{prefix}gold.ids"
    )
    assert not table.exists() and table.read().isEmpty()

    table.publish(spark.range(2))
    snapshot_df = spark.table(table.name)
    table.publish(table.read().withColumn("id", col("id") + 10))

    assert collect_multiset(spark.table(table.name)) == collect_multiset([(10,), (11,)])
    assert (
        collect_multiset(snapshot_df)
        == collect_multiset(table.read(1))
        == collect_multiset([(0,), (1,)])
    )


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    table.publish(spark.range(2), delivery="first")
    failing_df = spark.range(0, 80, 1, 8).filter(assert_true(col("id") != 79).isNull())

    with pytest.raises(Exception, match="is not true"):
        table.publish(failing_df, delivery="second")

    assert (table.read().count(), table.version().notes) == (2, {"delivery": "first"})
    table.publish(spark.range(3))
    assert (table.read().count(), table.version().notes) == (3, {"delivery": "first"})


def test_external_data_is_not_copied_or_listed_for_cleanup(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/theirs")
    table = VersionedTable(spark, f"{tmp_path}/ours", ID_SCHEMA)
    table.adopt(f"{tmp_path}/theirs")
    assert table.read().count() == 2 and not list(
        (tmp_path / "ours").rglob("*.parquet")
    )

    for row_count in (3, 4, 5):
        table.publish(spark.range(row_count))
    table.note(checked=True)
    assert table.superseded_folders(keep=2) == list(table.version(2).folders.values())


@pytest.mark.parametrize("laid_out", [False, True])
def test_reads_and_rewrites_only_affected_partition_keys(
    spark, tmp_path, prefix, laid_out
):
    create_namespace(spark, f"{prefix}gold", str(tmp_path))
    table = PartitionedTable(
        spark, f"{tmp_path}/it's a table", ID_SCHEMA, "id", f"{prefix}gold.ids"
    )
    table.publish(create_df(spark, ID_SCHEMA, zip([None, -1, 1, 11, 12, 25])))
    if laid_out:
        table.lay_out()
    snapshot_df = spark.table(table.name)
    affected_keys = {None, 11, 12, 31}
    assert collect_multiset(table.read_keys(affected_keys)) == collect_multiset(
        zip([None, 11, 12])
    )

    table.rewrite(
        affected_keys, lambda df: df.filter("id = 11").union(spark.range(31, 32))
    )

    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.table(table.name))
        == collect_multiset(zip([-1, 1, 11, 25, 31]))
    )
    assert collect_multiset(snapshot_df) == collect_multiset(
        zip([None, -1, 1, 11, 12, 25])
    )
    assert len(table.superseded_folders(keep=1)) == (4 if laid_out else 0)
    with pytest.raises(ValueError, match="outside"):
        table.rewrite({1}, lambda df: spark.range(1))


def test_large_table_writes_few_files_per_key_but_splits_skewed_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(partitioned, "MAX_FOLDERS", 20)
    is_hot_key = col("id") % 3 == 0
    is_rare_key = col("id") > 119_900
    key = when(is_hot_key, 0).when(is_rare_key, col("id")).otherwise(col("id") % 20)
    table = PartitionedTable(
        spark, str(tmp_path), struct_of(ID_SCHEMA, key=BIGINT), "key"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        "spark.sql.shuffle.partitions": "200",
    }
    with configured(spark, small_partition_conf):
        table.publish(spark.range(0, 120_000, 1, 16).withColumn("key", key))

    file_counts = Counter(
        file.parent.name for file in get_input_file_paths(table.read())
    )
    assert (
        file_counts["part=0"] > 1
        and [file_counts[f"part={key}"] for key in range(1, 20)] == [1] * 19
    )
    assert len(file_counts) == 21 and table.read().count() == 120_000


def test_large_external_table_is_partitioned_only_on_first_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "SMALL_TABLE_BYTES", 100)
    spark.range(4).write.parquet(f"{tmp_path}/theirs")
    table = PartitionedTable(spark, f"{tmp_path}/ours", ID_SCHEMA, "id")
    table.adopt(f"{tmp_path}/theirs")
    for key in (0, 1):
        table.rewrite({key}, lambda df: df.union(df))

    assert (table.version().number, len(table.version().folders)) == (4, 4)
    assert collect_multiset(table.read()) == collect_multiset(zip([0, 0, 1, 1, 2, 3]))
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 4


def test_small_table_stays_unpartitioned(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ID_SCHEMA, "id")
    table.publish(spark.range(1000))
    table.rewrite(set(range(500)), lambda df: df.filter("id % 2 = 0"))
    assert len(table.version().folders) == 1 and table.read().count() == 750


def test_rewrite_detects_concurrent_write(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ID_SCHEMA, "id")

    def simulate_concurrent_write(df):
        table.publish(spark.range(3))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite({0}, simulate_concurrent_write)
    assert table.read().count() == 3


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/rows")
    error_pattern = "id should be int but is bigint; name .* missing"
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        read_validated_folder(spark, f"{tmp_path}/rows", struct_of(id=INT, name=TEXT))


def test_sql_queries_folder_directly(spark, tmp_path):
    spark.range(4).write.parquet(f"{tmp_path}/it's.here")
    statement = "SELECT sum(id) FROM IDENTIFIER(:rows)"
    assert query_folders(spark, statement, rows=f"{tmp_path}/it's.here").first()[0] == 6


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        scoped_files = get_input_file_paths(stage(outer_df))
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert stage(outer_df).count() == 3


def test_staging_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "starlot.test.shared.dir")
    spark.conf.set(scratch.CHECKPOINT_DIR, str(tmp_path))
    assert all(
        tmp_path in file.parents for file in get_input_file_paths(stage(spark.range(3)))
    )


def test_staging_on_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "starlot.test.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert stage(spark.range(3)).count() == 3

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        stage(spark.range(3))
