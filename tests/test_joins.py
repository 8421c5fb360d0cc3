import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starlot.operators.facts import join_on_grain
from starlot.operators.joins import (
    build_key_range_predicate,
    build_hot_key_predicate,
    join_null_safe,
    lookup_join,
    prefilter_by_keys,
    upsert,
)
from starlot.operators.star_join import resolve_surrogate_keys
from starlot.sizes import fits_broadcast
from starlot.star import DEALER, GRAIN
from tests.support import (
    LARGE_DATA_CONF,
    collect_multiset,
    configured,
    get_final_plan,
    create_df,
)

# Lower the AQE thresholds from hundreds of megabytes to kilobytes, without forcing skew joins.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows, a third of which have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 120_000, 1, 8).withColumn("key", key)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how, settings):
    df = create_df(
        spark, "key int, n int", [(1, 1), (1, 1), (1, 2), (2, 3), (None, 4), (9, 5)]
    )
    lookup_df = create_df(
        spark, "key int, name string", [(1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    with configured(spark, settings):
        assert collect_multiset(
            lookup_join(df, lookup_df, "key", how)
        ) == collect_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [1, None, 7])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_result_is_independent_of_detected_hot_key(spark, how, hot_key):
    df = create_df(
        spark, "key int, n int", [(1, 1), (1, 1), (1, 2), (2, 3), (None, 4), (9, 5)]
    )
    lookup_df = create_df(
        spark,
        "key bigint, name string",
        [(1, "a"), (2, None), (2**40, ""), (None, "d")],
    )
    skew_sample_df = spark.range(5000).select(lit(hot_key).cast("int").alias("key"))
    with configured(spark, LARGE_DATA_CONF):
        salted_df = lookup_join(
            df, lookup_df, "key", how, skewed_like=skew_sample_df, null_safe=True
        )
        assert collect_multiset(salted_df) == collect_multiset(
            join_null_safe(df, lookup_df, ["key"], how)
        )


def test_salting_supports_unhashable_column_types(spark):
    unhashable_exprs = [
        "named_struct('tags', map(id, id)) AS nested",
        "parse_json(string(id)) AS loose",
    ]
    df = spark.range(5000).selectExpr("id % 2 AS key", *unhashable_exprs)
    lookup_df = spark.range(1)
    with configured(spark, LARGE_DATA_CONF):
        assert (
            lookup_join(
                df, lookup_df.toDF("key"), "key", "inner", skewed_like=df
            ).count()
            == 2500
        )


def test_hot_key_predicate_matches_only_frequent_keys(skewed):
    df = skewed.withColumn("key", when(col("id") % 50 != 1, col("key")))
    assert collect_multiset(
        df.filter(build_hot_key_predicate(df, ["key"])).select("key").distinct()
    ) == collect_multiset(zip([0, None]))


def test_grain_join_spreads_duplicate_fact_rows_across_partitions(spark, skewed):
    fact_df = skewed.select(*(col("key").alias(key) for key in GRAIN))
    with configured(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "200"}):
        unmatched_df = join_on_grain(
            fact_df, fact_df.filter(col(DEALER.key) == 7).distinct(), "left_anti"
        )
        partition_sizes = [
            size
            for _, size in unmatched_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 120_000 - 16 and max(partition_sizes) < 40_000 / 3


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed):
    lookup_df = spark.range(5000).toDF("key")
    assert "BroadcastHashJoin" in get_final_plan(
        lookup_join(skewed.limit(5), lookup_df, "key")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(lookup_df)
        assert "BroadcastHashJoin" not in get_final_plan(
            lookup_join(skewed.limit(5), lookup_df, "key")
        )


def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    with configured(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "200"}):
        joined_df = lookup_join(
            skewed, spark.range(5000).toDF("key"), "key", skewed_like=skewed
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 40_000 / 8


def test_lookup_rows_are_replicated_only_for_hot_keys(spark, skewed):
    lookup_df = spark.range(5000).toDF("key")
    with configured(spark, LARGE_DATA_CONF):
        assert "explode" not in get_final_plan(
            lookup_join(skewed.limit(5), lookup_df, "key")
        )
        salted_plan = get_final_plan(
            lookup_join(skewed.limit(5), lookup_df, "key", skewed_like=skewed)
        )
    assert re.search(
        r"explode\(sequence\(0, CASE WHEN .* THEN 255 ELSE 0 END", salted_plan
    )


def test_key_range_predicate_covers_increment_and_skips_large_gaps(spark):
    increment_df = create_df(spark, "id bigint", zip([None, 5, 7, 90_000]))
    in_range_df = spark.range(100_000).filter(
        build_key_range_predicate(increment_df, "id")
    )
    assert collect_multiset(in_range_df) == collect_multiset(zip([5, 6, 7, 90_000]))
    extremes_df = create_df(spark, "id bigint", zip([-(2**63), 2**63 - 1]))
    assert extremes_df.filter(build_key_range_predicate(extremes_df, "id")).count() == 2


def test_aqe_splits_undetected_hot_key_between_aggregations(spark, skewed):
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("least"))
        id_range = F.max(col("id") - col("least"))
        joined_df = lookup_join(
            skewed, min_ids_df, "key", skewed_like=skewed.filter("key > 0")
        )
        assert "skew=true" in get_final_plan(joined_df.groupBy("key").agg(id_range))


def test_upsert_uses_skew_join_for_hot_target_key(spark, skewed):
    source_df = spark.range(100).withColumn("key", col("id") + 1)
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_final_plan(
            upsert(skewed, source_df, ["key"]).agg(F.sum("id"))
        )


def test_upsert_matches_null_keys_and_copies_null_values(spark):
    target_df = create_df(
        spark, "key int, n int", [(1, 1), (1, 2), (None, 3), (2, 4), (2, 4)]
    )
    source_df = create_df(spark, "key int, n int", [(1, None), (None, 5), (3, 6)])
    expected = [(1, None), (None, 5), (3, 6), (2, 4), (2, 4)]
    assert collect_multiset(upsert(target_df, source_df, ["key"])) == collect_multiset(
        expected
    )


def test_prefilter_with_small_increment_avoids_shuffle(spark, skewed):
    filtered_df = prefilter_by_keys(
        skewed, create_df(spark, "id bigint", [(7,), (7,), (-1,)]), ["id"]
    )
    assert collect_multiset(filtered_df) == {(7, 7): 1}
    assert "hashpartitioning" not in get_final_plan(filtered_df)


def test_duplicate_natural_key_does_not_fan_out_sales(spark):
    dealers_df = create_df(spark, DEALER.schema, [(8, "D1", "new"), (3, "D1", "old")])
    sales_df = create_df(spark, "dealer_id string, revenue int", [("D1", 5), ("D2", 6)])
    assert collect_multiset(
        resolve_surrogate_keys(sales_df, {DEALER: dealers_df})
    ) == collect_multiset([(5, 3), (6, None)])
