from contextlib import closing

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, repeat, spark_partition_id

from halfstar.operators import skew
from halfstar.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    KeyedRows,
    Lookup,
    attach,
    get_broadcast_limit,
)
from halfstar.operators.skew import HotKeys, number_duplicates
from halfstar.session import unless_set
from tests.support import collect_multiset, physical_plan

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def table(spark):
    return spark.range(901).selectExpr("nullif(id, 900) AS key", "id * 2 AS value")


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def reference_join(df, lookup_df):
    return df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), "left").select(
        df.key, "value"
    )


def collect_row_counts(df):
    return collect_multiset(df.groupBy(df.columns).count())


def simulate_shuffle_and_cache_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        for partition in range(0, cached_rdd.getNumPartitions(), 2):
            block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(
                cached_rdd.id(), partition
            )
            spark_env.blockManager().removeBlock(block_id, True)


def test_small_lookup_uses_broadcast_join(skewed, table):
    joined = attach(skewed, Lookup.measure(table, "key"))
    assert "Exchange hashpartitioning" not in physical_plan(joined)
    assert collect_row_counts(joined) == collect_row_counts(
        reference_join(skewed, table)
    )


def test_large_lookup_uses_salted_join(skewed, table, no_broadcasts):
    joined = attach(skewed, Lookup.measure(table, "key"))
    assert "SortMergeJoin" in physical_plan(joined) and skew.SALT in physical_plan(
        joined
    )
    assert collect_row_counts(joined) == collect_row_counts(
        reference_join(skewed, table)
    )


def test_large_lookup_is_filtered_by_join_keys_and_broadcast_for_small_input(spark):
    lookup_df = spark.range(NUM_ROWS).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS value"
    )
    df = spark.createDataFrame([(7,), (7,), (None,), (-1,)], "key bigint")
    with unless_set(spark, {BROADCAST_LIMIT_SETTING: "10k"}):
        lookup = Lookup.measure(lookup_df, "key")
        joined = attach(df, lookup)
        assert not lookup.is_small
        assert "BroadcastHashJoin" in physical_plan(
            joined
        ) and "Exchange hashpartitioning" not in physical_plan(joined)
        assert collect_multiset(joined) == {(7, 14): 2, (None, 0): 1, (-1, None): 1}


def test_size_is_measured_before_compression(spark):
    compressible_df = spark.range(100).select(
        "id", repeat(lit("x"), 10_000).alias("text")
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, "500000")
    try:
        assert not Lookup.store(compressible_df, "id").is_small
        assert Lookup.store(compressible_df.limit(10), "id").is_small
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("2048b", 2_048), ("3MB", 3 * 2**20)],
)
def test_respects_session_broadcast_threshold(spark, setting, limit):
    with unless_set(spark, {BROADCAST_LIMIT_SETTING: setting}):
        assert get_broadcast_limit(spark) == limit


def test_only_hot_keys_are_split_across_partitions(skewed):
    clustered = HotKeys.find(skewed, "key").cluster(skewed)
    partitions_per_key = (
        clustered.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("task"))
    )
    assert {key for key, count in partitions_per_key.collect() if count > 1} == {
        0,
        None,
    }
    assert (
        largest_partition_fraction(clustered)
        < 0.3
        < largest_partition_fraction(skewed.repartition(8, "key"))
    )


def test_hot_key_from_single_input_partition_is_redistributed(spark):
    df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    assert largest_partition_fraction(HotKeys.find(df, "key").cluster(df)) < 0.2


def test_hot_keys_are_isolated_without_shuffle(skewed):
    regular_df, hot_df = HotKeys.find(skewed, "key").set_apart(skewed)
    assert {key for key, _ in collect_row_counts(hot_df)} == {0, None}
    assert collect_row_counts(regular_df) + collect_row_counts(
        hot_df
    ) == collect_row_counts(skewed)
    assert "Exchange hashpartitioning" not in physical_plan(hot_df)


def test_uniform_keys_are_not_salted(spark):
    assert HotKeys.find(spark.range(NUM_ROWS), "id").salt_columns == []


def test_repeated_join_shuffles_input_once(spark, no_broadcasts):
    df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    keyed_rows = KeyedRows(df, "key")
    try:
        for factor in (2, 3):
            lookup_df = spark.range(900).selectExpr(
                "id AS key", f"id * {factor} AS value"
            )
            joined = keyed_rows.attach(Lookup.measure(lookup_df, "key"))
            assert collect_row_counts(joined) == collect_row_counts(
                reference_join(df, lookup_df)
            )
        assert physical_plan(joined).count("ENSURE_REQUIREMENTS") == 1
    finally:
        keyed_rows.close()


def test_cached_rows_are_recovered_after_executor_loss(
    spark, skewed, table, no_broadcasts
):
    lookup = Lookup.measure(table, "key")
    expected = collect_row_counts(reference_join(skewed, table))
    with closing(KeyedRows(skewed.repartition(5), "key")) as keyed_rows:
        assert collect_row_counts(keyed_rows.attach(lookup)) == expected
        simulate_shuffle_and_cache_loss(spark)
        assert collect_row_counts(keyed_rows.attach(lookup)) == expected


def test_duplicates_are_numbered_consecutively_across_partitions(skewed):
    numbered = number_duplicates(skewed, "copy")
    summary = numbered.groupBy("key").agg(
        F.count("*"), count_distinct("copy"), F.max("copy"), F.min("copy")
    )
    assert collect_multiset(summary) == {
        (key, size, size, size, 1): 1 for key, size in collect_row_counts(skewed)
    }
    assert largest_partition_fraction(numbered.filter("key = 0")) < 1
