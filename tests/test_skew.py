"""Tests that joins and ordering stay correct and keep partitions balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.operators import joins, ordering
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where half have key 0, a quarter have a null key and the rest have unique keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id"))
    return spark.range(2_000).withColumn("key", key)


@pytest.fixture(scope="module")
def partners(spark):
    return spark.range(700).select(
        (col("id") % 500).alias("key"), col("id").alias("partner")
    )


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    skewed, partners, as_if_large, how
):
    joined_df = joins.join_salted(skewed, partners, ["key"], how)
    assert_rows_equal(joined_df, skewed.join(partners, "key", how).collect())
    assert get_largest_partition_share(joined_df) < 0.25


def test_broadcast_threshold_accounts_for_string_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    keys_df = spark.range(10)
    assert joins.Lookup.of(keys_df).is_small
    assert not joins.Lookup.of(
        keys_df.withColumn("names", array(lit("x" * 600)))
    ).is_small


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_anti_join_compares_values_not_hashes(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # Spark's hash skips nulls, so the first two incoming rows have the same hash.
    incoming_df = spark.createDataFrame(
        [("x", None), (None, "x"), (None, None)], "a string, b string"
    )
    history_df = spark.createDataFrame(
        [("x", None), (None, None)] * 2, "a string, b string"
    )
    assert_rows_equal(
        joins.not_yet_in(incoming_df, history_df, ["a", "b"]), [(None, "x")]
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_positions_match_row_number_with_balanced_partitions(
    skewed, as_if_large, configure, by
):
    configure("spark.sql.shuffle.partitions", "32")
    order_by = [desc(col("id") % 7), "id"]
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)) - 1, count("*").over(window)
    )
    ranked_df = ordering.with_positions(skewed, order_by, by)
    assert_rows_equal(ranked_df, expected_df.collect())
    assert get_largest_partition_share(ranked_df.filter("position >= 0")) < 0.25


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([], []),
        ([4, 4], [[4, 4]]),
        ([1, 9, 9, 9], [[1], [9, 9, 9]]),
        ([-5, -5, -5, 0], [[-5, -5, -5], [0]]),
        ([4, 1, 3, 2], [[1, 2], [3, 4]]),
    ],
)
def test_key_range_splits_are_ordered_and_keep_equal_keys_together(
    spark, keys, expected
):
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    splits = ordering.split_by_key_range(df, col("key"))
    assert [
        sorted(key for (key,) in split_df.collect()) for split_df in splits
    ] == expected
