"""Aggregation by high-cardinality keys with bounded partition sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.operators.joins import KEY_BUCKETS, compute_skew_threshold
from tallyhouse.runtime import collect_bounded

ROWS_PER_TASK = 500_000
# Below this row count, a separate task is not worth the overhead.
MIN_ROWS_PER_TASK = 10_000


def compute_num_partitions(
    spark: SparkSession, total_rows: int, max_rows_per_task: int
) -> int:
    """Return a partition count that keeps the cores busy and respects ``max_rows_per_task``."""
    cores = spark.sparkContext.defaultParallelism
    # Use at least 2: with one partition, Spark skips later shuffles and one task does all the work.
    return max(
        math.ceil(total_rows / max_rows_per_task),
        min(total_rows // MIN_ROWS_PER_TASK, cores),
        2,
    )


def aggregate_near_unique(
    df: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
    agg_exprs: Sequence[Column] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(agg_exprs)`` for data where most groups have a single row.

    Map-side aggregation would barely reduce the shuffle, yet hold a whole input split in a hash
    table. Instead, rows are counted eagerly and repartitioned by ``partition_keys``, a subset of
    ``keys``, into as many partitions as needed. Only rows with skewed ``partition_keys`` values
    are pre-aggregated and shuffled by all the keys.

    Pass ``counts`` to skip the counting pass. It holds each value of ``partition_keys`` with its
    row ``count``, or an upper bound, and affects only the partitioning.
    """
    bucket = pmod(xxhash64(*partition_keys), lit(KEY_BUCKETS))
    if counts is None:
        bucket_counts_df = df.groupBy(bucket).count()
    else:
        bucket_counts_df = counts.groupBy(bucket).sum("count")
    bucket_sizes = dict(collect_bounded(bucket_counts_df, KEY_BUCKETS, "buckets"))
    total_rows = sum(bucket_sizes.values())
    num_partitions = compute_num_partitions(df.sparkSession, total_rows, ROWS_PER_TASK)
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > compute_skew_threshold(total_rows)
    ]

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else subset_df.select(*keys).distinct()
        )

    if not skewed_buckets:
        return aggregate(df.repartition(num_partitions, *partition_keys))
    non_skewed_df = df.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *partition_keys
    )
    return aggregate(non_skewed_df).union(
        aggregate(df.filter(bucket.isin(skewed_buckets)))
    )
