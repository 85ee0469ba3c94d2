"""Ranks and running totals that never sort a whole table or group in a single task."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
)

from tallyhouse.runtime import checkpoint

SortOrder = Sequence[Column | str]

ROWS_PER_SLICE = 1_000_000_000


def get_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``rank``. Each task emits only its top n."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def with_positions(
    df: DataFrame,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
    weight: str | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    If ``weight`` is given, each row counts as that many identical rows. Each expression in
    ``totals`` is summed over the group and added under its name. The sort key must be unique
    within a group.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. The checkpoint keeps each row's partition assignment stable.
    """
    row_weight = col(weight) if weight else lit(1)
    sum_exprs = {"group_size": row_weight, **(totals or {})}
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(*group_by) if group_by else lit(0),
                "_range": spark_partition_id(),
            }
        )
    )

    group_window = Window.partitionBy("_group")
    partition_offset = F.sum("group_size").over(group_window.orderBy("_range")) - col(
        "group_size"
    )
    offsets = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .select(
            "_group",
            "_range",
            partition_offset.alias("_base"),
            *(F.sum(name).over(group_window).alias(name) for name in sum_exprs),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = col("_base") + F.sum(row_weight).over(running_window) - row_weight
    return partitioned_df.join(offsets, ["_group", "_range"]).select(
        *df.columns, position.alias("position"), *sum_exprs
    )


def split_by_key_range(
    df: DataFrame, key: Column, min_splits: int = 2
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive ranges of a non-null integer key.

    The ranges are of similar size, but equal keys stay together, so there may be fewer ranges than
    requested.
    """
    num_splits = max(min_splits, -(-df.count() // ROWS_PER_SLICE))
    percentiles = [index / num_splits for index in range(1, num_splits)]
    key_stats = df.agg(percentile_approx(key, percentiles), F.min(key), F.max(key))
    split_points, min_key, max_key = key_stats.first()
    if split_points is None:
        return
    # A split point at the maximum key would separate nothing, so clamp it to just below.
    upper_bounds = sorted(
        {*(max(min(point, max_key - 1), min_key) for point in split_points), max_key}
    )
    for start, end in zip(
        [min_key, *(end + 1 for end in upper_bounds)], upper_bounds, strict=False
    ):
        yield df.filter(key.between(start, end))
