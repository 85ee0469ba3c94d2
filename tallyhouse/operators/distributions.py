"""Exact quantiles, descriptive statistics, histograms and density curves.

These operate on long-format data: a numeric ``value`` column and a ``group_col`` column that
identifies each value's series. Use ``unpivot_measures`` to convert wide data to this format.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.lines import MONEY_TYPE
from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.operators.ordering import with_positions
from tallyhouse.runtime import create_small_df

LINE_MEASURES = ("quantity", "unit_price", "total_price")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
RFM_BINS = 40
CURVE_POINTS = 200
MIN_DENSITY = 1e-100
# Beyond this many bandwidths, the normal density underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], value_type: str = "double"
) -> DataFrame:
    """Unpivot the given columns into (``measure``, ``value``) rows, dropping null values."""
    typed = df.select(*(col(name).cast(value_type) for name in measures))
    unpivoted = typed.unpivot([], list(measures), "measure", "value")
    return unpivoted.filter(col("value").isNotNull())


def _rank_distinct_values(values: DataFrame, group_col: str) -> DataFrame:
    """Return each distinct value with its ``copies``, first ``position``, and series size and sum.

    This avoids Spark's built-in ``percentile``, which holds all distinct values of a series in the
    memory of a single task.
    """
    counts = values.groupBy(group_col, "value").agg(F.count("*").alias("copies"))
    totals = {"group_sum": col("value") * col("copies")}
    return with_positions(counts, ["value"], [group_col], "copies", totals)


def _interpolate_quantile(probability: float) -> Column:
    """Aggregate ``_rank_distinct_values`` to the value at 0-based position ``probability * (n - 1)``."""
    target_position = (col("group_size") - 1) * probability

    def value_at(position: Column) -> Column:
        return F.max(when(col("position") <= position, col("value")))

    lower = value_at(floor(target_position))
    upper = value_at(ceil(target_position))
    return lower + (upper - lower) * F.max(target_position - floor(target_position))


def compute_quantiles(
    values: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per series, one column per probability."""
    return (
        _rank_distinct_values(values, group_col)
        .groupBy(group_col)
        .agg(
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def compute_summary_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    count = F.max("group_size")
    min_value = F.min("value")
    max_value = F.max("value")
    mean = col("group_sum") / col("group_size")
    raw_sum_of_squares = F.sum(col("copies") * (col("value") - mean) ** 2)
    sum_of_squares = when(min_value == max_value, 0.0).otherwise(raw_sum_of_squares)
    statistics = (
        _rank_distinct_values(unpivot_measures(df, measures), "measure")
        .groupBy("measure")
        .agg(
            count.alias("value_count"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, count - 1)).alias("std"),
            min_value.alias("min_value"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            max_value.alias("max_value"),
        )
    )
    measure_names = create_small_df(
        df.sparkSession, ([name] for name in measures), "measure string"
    )
    return measure_names.join(statistics, "measure", "left").fillna(0, ["value_count"])


def _grid_point(index: Column, steps: int) -> Column:
    """Return point ``index`` on a grid of ``steps`` equal steps from ``low`` to exactly ``high``."""
    low = col("low").cast("double")
    high = col("high").cast("double")
    return when(index >= steps, high).otherwise(low + index * ((high - low) / steps))


def _bin_index(values: DataFrame, bins: int) -> Column:
    value = col("value")
    low = col("low")
    high = col("high")
    approx_index = floor((value - low).cast("double") / (high - low) * bins)
    # Rounding can leave the index off by one, so correct it against the reported bin edges.
    index = (
        when(value < _grid_point(approx_index, bins), approx_index - 1)
        .when(value >= _grid_point(approx_index + 1, bins), approx_index + 1)
        .otherwise(approx_index)
    )
    if isinstance(values.schema["value"].dataType, DecimalType):
        index = coalesce(
            expr(f"try_multiply(value - low, {bins}) div (high - low)"), index
        )
    return when(low == high, 0).otherwise(least(index, lit(bins - 1)).cast("int"))


def compute_histogram(
    values: DataFrame, group_col: str, bins: int, count_col: str
) -> DataFrame:
    """Count values in equal-width bins over the range of each series, including empty bins.

    Bins are half-open, ``[start, end)``, except that the last also includes the maximum. A
    constant series has a single bin. Decimal values are binned with exact arithmetic.
    """
    ranges = Lookup.of(
        values.groupBy(group_col).agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    counts = (
        join_lookup(values, ranges, [group_col])
        .groupBy(group_col, _bin_index(values, bins).alias("bin_no"))
        .agg(F.count("*").alias(count_col))
    )
    last_bin = when(col("low") == col("high"), 0).otherwise(bins - 1)
    all_bins = ranges.rows.withColumn("bin_no", explode(sequence(lit(0), last_bin)))
    return all_bins.join(counts, [group_col, "bin_no"], "left").select(
        group_col,
        "bin_no",
        _grid_point(col("bin_no"), bins).alias("bin_start"),
        _grid_point(col("bin_no") + 1, bins).alias("bin_end"),
        coalesce(count_col, lit(0)).alias(count_col),
    )


def compute_density_curves(
    values: DataFrame, group_col: str, bins: int, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Estimate each series' Gaussian kernel density at ``num_points`` evenly spaced over its range.

    The bandwidth follows Scott's rule. ``scaled_density`` is scaled to overlay a histogram with
    ``bins`` bins. A constant series has no curve. Equal values are pre-aggregated, and each is
    evaluated only at the grid points within the kernel cutoff.
    """
    steps = num_points - 1
    series_stats = Lookup.of(
        values.groupBy(group_col)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        )
        .filter(col("low") < col("high"))
    )
    value = col("value")
    bandwidth = col("bandwidth")
    value_range = col("high") - col("low")
    x = _grid_point(col("point_no"), steps)

    def grid_position(offset: int) -> Column:
        return (value + offset * bandwidth - col("low")) / value_range * steps

    support_indices = sequence(
        greatest(floor(grid_position(-KERNEL_CUTOFF)), lit(0)).cast("int"),
        least(ceil(grid_position(KERNEL_CUTOFF)), lit(steps)).cast("int"),
    )
    z = (x - value) / bandwidth
    kernel_sums = (
        join_lookup(
            values.groupBy(group_col, "value").count(), series_stats, [group_col]
        )
        .withColumn("point_no", explode(support_indices))
        .groupBy(group_col, "point_no")
        .agg(F.sum(col("count") * exp(-0.5 * z * z)).alias("height"))
    )

    grid = series_stats.rows.withColumn(
        "point_no", explode(sequence(lit(0), lit(steps)))
    )
    estimate = col("height") / (col("size") * bandwidth * math.sqrt(2 * math.pi))
    density = when(estimate >= MIN_DENSITY, estimate).otherwise(0.0)
    return grid.join(kernel_sums, [group_col, "point_no"], "left").select(
        group_col,
        "point_no",
        x.alias("x"),
        density.alias("density"),
        (density * col("size") * value_range / bins).alias("scaled_density"),
    )


def compute_rfm_histograms(rfm: DataFrame, bins: int = RFM_BINS) -> DataFrame:
    """Count customers per bin of recency, frequency and monetary value."""
    return compute_histogram(
        unpivot_measures(rfm, RFM_COLUMNS, MONEY_TYPE), "measure", bins, "customers"
    )


def compute_rfm_density_curves(rfm: DataFrame, bins: int = RFM_BINS) -> DataFrame:
    """Compute the density curves that overlay the output of ``compute_rfm_histograms``."""
    return compute_density_curves(unpivot_measures(rfm, RFM_COLUMNS), "measure", bins)
