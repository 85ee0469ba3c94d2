"""Tests for statistics and sketches, checked against NumPy and exact counts."""

from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.operators import distributions
from tallyhouse.queries import quality
from tallyhouse.queries.definitions import RFM_CTE
from tallyhouse.runtime import create_small_df
from tests.support import assert_rows_equal

DATA_DIR_FIXTURES = ["medium_dir", "odd_dir", "empty_dir"]


def make_series_df(spark, **series):
    rows = ((name, float(value)) for name, values in series.items() for value in values)
    return create_small_df(spark, rows, "name string, value double")


def test_quantiles_are_exact_across_range_partitions(spark, as_if_large):
    rng = np.random.default_rng(3)
    series = {
        "long_tail": rng.lognormal(3, 2, 999),
        "mostly_equal": np.where(rng.random(500) < 0.6, 1, rng.integers(-9, 9, 500)),
        "pair": [1, 2],
        "single": [7],
    }
    probabilities = {"lowest": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "highest": 1.0}
    expected = [
        (name, *np.quantile(values, list(probabilities.values())))
        for name, values in series.items()
    ]
    assert_rows_equal(
        distributions.compute_quantiles(
            make_series_df(spark, **series), "name", probabilities
        ),
        expected,
    )


def test_stddev_is_numerically_stable_for_large_close_values(spark):
    df = spark.range(3).selectExpr("1e12 + id AS close", "0.1D AS constant")
    stats_df = distributions.compute_summary_stats(df, df.columns).select(
        "measure", "std"
    )
    assert dict(stats_df.collect()) == {"close": 1.0, "constant": 0.0}


def test_histogram_matches_numpy_on_bin_edges(spark):
    values = np.arange(0, 71) / 10
    histogram_df = distributions.compute_histogram(
        make_series_df(spark, tenths=values, flat=[3, 3]), "name", 35, "n"
    )
    counts, edges = np.histogram(values, 35)
    expected = [
        ("tenths", n, edges[n], edges[n + 1], int(counts[n])) for n in range(35)
    ]
    assert_rows_equal(histogram_df, [*expected, ("flat", 0, 3, 3, 2)])


def test_decimals_are_binned_exactly_without_overflow(spark):
    amounts = {"small": ("0.1", "0.3", "0.5"), "huge": ("0", "5e33", "9e33")}
    rows = (
        (name, Decimal(value)) for name, values in amounts.items() for value in values
    )
    df = create_small_df(spark, rows, "name string, value decimal(38,4)")
    non_empty_bins_df = distributions.compute_histogram(df, "name", 40, "n").filter(
        "n > 0"
    )
    expected = [("small", n) for n in (0, 20, 39)] + [("huge", n) for n in (0, 22, 39)]
    assert_rows_equal(non_empty_bins_df.select("name", "bin_no"), expected)


def test_kde_is_unchanged_by_skipping_distant_grid_points(spark):
    values = np.append(np.random.default_rng(4).normal(0, 1, 3_000), 500)
    curve_df = distributions.compute_density_curves(
        make_series_df(spark, outlier=values, flat=[3, 3]), "name", 50
    )
    x, density, scaled_density = np.array(
        curve_df.orderBy("point_no").drop("name", "point_no").collect()
    ).T
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    expected = kernels.mean(axis=1)
    np.testing.assert_allclose(
        density, np.where(expected < 1e-100, 0, expected), rtol=1e-9
    )
    np.testing.assert_allclose(
        scaled_density, density * len(values) * np.ptp(values) / 50
    )
