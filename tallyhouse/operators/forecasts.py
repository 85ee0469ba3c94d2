"""Evaluation of spend forecasts against actual customer spend.

``pairs`` has the columns ``forecaster``, ``predicted_spend`` and ``actual_spend``. The
``forecaster`` key has low cardinality and may be heavily skewed, so nothing here shuffles all of a
forecaster's pairs into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    max_by,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import all_finite, population_variance
from tallyhouse.operators.distributions import (
    compute_density_curves,
    compute_histogram,
    compute_quantiles,
)
from tallyhouse.operators.joins import Lookup, join_lookup, join_salted
from tallyhouse.operators.ordering import with_positions
from tallyhouse.runtime import checkpoint

RESIDUAL_BINS = 50
# Avoids division by zero in sMAPE when predicted and actual spend are both 0.
SMAPE_EPSILON = 1e-8


def join_forecasts_to_actuals(
    forecasts: DataFrame, training_set: DataFrame
) -> DataFrame:
    """Join each finite forecast to the actual future spend, for customers with history."""
    actuals = training_set.select(
        "customer_id", col("future_spend").alias("actual_spend")
    )
    valid_forecasts = forecasts.filter(all_finite("predicted_spend"))
    return checkpoint(
        join_salted(valid_forecasts, actuals, ["customer_id"]).select(
            "forecast_id",
            "forecaster",
            "customer_id",
            "predicted_spend",
            "actual_spend",
        )
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each customer's latest finite forecast across all forecasters."""
    return (
        forecasts.filter(all_finite("predicted_spend"))
        .groupBy("customer_id")
        .agg(max_by("predicted_spend", "forecast_id").alias("predicted_spend"))
    )


def _residual() -> Column:
    return col("actual_spend") - col("predicted_spend")


def _select_forecaster_values(pairs: DataFrame, value: Column) -> DataFrame:
    return pairs.select("forecaster", value.alias("value"))


def compute_error_metrics(pairs: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, median absolute error, R2, explained variance and sMAPE per forecaster."""
    abs_error = F.abs("residual")
    smape_denominator = F.abs("actual_spend") + F.abs("predicted_spend") + SMAPE_EPSILON
    mse = avg(abs_error * abs_error)
    actual_variance = population_variance("actual_spend")

    def compute_explained_ratio(unexplained: Column) -> Column:
        """Return 1 - unexplained / variance. At zero variance, a perfect fit scores 1, others 0."""
        return when(actual_variance > 0, 1 - unexplained / actual_variance).otherwise(
            (unexplained == 0).cast("double")
        )

    metrics = (
        pairs.withColumn("residual", _residual())
        .groupBy("forecaster")
        .agg(
            count("*").alias("pairs"),
            sqrt(mse).alias("rmse"),
            avg(abs_error).alias("mae"),
            compute_explained_ratio(mse).alias("r2"),
            compute_explained_ratio(population_variance("residual")).alias(
                "explained_variance"
            ),
            (100 * avg(2 * abs_error / smape_denominator)).alias("smape"),
        )
    )
    medians = compute_quantiles(
        _select_forecaster_values(pairs, F.abs(_residual())),
        "forecaster",
        {"median_ae": 0.5},
    )
    return metrics.join(medians, "forecaster").select(
        "forecaster",
        "pairs",
        "rmse",
        "mae",
        "median_ae",
        "r2",
        "explained_variance",
        "smape",
    )


def with_residuals(pairs: DataFrame) -> DataFrame:
    """Add the ``residual`` (actual minus predicted) and each forecaster's plotting range."""
    ranges = pairs.groupBy("forecaster").agg(
        F.min(least("actual_spend", "predicted_spend")).alias("range_min"),
        F.max(greatest("actual_spend", "predicted_spend")).alias("range_max"),
    )
    return join_lookup(pairs, Lookup.of(ranges), ["forecaster"]).select(
        *pairs.columns, _residual().alias("residual"), "range_min", "range_max"
    )


def compute_residual_histogram(
    pairs: DataFrame, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Compute a histogram of residuals for each forecaster."""
    return compute_histogram(
        _select_forecaster_values(pairs, _residual()), "forecaster", bins, "pairs"
    )


def compute_residual_density(pairs: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Compute the density curve to overlay on ``compute_residual_histogram``."""
    return compute_density_curves(
        _select_forecaster_values(pairs, _residual()), "forecaster", bins
    )


def compute_decile_gains(pairs: DataFrame) -> DataFrame:
    """Compute means and cumulative spend share per forecaster decile, highest forecasts first."""
    ranked_df = with_positions(
        pairs, [desc("predicted_spend"), "forecast_id"], ["forecaster"]
    )
    decile = expr("1 + 10 * position div group_size").cast("int").alias("decile")
    deciles = ranked_df.groupBy("forecaster", decile).agg(
        count("*").alias("pairs"),
        avg("predicted_spend").alias("avg_predicted"),
        avg("actual_spend").alias("avg_actual"),
        F.sum("actual_spend").alias("spend"),
    )
    window = Window.partitionBy("forecaster")
    cumulative_share = try_divide(
        F.sum("spend").over(window.orderBy("decile")), F.sum("spend").over(window)
    )
    return deciles.withColumn("cumulative_share", cumulative_share).drop("spend")
