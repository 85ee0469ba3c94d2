"""Spend prediction queries: training data, the spend model, and forecast evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import features, forecasts, spend_model
from tallyhouse.plans import training
from tallyhouse.queries import inputs
from tallyhouse.queries.definitions import (
    CLEAN_LINES_CTE,
    TRAINING_SET_CTE,
    build_kernel_density_sql,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import Workspace

_PAIRS = f"""
{CLEAN_LINES_CTE}, {TRAINING_SET_CTE},
paired AS (
    SELECT forecast_id, forecaster, customer_id, predicted_spend, future_spend AS actual_spend,
        future_spend - predicted_spend AS residual
    FROM spend_forecasts JOIN training USING (customer_id) WHERE isfinite(predicted_spend))"""


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = read_table(spark, data_dir, "spend_forecasts")
    return forecasts.join_forecasts_to_actuals(
        forecasts_df, inputs.load_training_set(spark, data_dir)
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean line as ``history`` or ``future`` (the last three months)."""
    split_df = features.temporal_split(inputs.load_clean_lines(spark, data_dir))
    return split_df.select("line_id", "customer_id", "invoice_date", "cutoff", "period")


TEMPORAL_SPLIT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {TRAINING_SET_CTE}
SELECT line_id, customer_id, invoice_date, cutoff,
    CASE WHEN invoice_date < cutoff THEN 'history' ELSE 'future' END AS period
FROM split"""


def spend_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM as of three months ago, with their later spend as the target."""
    return inputs.load_training_set(spark, data_dir)


SPEND_TRAINING_SET_SQL = (
    f"WITH {CLEAN_LINES_CTE}, {TRAINING_SET_CTE} SELECT * FROM training"
)


def future_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend in the last three months, including new customers."""
    return features.future_spend(inputs.load_clean_lines(spark, data_dir))


FUTURE_SPEND_SQL = f"""
WITH {CLEAN_LINES_CTE}, {TRAINING_SET_CTE}
SELECT *, customer_id NOT IN (SELECT customer_id FROM training) AS is_new FROM later"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training customers, with a deterministic 20% flagged as the holdout set."""
    history_df = features.temporal_split(inputs.sales(spark, data_dir)).filter(
        "period = 'history'"
    )
    return spend_model.with_holdout(history_df.select("customer_id").distinct())


HOLDOUT_SPLIT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {TRAINING_SET_CTE}
SELECT customer_id, ('0x' || md5('42:' || customer_id)[:8])::BIGINT / pow(2, 32) < 0.2 AS is_holdout
FROM training"""


def train_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and report on the spend model, and return its training set predictions."""
    workspace = Workspace.scratch(spark)
    training_result = training.train_spend_model(
        inputs.load_training_set(spark, data_dir), workspace
    )
    training_result.report(workspace.reports)
    return training_result.scored


def spend_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend model's holdout predictions, with six error metrics and five examples."""
    training_df = inputs.load_training_set(spark, data_dir)
    workspace = Workspace.scratch(spark)
    return training.train_spend_model(training_df, workspace).holdout_details()


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend over the next three months."""
    invoices_df = features.compute_invoice_totals(
        inputs.load_clean_lines(spark, data_dir)
    )
    model, _ = spend_model.fit_with_holdout(
        features.build_spend_training_set(invoices_df)
    )
    return model.predict(features.customer_rfm(invoices_df))


def spend_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend model's feature importances for recency, frequency and monetary value."""
    model, _ = spend_model.fit_with_holdout(inputs.load_training_set(spark, data_dir))
    return model.feature_importance(spark)


def spend_model_out_of_time_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last quarter's spend with a model trained only on the preceding quarter."""
    return spend_model.evaluate_out_of_time(
        features.compute_invoice_totals(inputs.load_clean_lines(spark, data_dir))
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six error metrics for each external forecaster."""
    return forecasts.compute_error_metrics(
        _load_forecasts_with_actuals(spark, data_dir)
    )


FORECAST_ERROR_METRICS_SQL = f"""
WITH {_PAIRS}
SELECT forecaster, count(*) AS pairs, sqrt(avg(residual * residual)) AS rmse,
    avg(abs(residual)) AS mae, median(abs(residual)) AS median_ae,
    coalesce(1 - avg(residual * residual) / nullif(var_pop(actual_spend), 0), (rmse = 0)::INT)
        AS r2,
    coalesce(1 - var_pop(residual) / nullif(var_pop(actual_spend), 0), (var_pop(residual) = 0)::INT)
        AS explained_variance,
    100 * avg(2 * abs(residual) / (abs(actual_spend) + abs(predicted_spend) + 1e-8)) AS smape
FROM paired GROUP BY forecaster"""


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each external forecast with its actual spend, residual and plot axis range."""
    return forecasts.with_residuals(_load_forecasts_with_actuals(spark, data_dir))


FORECAST_RESIDUALS_SQL = f"""
WITH {_PAIRS}
SELECT *, min(least(actual_spend, predicted_spend)) OVER (PARTITION BY forecaster) AS range_min,
    max(greatest(actual_spend, predicted_spend)) OVER (PARTITION BY forecaster) AS range_max
FROM paired"""


def forecast_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each forecaster's 50-bin residual histogram and density curve; return the histogram."""
    forecast_actuals_df = _load_forecasts_with_actuals(spark, data_dir)
    report_tables = Workspace.scratch(spark).reports.write_all(
        {
            "residual_histogram": lambda: forecasts.compute_residual_histogram(
                forecast_actuals_df
            ),
            "residual_density": lambda: forecasts.compute_residual_density(
                forecast_actuals_df
            ),
        }
    )
    return report_tables["residual_histogram"]


FORECAST_RESIDUAL_HISTOGRAM_SQL = f"""
WITH {_PAIRS},
numbered AS (
    SELECT forecaster, min(residual) AS low, max(residual) AS high,
        unnest(range(CASE WHEN min(residual) = max(residual) THEN 1 ELSE 50 END))::INT AS bin_no
    FROM paired GROUP BY forecaster),
bins AS (
    SELECT forecaster, bin_no, low + bin_no * ((high - low) / 50) AS bin_start,
        low + (bin_no + 1) * ((high - low) / 50) AS bin_end, bin_no = 49 OR low = high AS is_last
    FROM numbered)
SELECT forecaster, bin_no, bin_start, bin_end,
    count(*) FILTER (residual >= bin_start AND (residual < bin_end OR is_last)) AS pairs
FROM bins JOIN paired USING (forecaster) GROUP BY forecaster, bin_no, bin_start, bin_end"""


def forecast_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forecaster's residual kernel density, scaled to overlay the histogram."""
    return forecasts.compute_residual_density(
        _load_forecasts_with_actuals(spark, data_dir)
    )


FORECAST_RESIDUAL_DENSITY_SQL = f"""
WITH {_PAIRS}, misses AS (SELECT forecaster, residual AS value FROM paired),
{build_kernel_density_sql("misses", "forecaster", bins=50)}"""


def forecast_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's cumulative share of actual spend by prediction decile."""
    return forecasts.compute_decile_gains(_load_forecasts_with_actuals(spark, data_dir))


FORECAST_DECILE_GAINS_SQL = f"""
WITH {_PAIRS},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY forecaster) AS n,
        row_number() OVER (PARTITION BY forecaster ORDER BY predicted_spend DESC, forecast_id) AS i
    FROM paired),
deciles AS (
    SELECT forecaster, (1 + 10 * (i - 1) // n)::INT AS decile, count(*) AS pairs,
        avg(predicted_spend) AS avg_predicted, avg(actual_spend) AS avg_actual,
        sum(actual_spend) AS spend
    FROM numbered GROUP BY ALL)
SELECT * EXCLUDE spend, sum(spend) OVER (PARTITION BY forecaster ORDER BY decile)
    / nullif(sum(spend) OVER (PARTITION BY forecaster), 0) AS cumulative_share
FROM deciles"""
