"""Tests for the spend model, including holdout and out-of-time evaluation."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, when

from tallyhouse.operators import forecasts, spend_model
from tallyhouse.operators.cleaning import clean_sale_lines
from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.spend_model import Boosting, SpendModel
from tallyhouse.queries import customers, spend
from tallyhouse.runtime import create_small_df
from tests.support import (
    assert_rows_equal,
    make_df,
    make_invoice_line,
    run_sql,
    write_tables,
)

# Sufficient for data flow tests; accuracy tests use the full ensemble.
SMALL_BOOSTING_CONFIG = Boosting(trees=3)
MODEL_QUERIES = (
    spend.train_spend_model,
    spend.forecast_customer_spend,
    spend.spend_feature_importance,
    spend.spend_model_out_of_time_test,
    spend.spend_holdout_metrics,
)


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> dict:
    """Return each model query's result. Queries run concurrently because boosting mostly waits."""
    with ThreadPoolExecutor() as pool:
        result_pdfs = pool.map(
            lambda query: query(spark, medium_dir).toPandas(), MODEL_QUERIES
        )
        return dict(zip(MODEL_QUERIES, result_pdfs, strict=True))


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic customers where recent buyers spend a third of past spend, plus noise."""
    rng = np.random.default_rng(8)
    recency = rng.choice([5, 40, 200], 3_000)
    frequency = rng.integers(1, 4, 3_000)
    monetary = rng.choice([30.0, 90.0, 400.0, 2_000.0], 3_000)
    future_spend = ((recency < 100) * monetary / 3 + rng.uniform(0, 20, 3_000)).round(2)
    rfm_pdf = pd.DataFrame(
        {"recency": recency, "frequency": frequency, "monetary": monetary}
    )
    return spark.createDataFrame(
        rfm_pdf.assign(future_spend=future_spend).reset_index(names="customer_id")
    )


def assert_predictions_extend_sql(
    result_pdf: pd.DataFrame, sql: str, data_dir: str
) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert_rows_equal(result_pdf[columns].itertuples(index=False), rows)
    assert np.isfinite(result_pdf.predicted_spend).all()
    assert result_pdf.groupby(list(RFM_COLUMNS)).predicted_spend.nunique().eq(1).all()


def mean_absolute_error(pdf: pd.DataFrame, prediction) -> float:
    return (pdf.future_spend - prediction).abs().mean()


def test_model_beats_mean_baseline_on_holdout(results, medium_dir):
    scored_pdf = results[spend.train_spend_model]
    assert_predictions_extend_sql(scored_pdf, spend.SPEND_TRAINING_SET_SQL, medium_dir)
    assert_predictions_extend_sql(scored_pdf, spend.HOLDOUT_SPLIT_SQL, medium_dir)
    train_pdf = scored_pdf[~scored_pdf.is_holdout]
    holdout_pdf = scored_pdf[scored_pdf.is_holdout]
    baseline = train_pdf.future_spend.mean()
    assert train_pdf.predicted_spend.mean() == pytest.approx(baseline)
    assert mean_absolute_error(
        holdout_pdf, holdout_pdf.predicted_spend
    ) < 0.9 * mean_absolute_error(holdout_pdf, baseline)
    np.testing.assert_allclose(
        scored_pdf.error, scored_pdf.predicted_spend - scored_pdf.future_spend
    )


def test_model_beats_mean_baseline_out_of_time(results, medium_dir):
    scored_pdf = results[spend.spend_model_out_of_time_test]
    assert_predictions_extend_sql(scored_pdf, spend.SPEND_TRAINING_SET_SQL, medium_dir)
    assert scored_pdf.predicted_spend.rank().corr(scored_pdf.future_spend.rank()) > 0.25
    assert mean_absolute_error(
        scored_pdf, scored_pdf.predicted_spend
    ) < mean_absolute_error(scored_pdf, scored_pdf.baseline_spend)


def test_every_customer_gets_a_plausible_forecast(results, medium_dir):
    forecast_pdf = results[spend.forecast_customer_spend]
    assert_predictions_extend_sql(forecast_pdf, customers.CUSTOMER_RFM_SQL, medium_dir)
    mean_spend = results[spend.train_spend_model].future_spend.mean()
    assert mean_spend / 2 < forecast_pdf.predicted_spend.mean() < mean_spend * 2
    assert forecast_pdf.predicted_spend.rank().corr(forecast_pdf.monetary.rank()) > 0.2


def test_feature_importances_sum_to_one(results):
    importances = results[spend.spend_feature_importance]
    assert tuple(importances.feature) == RFM_COLUMNS
    assert (
        importances.importance.sum() == pytest.approx(1)
        and (importances.importance > 0).all()
    )


def test_model_learns_synthetic_signal_and_ranks_its_features_highest(spark, planted):
    model = SpendModel.fit(planted, SMALL_BOOSTING_CONFIG)
    scored_pdf = model.predict(planted).toPandas()
    assert mean_absolute_error(scored_pdf, scored_pdf.predicted_spend) < 6
    importances = dict(model.feature_importance(spark).collect())
    assert (
        importances["monetary"] > importances["recency"] > 0.2
        and importances["frequency"] < 0.01
    )


def test_model_distinguishes_14_day_recency_difference(spark):
    rows = [(n, 270 + 14 * (n % 2), 1, 50.0, 1_000.0 * (n % 2)) for n in range(40)]
    ddl = "customer_id long, recency long, frequency long, monetary double, future_spend double"
    customers_df = create_small_df(spark, rows, ddl)
    scored_df = SpendModel.fit(customers_df, SMALL_BOOSTING_CONFIG).predict(
        customers_df
    )
    assert_rows_equal(
        scored_df.select("recency", "predicted_spend").distinct(),
        [(270, 0), (284, 1_000)],
    )


def test_baseline_is_mean_spend_of_training_quarter(spark):
    sales = [
        (1, "2023-06", "1"),
        (2, "2023-06", "1"),
        (1, "2024-01", "30"),
        (2, "2024-05", "500"),
    ]
    rows = (
        make_invoice_line(
            customer_id=customer_id, invoice_date=f"{month}-15 10:00", unit_price=price
        )
        for customer_id, month, price in sales
    )
    lines_df = clean_sale_lines(make_df(spark, "invoice_lines", rows))
    scored_df = spend_model.evaluate_out_of_time(lines_df, SMALL_BOOSTING_CONFIG)
    assert_rows_equal(
        scored_df.select("future_spend", "baseline_spend"), [(0, 15), (500, 15)]
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(planted):
    perturbed_label = when(col("is_holdout"), 1e6).otherwise(col("future_spend"))
    perturbed_df = (
        spend_model.with_holdout(planted)
        .withColumn("future_spend", perturbed_label)
        .repartition(7)
    )

    def fit_and_predict(df) -> dict:
        _, scored_df = spend_model.fit_with_holdout(df, SMALL_BOOSTING_CONFIG)
        return dict(scored_df.select("customer_id", "predicted_spend").collect())

    assert fit_and_predict(planted) == fit_and_predict(perturbed_df)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_lines=[make_invoice_line()])
    assert_rows_equal(
        spend.forecast_customer_spend(spark, data_dir), [(1, 1, 1, 2.5, None)]
    )
    for query in set(MODEL_QUERIES) - {spend.forecast_customer_spend}:
        assert query(spark, data_dir).collect() == []


def test_holdout_metrics_are_null_without_training_data(spark, tmp_path):
    split_df = spend_model.with_holdout(spark.range(50).toDF("customer_id"))
    holdout_id = split_df.where("is_holdout").first().customer_id
    sales = [
        make_invoice_line(customer_id=holdout_id),
        make_invoice_line(customer_id=holdout_id, invoice_date="2024-01-01 10:00"),
    ]
    metrics_df = spend.spend_holdout_metrics(
        spark, write_tables(tmp_path, invoice_lines=sales)
    )
    assert_rows_equal(metrics_df, [(holdout_id, 1, 31, 1, 2.5, 2.5, *[None] * 8)])


def test_model_fits_on_single_customer(planted):
    train_df = planted.where("customer_id = 0")
    predictions_df = (
        SpendModel.fit(train_df, SMALL_BOOSTING_CONFIG)
        .predict(planted)
        .select("predicted_spend")
    )
    assert_rows_equal(
        predictions_df.distinct(), train_df.select("future_spend").collect()
    )


def test_holdout_is_20_percent_of_each_id_range(spark):
    split_df = spend_model.with_holdout(
        spark.range(-20_000, 20_000).toDF("customer_id")
    )
    holdout_counts = (
        split_df.groupBy(col("customer_id") < 0).agg(count_if("is_holdout")).collect()
    )
    assert all(abs(count - 4_000) <= 1.6 * 20_000**0.5 for _, count in holdout_counts)


def test_error_metrics_match_hand_computed_values(spark):
    rows = [("x", 0.0, 0.0), ("x", 0.0, 10.0), ("x", 100.0, 80.0), ("x", 200.0, 250.0)]
    ddl = "forecaster string, actual_spend double, predicted_spend double"
    predictions_df = create_small_df(spark, rows, ddl)
    expected = ("x", 4, 27.3861, 20, 15, 0.8909, 0.9055, 61.1111)
    assert tuple(
        forecasts.compute_error_metrics(predictions_df).first()
    ) == pytest.approx(expected, abs=1e-4)
