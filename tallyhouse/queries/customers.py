"""Queries for customer recency, frequency and monetary value (RFM) and their distributions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import distributions, features
from tallyhouse.operators.scaling import SCALED_RFM_COLUMNS, Scaler
from tallyhouse.queries import inputs
from tallyhouse.queries.definitions import (
    CLEAN_LINES_CTE,
    RFM_CTE,
    SCALER_CTE,
    build_kernel_density_sql,
    build_summary_stats_sql,
    build_scaled_features_sql,
    build_elapsed_days_expr,
)
from tallyhouse.sources.workspace import Workspace


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's days since last purchase, invoice count and total spend."""
    return inputs.load_rfm(spark, data_dir)


CUSTOMER_RFM_SQL = f"WITH {CLEAN_LINES_CTE}, {RFM_CTE} SELECT * FROM rfm"


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's RFM."""
    return features.build_monthly_rfm_snapshots(
        inputs.load_clean_lines(spark, data_dir)
    )


MONTHLY_RFM_SNAPSHOTS_SQL = f"""
WITH {CLEAN_LINES_CTE},
ends AS (SELECT DISTINCT last_day(invoice_date) + 1 AS snapshot_date FROM clean)
SELECT snapshot_date, customer_id,
    {build_elapsed_days_expr("max(invoice_date)", "snapshot_date::TIMESTAMP")} AS recency,
    count(DISTINCT invoice_no) AS frequency, sum(total_price)::DOUBLE AS monetary
FROM clean JOIN ends ON invoice_date < snapshot_date GROUP BY snapshot_date, customer_id"""


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM z-scores and save the fitted scaler for scoring new profiles."""
    rfm = inputs.load_rfm(spark, data_dir)
    scaler = Scaler.fit(rfm)
    Workspace.scratch(spark).models.save_scaler(scaler)
    return scaler.transform(rfm).select("customer_id", *SCALED_RFM_COLUMNS)


STANDARDIZE_RFM_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE}, {SCALER_CTE}
SELECT customer_id, point[1] AS recency_z, point[2] AS frequency_z, point[3] AS monetary_z
FROM {build_scaled_features_sql("rfm")}"""


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for recency, frequency and monetary value."""
    return distributions.compute_summary_stats(
        inputs.load_rfm(spark, data_dir), features.RFM_COLUMNS
    )


DESCRIBE_RFM_SQL = f"WITH {CLEAN_LINES_CTE}, {RFM_CTE} {build_summary_stats_sql('rfm_values', features.RFM_COLUMNS)}"


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in 40 equal-width bins for each RFM measure."""
    return distributions.compute_rfm_histograms(inputs.load_rfm(spark, data_dir))


RFM_HISTOGRAMS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE},
units AS (SELECT measure, round(value * 10000)::HUGEINT AS value FROM rfm_values),
bins AS (
    SELECT measure, min(value) AS low, max(value) - min(value) AS span,
        unnest(range(CASE WHEN max(value) = min(value) THEN 1 ELSE 40 END))::INT AS bin_no
    FROM units GROUP BY measure)
SELECT measure, bin_no, (low + span * bin_no / 40) / 10000 AS bin_start,
    (low + span * (bin_no + 1) / 40) / 10000 AS bin_end,
    count(*) FILTER (bin_no = least((value - low) * 40 // greatest(span, 1), 39)) AS customers
FROM bins JOIN units USING (measure) GROUP BY measure, bin_no, low, span"""


def rfm_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate for each RFM measure, to overlay on the histograms."""
    return distributions.compute_rfm_density_curves(inputs.load_rfm(spark, data_dir))


RFM_DENSITY_CURVES_SQL = f"WITH {CLEAN_LINES_CTE}, {RFM_CTE}, {build_kernel_density_sql('rfm_values', 'measure', bins=40)}"
