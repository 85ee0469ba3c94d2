"""Queries for ingesting, profiling and cleaning invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.lines import INVOICE_FIELD_TYPES
from tallyhouse.operators import cleaning, distributions, exports, features, profiling
from tallyhouse.plans.ingest import IngestResult, ingest_exports
from tallyhouse.queries import inputs
from tallyhouse.queries.definitions import (
    CLEAN_LINES_CTE,
    INVOICE_FIELDS_SQL,
    IS_CANCELLED,
    IS_SALE,
    build_summary_stats_sql,
)
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import Workspace


def _run_ingest(spark: SparkSession, data_dir: str) -> IngestResult:
    staging = Workspace.scratch(spark).warehouse.staging
    return ingest_exports(read_table(spark, data_dir, "export_records"), staging)


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV exports into typed and quarantine tables; return the accepted rows.

    The archive stores undecoded lines in the same format that ``read_export_files`` returns for
    files on disk. ``tallyhouse ingest`` runs the same job on those files.
    """
    return _run_ingest(spark, data_dir).accepted


def quarantined_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records with their text and rejection reason, for outlets to correct."""
    return _run_ingest(spark, data_dir).quarantined


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and the number of parsed records for each CSV export."""
    return exports.audit_exports(read_table(spark, data_dir, "export_records"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the raw table, before cleaning."""
    return profiling.missing_values(inputs.load_raw_lines(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        round_even(10000 * null_count / nullif(row_count, 0), 0) / 100 AS null_percent
    FROM invoice_lines"""
    for position, (name, data_type) in enumerate(INVOICE_FIELD_TYPES.items(), start=1)
)


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate raw lines with its number of extra copies."""
    return cleaning.find_duplicate_groups(
        cleaning.profile_distinct_lines(inputs.load_raw_lines(spark, data_dir))
    )


DUPLICATE_LINE_GROUPS_SQL = f"""
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) - 1 AS extra_copies
FROM invoice_lines GROUP BY {INVOICE_FIELDS_SQL} HAVING count(*) > 1"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining and removed at each cleaning stage."""
    return cleaning.compute_cleaning_funnel(
        cleaning.profile_distinct_lines(inputs.load_raw_lines(spark, data_dir))
    )


CLEANING_FUNNEL_SQL = f"""
WITH once AS (SELECT DISTINCT {INVOICE_FIELDS_SQL} FROM invoice_lines),
stages (stage_no, stage, rows_left) AS (
    SELECT 1, 'raw', count(*) FROM invoice_lines
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM once
    UNION ALL SELECT 3, 'with_customer', count(customer_id) FROM once
    UNION ALL SELECT 4, 'not_cancelled', count(customer_id) FROM once WHERE NOT {IS_CANCELLED}
    UNION ALL SELECT 5, 'clean', count(*) FROM once WHERE {IS_SALE})
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed
FROM stages"""


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated invoice lines with their total price.

    Cancellations and lines with a null customer ID, invalid amount or null date are dropped.
    """
    return inputs.load_clean_lines(spark, data_dir)


CLEAN_INVOICE_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"


def rejected_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line dropped during cleaning, with its rejection reason."""
    return cleaning.get_rejected_lines(inputs.load_raw_lines(spark, data_dir))


REJECTED_INVOICE_LINES_SQL = f"""
SELECT line_id,
    CASE WHEN original < line_id THEN 'duplicate'
        WHEN customer_id IS NULL THEN 'missing_customer'
        WHEN {IS_CANCELLED} THEN 'cancelled'
        WHEN (quantity > 0 AND unit_price > 0) IS NOT TRUE THEN 'invalid_amount'
        WHEN invoice_date IS NULL THEN 'missing_date' END AS reason,
    nullif(original, line_id) AS duplicate_of
FROM (SELECT *, min(line_id) OVER (PARTITION BY {INVOICE_FIELDS_SQL}) AS original FROM invoice_lines)
WHERE reason IS NOT NULL"""


def describe_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the clean lines' quantity, unit price and total price."""
    return distributions.compute_summary_stats(
        inputs.load_clean_lines(spark, data_dir), distributions.LINE_MEASURES
    )


DESCRIBE_LINE_MEASURES_SQL = f"""
WITH {CLEAN_LINES_CTE},
amounts AS (
    SELECT quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price,
        total_price::DOUBLE AS total_price
    FROM clean),
line_values AS (UNPIVOT amounts ON COLUMNS(*) INTO NAME measure VALUE value)
{build_summary_stats_sql("line_values", distributions.LINE_MEASURES)}"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers, products and invoices, per month and overall."""
    return profiling.approx_distinct_counts(inputs.sales(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the line measures and customer RFM."""
    required_columns = (
        "customer_id",
        "invoice_no",
        "invoice_date",
        *distributions.LINE_MEASURES,
    )
    lines = checkpoint(
        inputs.load_clean_lines(spark, data_dir).select(*required_columns)
    )
    rfm_quantiles = profiling.approx_quantiles(
        features.customer_rfm(lines), features.RFM_COLUMNS
    )
    return profiling.approx_quantiles(lines, distributions.LINE_MEASURES).union(
        rfm_quantiles
    )
