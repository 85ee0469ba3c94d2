"""Loaders for the input DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning, features
from tallyhouse.operators.recommendations import fit_and_recommend
from tallyhouse.operators.segments import with_cluster_labels
from tallyhouse.sources.tables import read_table


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid sale lines without deduplicating, for results that duplicates cannot affect."""
    return cleaning.filter_valid_sales(load_raw_lines(spark, data_dir))


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated, valid sale lines."""
    return cleaning.clean_sale_lines(load_raw_lines(spark, data_dir))


def load_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value from the clean lines."""
    return features.customer_rfm(load_clean_lines(spark, data_dir))


def load_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer segment IDs assigned by staff."""
    return read_table(spark, data_dir, "segment_labels")


def load_labelled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM and stored ``cluster_id``. The result is cheap to reuse."""
    activity = features.compute_customer_activity(load_clean_lines(spark, data_dir))
    customers = features.with_rfm(
        with_cluster_labels(activity, load_segment_labels(spark, data_dir))
    )
    return customers.select("customer_id", *features.RFM_COLUMNS, "cluster_id")


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM features as of three months before the latest sale, labelled with later spend."""
    return features.build_spend_training_set(load_clean_lines(spark, data_dir))


def suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for each customer from the home market's association rules."""
    return fit_and_recommend(sales(spark, data_dir))
