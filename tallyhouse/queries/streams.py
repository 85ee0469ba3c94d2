"""Streaming queries, each run in a scratch directory until all available input is processed.

Order-independent jobs stream the input table's files directly. Order-dependent jobs replay it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from tallyhouse.functions.calendar import to_utc_instant
from tallyhouse.operators.customers import build_customer_directory
from tallyhouse.operators.recommendations import with_recommendation_list
from tallyhouse.plans.training import mine_rules
from tallyhouse.queries import inputs
from tallyhouse.queries.definitions import (
    CLEAN_LINES_CTE,
    INVOICE_FIELDS_SQL,
    HOME_MARKET_RULES_CTE,
    IS_CANCELLED,
    IS_SALE,
    IS_VALID,
    RFM_CTE,
    SEGMENT_NAME_EXPR,
    RECOMMENDATIONS_CTE,
    build_clean_lines_cte,
    build_recommendations_cte,
    build_top_ten_sql,
)
from tallyhouse.runtime import checkpoint, run_in_parallel, new_scratch_path
from tallyhouse.sources.tables import read_table, get_table_path
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.intake import DeliveryQuality, NewCleanLines
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.replay import replay_exports, replay_feed
from tallyhouse.streaming.sales import CustomerRfm, HourlyRevenue, TopProducts
from tallyhouse.streaming.serving import BasketCrossSell, CustomerLookups


def _run_available_now(job: StreamJob, data_dir: str) -> DataFrame:
    job.sized_for(read_table(job.spark, data_dir, job.table))
    return job.catch_up(job.arrivals(get_table_path(data_dir, job.table))).result()


def _new_stream_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports into a sales fact table as they arrive, and return its daily totals."""
    return replay_exports(
        read_table(spark, data_dir, "export_records"), _new_stream_dir(spark)
    ).result()


def stream_new_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's clean lines, deduplicated within the feed and against existing lines."""
    job = NewCleanLines(
        spark, _new_stream_dir(spark), history=inputs.sales(spark, data_dir)
    )
    return _run_available_now(job, data_dir)


STREAM_NEW_CLEAN_LINES_SQL = f"""
WITH {CLEAN_LINES_CTE}, {build_clean_lines_cte("invoice_feed", "fed")}
SELECT * EXCLUDE line_id FROM fed EXCEPT SELECT * EXCLUDE line_id FROM clean"""


def stream_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, rejected and clean lines in each feed batch."""
    feed_df = read_table(spark, data_dir, "invoice_feed")
    return replay_feed(
        DeliveryQuality(spark, _new_stream_dir(spark)), feed_df, col("batch_no")
    ).result()


STREAM_CLEANING_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT batch_no,
        CASE WHEN row_number() OVER (PARTITION BY {INVOICE_FIELDS_SQL} ORDER BY batch_no, line_id) > 1 THEN 1
            WHEN customer_id IS NULL THEN 2 WHEN {IS_CANCELLED} THEN 3 WHEN NOT {IS_VALID} THEN 4
            ELSE 5 END AS verdict
    FROM invoice_feed)
SELECT batch_no, count(*) AS raw_rows, count(*) FILTER (verdict = 1) AS duplicates,
    count(*) FILTER (verdict = 2) AS missing_customer, count(*) FILTER (verdict = 3) AS cancelled,
    count(*) FILTER (verdict = 4) AS invalid, count(*) FILTER (verdict = 5) AS clean_rows
FROM judged GROUP BY batch_no"""


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by event-time hour, using feed lines that arrived within 72 hours."""
    feed_df = read_table(spark, data_dir, "invoice_feed")
    arrival_seconds = unix_seconds(to_utc_instant(col("received_at")))
    return replay_feed(
        HourlyRevenue(spark, _new_stream_dir(spark)), feed_df, arrival_seconds
    ).result()


STREAM_HOURLY_REVENUE_SQL = f"""
WITH on_time AS (
    FROM invoice_feed WHERE invoice_date BETWEEN received_at - INTERVAL 72 HOUR AND received_at),
{build_clean_lines_cte("on_time")}
SELECT date_trunc('hour', invoice_date) AS hour_start, count(*) AS line_count,
    sum(total_price)::DOUBLE AS revenue
FROM clean GROUP BY ALL"""


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running ranking of the feed's top ten products by revenue."""
    return _run_available_now(TopProducts(spark, _new_stream_dir(spark)), data_dir)


STREAM_TOP_PRODUCTS_SQL = f"""
WITH {build_clean_lines_cte("invoice_feed")}, named AS (SELECT description AS product, total_price FROM clean)
{build_top_ten_sql("product", "named WHERE product IS NOT NULL")}"""


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's last purchase and RFM, using only the feed."""
    return _run_available_now(CustomerRfm(spark, _new_stream_dir(spark)), data_dir)


STREAM_CUSTOMER_RFM_SQL = f"""
WITH {build_clean_lines_cte("invoice_feed")}, {RFM_CTE}
SELECT customer_id, last_purchase, recency, frequency, monetary
FROM rfm JOIN (SELECT customer_id, max(invoice_date) AS last_purchase FROM clean GROUP BY 1)
    USING (customer_id)"""


def stream_basket_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend cross-sell products for each feed invoice, using the saved association rules."""
    workspace = Workspace.scratch(spark)
    mine_rules(inputs.sales(spark, data_dir), workspace)
    job = BasketCrossSell(spark, _new_stream_dir(spark), workspace.models.load_rules())
    return _run_available_now(job, data_dir)


STREAM_BASKET_CROSS_SELL_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {HOME_MARKET_RULES_CTE},
in_basket AS (
    SELECT DISTINCT invoice_no, description AS item FROM invoice_feed
    WHERE {IS_SALE} AND invoice_no IS NOT NULL AND description IS NOT NULL),
{build_recommendations_cte("in_basket", "invoice_no")}
SELECT invoice_no, rank, item, lift FROM suggestions"""


def stream_customer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lookup request with the customer's RFM, segment and recommendations."""
    labelled_df, recommendations_df = run_in_parallel(
        spark,
        lambda: inputs.load_labelled_rfm(spark, data_dir),
        lambda: inputs.suggestions(spark, data_dir),
    )
    profiles_df = with_recommendation_list(
        build_customer_directory(labelled_df), recommendations_df, "recommendations"
    )
    job = CustomerLookups(spark, _new_stream_dir(spark), checkpoint(profiles_df))
    return _run_available_now(job, data_dir)


STREAM_CUSTOMER_LOOKUPS_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {RFM_CTE}, {RECOMMENDATIONS_CTE},
profiles AS (
    SELECT customer_id, recency, frequency, monetary, {SEGMENT_NAME_EXPR} AS segment_name,
        coalesce(suggested, []) AS recommendations
    FROM labelled LEFT JOIN suggestion_lists USING (customer_id))
SELECT lookup_id, looked_up_at, customer_id, recency IS NOT NULL AS is_known,
    recency, frequency, monetary, segment_name, recommendations
FROM (SELECT DISTINCT * FROM customer_lookups) LEFT JOIN profiles USING (customer_id)"""
